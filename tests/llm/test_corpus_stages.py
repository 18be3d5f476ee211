"""Filters of the corpus pipeline on repeated rows, unlabelled corpora and copied pages. All texts are made up."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sitepulse.llm import language, line_quality, near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n=40, letters="abcdefghijklmnop"):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(letters), 6)) for _ in range(n))


def documents(spark, texts, lang="en", ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t in zip(ids, texts)], SCHEMA)


def test_repeated_deliveries_leave_one_row_of_each_class(spark):
    texts = [words(i // 2 if i < 10 else i) for i in range(40)]  # five pairs of copies
    once = documents(spark, texts)
    assert near_duplicates.without_near_duplicates(once).count() == 35
    twice = near_duplicates.without_near_duplicates(once.union(once)).collect()
    assert len(twice) == 35 == len({r.text for r in twice})
    # One id for two texts, and rows without an id.
    mixed = documents(spark, [words(1), words(2), words(3), words(3), None, None], ids=[7, 7, None, None, 8, 8])
    kept = near_duplicates.without_near_duplicates(mixed).collect()
    assert sorted((r.text or "") for r in kept) == sorted(["", "", words(1), words(2), words(3)])


def test_texts_in_no_learned_language_go(spark):
    known = [words(i, letters="aeioustrn") for i in range(60)]
    foreign = [words(i, letters="жщюяфцчшэ") for i in range(3)] + [words(i, letters="wxzqkvjyg") for i in range(3)]
    docs = documents(spark, known + foreign + ["12 ?", None]).withColumn("lang", F.when(F.col("doc_id") < 60, F.col("lang")))
    docs = docs.withColumn("doc_id", F.col("doc_id") + F.lit(2**60)).withColumn("other", F.when(F.col("doc_id") % 2 == 0, F.lit(2**60 + 1)))
    kept = language.documents_in_known_languages(docs)
    assert kept.columns == docs.columns and kept.exceptAll(docs.limit(60)).isEmpty() and kept.count() == 60
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language.documents_in_known_languages(unlabelled).count() == 66


def test_copies_do_not_hide_a_template_line(spark):
    footer = "All articles of this site are free to read and share"
    pages = [f"{words(i)}\n{footer}" for i in range(100)]
    copies = [f"{words(500)}\n{footer}"] * 150
    for texts in (pages, pages + copies):
        kept = line_quality.clean_documents(documents(spark, texts)).collect()
        assert len(kept) == len(texts) and not any(footer in r.text for r in kept)
    near = [words(900, 60).replace("a", "b", i % 7) for i in range(60)]
    assert {r.text for r in line_quality.clean_documents(documents(spark, near)).collect()} == set(near)


def test_documents_made_of_one_shared_block_go_but_near_copies_stay(spark):
    block = words(7000, 160)
    shared = [f"{block}\n{words(i)}" for i in range(200)]
    copied = words(8000, 200).split()
    near = []
    for i in range(300):  # three words of every copy differ
        text = [*copied]
        for k in np.random.default_rng(i).integers(0, 200, 3):
            text[k] = f"edit{i}"
        near.append("\n".join(" ".join(text[k : k + 50]) for k in range(0, 200, 50)))
    verdicts = line_quality.judge_documents(documents(spark, shared + near)).collect()
    assert {r.doc_id for r in verdicts if r.kept} == set(range(200, 500))


def test_near_copies_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    sketches = {}
    for key in range(120):  # from no to all windows common, in any order; few or many windows
        size = int(rng.choice([0, 1, 4, 5, 6, 10, 64]))
        common = int(rng.integers(0, size + 1))
        own = [1000 + 100 * key + n for n in range(size - common)]
        sketches[key] = [int(w) for w in rng.permutation([*range(common), *own])]
    held = Counter(w for sketch in sketches.values() for w in sketch)
    near = {key for key, s in sketches.items() if sum(held[w] > 5 for w in s) > (1 - line_quality.OWN_SHARE) * len(s)}
    texts = spark.createDataFrame([(k, "h", s) for k, s in sketches.items()], "text_key long, host string, sketch array<long>")
    assert {r.text_key for r in line_quality.near_copies(texts, 10).collect()} == near and 10 < len(near) < 110


def test_looking_up_windows_never_adds_rows(spark):
    texts = spark.range(50).selectExpr("id text_key", "'h' host", "sequence(1, 64) sketch")
    near = line_quality.near_copies(texts, 10)
    plan = near._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan and "Join Inner" not in plan and near.count() == 50
