"""Whitening, fingerprints and collocations against brute-force versions on small tables built here.

Texts and vectors are made up for the tests.
"""

import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sitepulse.llm import collocations, spot_signatures, whitening

SCHEMA = "doc_id long, text string, lang string"
EXTRA = ["part", "guest", "phrase", "n", "slot", "shard", "signatures", "whitened", "vector", "place"]


def prose(seed, words=60):
    rng = np.random.default_rng(seed)
    content = ["".join(rng.choice(list("bcdfgklmnprst"), 5)) for _ in range(words)]
    return " ".join(w for word in content for w in (["the", word] if word[0] < "g" else [word]))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, wordless, long and repeated rows, with columns named like those that the operators use."""
    rows = [(1, None, None), (2, "", "en"), (3, "?! ...", None), (4, prose(1), "en"), (5, prose(2, 30_000), "en"), (None, "a b", "xx")]
    docs = spark.createDataFrame([*rows, *rows[:4]], SCHEMA)
    return docs.withColumns({name: F.lit(None).cast("string") for name in EXTRA})


def embeddings(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")


def test_components_are_those_of_the_covariance(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 6)) @ np.diag([9, 5, 3, 1, 1e-2, 1e-4]) @ np.linalg.qr(rng.normal(size=(6, 6)))[0] + 1e5
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    model = whitening.fit(rows, "vector")
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(model.eigenvalues, values[::-1], rtol=1e-3) and model.n == 500
    assert np.allclose(np.abs((model.components * vectors[:, ::-1]).sum(0)), 1, atol=1e-6)
    found = whitening.whiten(rows, "vector", model, 4)
    y = np.stack(found.orderBy("vec_id").toPandas()["whitened"])
    assert np.abs(np.cov(y.T, bias=True) - np.eye(4)).max() < 1e-6 and whitening.identity_error(found, 500) < 1e-6


def test_small_eigenvalues_stay_accurate():
    # A graded matrix: eigenvalues computed from its entries alone would lose the small ones.
    scale = np.diag(10.0 ** -np.arange(5))
    scatter = scale @ (np.eye(5) + 0.1) @ scale
    turned = whitening.orthogonal_columns(whitening.pivoted_cholesky(scatter))
    product = turned.T @ turned
    assert np.allclose(turned @ turned.T, scatter, rtol=1e-12, atol=0)
    lengths = np.sqrt(np.diag(product))
    assert np.abs(product / np.outer(lengths, lengths) - np.eye(5)).max() < 1e-13


def test_whitened_embeddings_on_odd_tables(spark, scratch):
    rng = np.random.default_rng(2)
    good = rng.normal(size=(40, 3)).astype("float32")
    odd = [None, [], [1.0, None, 2.0], [float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0], [1.0, 2.0]]
    table = embeddings(spark, [*good.tolist(), good[0].tolist(), *odd]).withColumn("whitened", F.lit("x"))
    table.write.parquet(f"{scratch}/mixed/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, f"{scratch}/mixed").toPandas()
    x = np.floor(1024 * np.vstack([good, good[:1]]).astype(float)) + 100_000
    assert len(found) == 41 * 3 and set(found["n"]) == {41} and found["identity_error"].max() < 1e-9
    apart = ((41 * x - x.sum(0)) ** 2).sum(1)
    assert found.groupby("vec_id")["deviation"].first().tolist() == apart.tolist()
    for name, vectors in {"equal": [[1.0, 2.0]] * 3, "none": [None], "empty": []}.items():
        embeddings(spark, vectors).write.parquet(f"{scratch}/{name}/embeddings.parquet")
        assert whitening.whitened_embeddings(spark, f"{scratch}/{name}").count() == 0


def test_signatures_follow_common_words():
    sets = [set(s.tolist()) for s in spot_signatures.signature_sets([prose(1), prose(1).upper(), prose(1) + " the end is near", "", "...", "?"])]
    assert sets[0] == sets[1] < sets[2] and len(sets[0]) > 15
    assert not sets[3] and len(sets[4]) == len(sets[5]) == 1 and sets[4] != sets[5]


def test_edited_texts_follow_the_order_of_ids(spark, monkeypatch):
    monkeypatch.setattr(spot_signatures, "RANGE_ROWS", 7)
    ids = np.random.default_rng(3).permutation(2**60 + 3 * np.arange(50)).tolist()
    texts = {i: prose(i % 1000, 10 + i % 60) for i in ids}
    docs = spark.createDataFrame([(i, t, "en") for i, t in texts.items()], SCHEMA).repartition(5)
    found = {r.doc_id: r for r in spot_signatures.compare_edited(docs).collect()}
    order = sorted(ids)
    assert sorted(found) == order
    for i, following in pairwise([*order, order[0]]):
        a, b = texts[i], texts[following]
        edited = a[: len(a) - len(a) // 2] + b[: len(a) // 2]
        own, changed, after = spot_signatures.signature_sets([a, edited, b])
        assert found[i].fingerprint == spot_signatures.printed(own)
        assert found[i].edited_fingerprint == spot_signatures.printed(changed)
        assert found[i].near_edited == spot_signatures.likeness(own, changed) > found[i].near_next
        assert found[i].near_next == spot_signatures.likeness(own, after)


def test_matches_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    texts = []
    for group in range(15):
        words = prose(group, 80).split()
        for _ in range(4):
            changed = list(words)
            for k in rng.integers(0, len(words), rng.integers(0, 6)):
                changed[k] = "changed"
            texts.append(" ".join(changed))
    texts += [texts[0], "", "", None]
    prints = spot_signatures.fingerprints(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], SCHEMA))
    sets = spot_signatures.signature_sets([t or "" for t in texts])
    for least in (0.8, 0.5):
        wanted = {(i, j) for i in range(0, 64, 5) for j in range(64) if sets[i].size and spot_signatures.likeness(sets[i], sets[j]) >= least}
        found = spot_signatures.matches(prints.filter("doc_id % 5 = 0"), prints, least).collect()
        assert sorted((r.query_id, r.doc_id) for r in found) == sorted(wanted)


def brute_force_collocations(rows, least):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = set()
    for lang, n in counts.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {
            p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= n[p[i:j]]
        }
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                found.add((lang, " ".join(p), a, n[p[:k]], n[p[k:]], total[lang], score))
    return found


@pytest.mark.parametrize("slots", [1 << 23, 64])
def test_collocations_equal_brute_force(spark, monkeypatch, slots):
    # With 64 slots most phrases share one, which must not change any count.
    monkeypatch.setattr(collocations, "SLOTS", slots)
    rng = np.random.default_rng(5)
    rows = []
    for i in range(150):
        words = rng.choice(["Ab", "cé", "d\x1cd", "e", "f-f", "g,", "h\n", "\ti"], 40).tolist()
        rows.append((i, " ".join([*words, "one two THREE four five"] * (1 + i % 3)), [None, "en", "fr"][i % 3]))
    docs = spark.createDataFrame([*rows, rows[0], (900, None, "en"), (901, "", None)], SCHEMA).repartition(4)
    found = collocations.collocations(docs, least=40).collect()
    wanted = brute_force_collocations([(r.lang, r.text) for r in docs.collect()], 40)
    assert {(r.lang, r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == wanted and len(found) == len(wanted) > 20
    for lang in ("und", "en", "fr"):
        own = sorted((r for r in found if r.lang == lang), key=lambda r: r["rank"])
        assert own == sorted(own, key=lambda r: (-r.score, -r.a, r.phrase.encode())) and [r["rank"] for r in own] == list(range(1, len(own) + 1))


def test_odd_and_empty_tables(odd):
    assert spot_signatures.compare_edited(odd).count() == odd.count()
    assert spot_signatures.fingerprints(odd).count() == odd.count()
    assert collocations.collocations(odd, least=3).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    for operator in (spot_signatures.compare_edited, spot_signatures.fingerprints, collocations.collocations):
        assert operator(odd).count() >= 0 and operator(odd.limit(0)).count() == 0


def test_counted_phrases_leave_in_batches_of_bounded_size():
    text = " ".join(f"w{n}" for n in range(2 * collocations.BATCH_ROWS + 1)) + "\n"
    never = np.full(collocations.SLOTS, collocations.NEVER, np.uint8)
    batches = list(collocations.count_chunk(pa.array([text]), pa.array(["en"]), never, 0, 2, 5))
    assert [batch.num_rows for batch in batches] == [collocations.BATCH_ROWS, collocations.BATCH_ROWS, 1]
    assert len({phrase for batch in batches for phrase in batch.column("phrase").to_pylist()}) == 2 * collocations.BATCH_ROWS + 1


def test_only_numbers_leave_a_task_until_rare_phrases_are_ruled_out():
    never = np.full(collocations.SLOTS, collocations.NEVER, np.uint8)
    texts, langs = pa.array(["Red red, blue\n", "red\n", "red\n"]), pa.array(["en", "en", "fr"])
    (batch,) = collocations.hash_chunk(texts, langs, never, 0, 2, 4)
    assert batch.schema.types == [pa.int64(), pa.int64()] and sorted(batch.column("n").to_pylist()) == [1, 1, 3]
    assert not list(collocations.count_chunk(texts, langs, never, 2, 2, 5))


def test_a_task_passes_on_each_phrase_once(spark, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 100)
    docs = spark.createDataFrame([("red red blue\n", "en")] * 200, "text string, lang string").coalesce(1)
    filled = spark.sparkContext.broadcast(zlib.compress(np.zeros(collocations.SLOTS, np.uint8)))
    counts = collocations.count_texts(docs, collocations.count_chunk, collocations.COUNTS, filled, 2, 2, 5).collect()
    wanted = {"red": 400, "blue": 200, "red red": 200, "red blue": 200, "red red blue": 200}
    assert sorted((r.phrase, r.n) for r in counts) == sorted(wanted.items())


def test_held_phrases_are_bounded_and_none_is_lost(monkeypatch):
    monkeypatch.setattr(collocations, "HELD_ROWS", 40)
    names = ["lang", "phrase", "length", "n"]
    chunks = [[("en", f"w{k * k % (7 * i + 1)}", 1, k + 1) for k in range(30)] for i in range(20)]
    batches = [pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names) for rows in chunks]
    wanted, found = Counter(), Counter()
    for rows in chunks:
        for _, phrase, _, n in rows:
            wanted[phrase] += n
    passed = [row for batch in collocations.added_up(iter(batches)) for row in batch.to_pylist()]
    for row in passed:
        found[row["phrase"]] += row["n"]
    assert found == wanted and len(wanted) < len(passed) < 600


def test_a_rare_phrase_needs_both_slots_filled_to_be_counted():
    words, langs = pa.array(["red"]), pa.array(["en"])
    none = np.zeros(1, np.int64)
    never = np.full(collocations.SLOTS, collocations.NEVER, np.uint8)
    (_, _, mark, _, _), *_ = collocations.growing_phrases(words, none, none, langs, none, never, 1)
    first, second = [(int(mark[0]) % collocations.HASHES >> shift) % collocations.SLOTS for shift in collocations.SHIFTS]
    for filled, seen in (([first], collocations.NEVER), ([second], collocations.NEVER), ([first, second], 0)):
        reached = never.copy()
        reached[filled] = 0
        (_, _, _, found, _), *_ = collocations.growing_phrases(words, none, none, langs, none, reached, 1)
        assert found.tolist() == [seen]


def test_texts_reach_python_in_batches_of_bounded_size(spark, monkeypatch):
    def checked(count):
        def chunk(texts, *rest):
            assert texts.buffers()[2].size < 40_000
            yield from count(texts, *rest)

        return chunk

    monkeypatch.setattr(collocations, "BATCH_BYTES", 20_000)
    for name in ("hash_chunk", "count_chunk"):
        monkeypatch.setattr(collocations, name, checked(getattr(collocations, name)))
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    docs = spark.createDataFrame([(i, "red blue. " * 200, "en") for i in range(100)], SCHEMA).coalesce(1)
    phrases, _ = collocations.frequent_phrases(docs)
    assert {(r.phrase, r.n) for r in phrases.collect()} == {("red", 20_000), ("blue", 20_000), ("red blue", 20_000)}
    assert spark.conf.get(setting, None) == before


def test_new_counts_are_added_up_before_they_fill_a_task(monkeypatch):
    sizes = []
    add = collocations.phrase_sums
    monkeypatch.setattr(collocations, "HELD_ROWS", 80)
    monkeypatch.setattr(collocations, "phrase_sums", lambda held: sizes.append(sum(b.num_rows for b in held)) or add(held))
    rows = [("en", f"w{k}", 1, 1) for k in range(10)]
    batch = pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["lang", "phrase", "length", "n"])
    found = [row["n"] for part in collocations.added_up(iter([batch] * 20)) for row in part.to_pylist()]
    assert found == [20] * 10 and max(sizes) <= 40
