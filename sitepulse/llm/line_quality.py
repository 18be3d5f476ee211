"""Quality rules from line frequency across documents.

Lines are normalised and hashed, and every line is counted once per distinct document of its host. Lines found in too
many documents are template text and are removed; a document that consists mostly of such lines is rejected.

Copies of one document must not turn its own lines into template text. Equal texts therefore count once, and near copies
of several others not at all: a text counts only if enough of it is its own, that is, if at least ``OWN_SHARE`` of its
eight-word windows are in no more than half as many texts of the host as may share a line. The share is estimated from the
``SKETCH`` windows with the smallest hashes, and only for texts that hold a frequent line. Documents that repeat one long
block beside some words of their own do count, so the block is found to be template text, however many copies there are.

Everything runs as DataFrame expressions. Per-document work stays inside the row; only line hashes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.common import read_table, stored, whole_text

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8  # words in a repeated window
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
LINE_LIMIT = 10  # distinct documents of a host that may share a line
OWN_SHARE = 0.2
SKETCH = 64
MIN_LEFT_SHARE = 0.3  # share of the characters in lines that must remain


def line_hash(line: Column) -> Column:
    """Hash of a line's letters without case, digits and punctuation; null when no letter is left."""
    letters = F.trim(F.regexp_replace(F.lower(line), r"[\x00-\x60\x7B-\x7F]+", " "))
    return F.when(letters != "", F.xxhash64(letters))


def word_array(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def window_hashes(words: Column) -> Column:
    """One hash per window of eight words; empty when there are fewer words.

    Hashes of one word are combined to hashes of two, four and eight, three steps instead of eight.
    """

    def joined(step: int):
        def pairs(items: Column) -> Column:
            first = F.slice(items, 1, F.greatest(F.size(items) - step, F.lit(0)))
            return F.transform(first, lambda h, i: F.xxhash64(h, items[i + step]))

        return pairs

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        # The one-element array binds the hashes once for all elements.
        hashes = F.transform(F.array(hashes), joined(step))[0]
    return hashes


def words_in_repeated_windows(hashes: Column) -> Column:
    """Words covered by windows that occur twice or more.

    Window positions are sorted by hash, so that equal windows are neighbours; the covered words are then summed over
    the positions in text order.
    """
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(items: Column) -> Column:
        def has_twin(item: Column, n: Column) -> Column:
            before = (n > 0) & (items[F.greatest(n - 1, F.lit(0))]["h"] == item["h"])
            after = (n < F.size(items) - 1) & (items[F.least(n + 1, F.size(items) - 1)]["h"] == item["h"])
            return before | after

        return F.sort_array(F.transform(F.filter(items, has_twin), lambda item: item["i"]))

    # The one-element array binds the sorted list once for all elements.
    positions = F.transform(F.array(ordered), repeated)[0]
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("words"))
    covered = F.aggregate(
        positions,
        start,
        lambda acc, p: F.struct(
            p.alias("last"), (acc["words"] + F.least(F.lit(WINDOW), p - acc["last"])).alias("words")
        ),
        lambda acc: acc["words"],
    )
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(F.lit(0).cast("long"))


def document_measures(docs: DataFrame) -> DataFrame:
    """One row per input row: word and line measures, host, smallest window hashes and the hashed lines with their lengths."""
    rows = docs.select(
        F.col("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"), whole_text().alias("text")
    )
    rows = rows.withColumn("words", word_array(F.col("text")))
    rows = rows.withColumn("windows", window_hashes(F.col("words")))
    lines = F.filter(F.split(F.col("text"), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumn("lines", lines)
    return rows.select(
        F.monotonically_increasing_id().alias("row_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACES, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        words_in_repeated_windows(F.col("windows")).alias("n_repeat_words"),
        F.slice(F.sort_array("windows"), 1, SKETCH).alias("sketch"),
        F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + F.length(x)).alias("line_chars"),
        F.filter(
            F.transform("lines", lambda x: F.struct(line_hash(x).alias("h"), F.length(x).alias("n"))),
            lambda x: x["h"].isNotNull(),
        ).alias("lines"),
    )


def near_copies(texts: DataFrame, line_limit: int = LINE_LIMIT) -> DataFrame:
    """(text_key) of the ``texts`` (text_key, host, sketch) that have too little text of their own.

    A text with so few windows of its own has a common one among any ``OWN_SHARE`` of its windows and one more. Most texts
    have none there, so the other windows are looked up for few texts only. No window of a text is looked up twice.
    """
    windows = F.array_distinct(F.transform("sketch", lambda w: F.xxhash64("host", w)))
    texts = stored(texts.select("text_key", windows.alias("windows")), "windows")
    counts = texts.select(F.explode("windows").alias("w")).groupBy("w").agg(F.count("*").alias("n"))
    common = stored(counts.filter(F.col("n") > line_limit // 2).select("w"), "common-windows")

    size = F.size("windows")
    few = F.floor(OWN_SHARE * size).cast("int") + 1
    first = texts.select("text_key", size.alias("size"), F.explode(F.slice("windows", 1, few)).alias("w"))
    likely = first.join(common, "w", "left_semi").groupBy("text_key", "size").agg(F.count("*").alias("n"))
    likely = stored(likely, "likely-copies")
    others = texts.join(likely, "text_key", "left_semi").select("text_key", F.explode(F.slice("windows", few + 1, size)).alias("w"))
    more = others.join(common, "w", "left_semi").groupBy("text_key").agg(F.count("*").alias("more"))
    shared = F.col("n") + F.coalesce("more", F.lit(0))
    return likely.join(more, "text_key", "left").filter(shared > (1 - OWN_SHARE) * F.col("size")).select("text_key")


def template_lines(measures: DataFrame, line_limit: int = LINE_LIMIT) -> DataFrame:
    """(host, h) of the lines that too many distinct documents of a host share."""

    def frequent(held: DataFrame) -> DataFrame:
        return held.groupBy("host", "h").agg(F.count("*").alias("n")).filter(F.col("n") > line_limit).select("host", "h")

    texts = measures.withColumn("text_key", F.xxhash64("host", "text_hash"))
    lines = F.explode(F.array_distinct(F.transform("lines", lambda x: x["h"])))
    held = texts.select("host", "text_key", lines.alias("h")).distinct()
    held = stored(held.join(stored(frequent(held), "frequent-lines"), ["host", "h"]), "line-holders")
    # Grouped by the key of the join below, so that the sketches are shuffled once.
    holders = texts.groupBy("text_key").agg(F.first("host").alias("host"), F.first("sketch").alias("sketch"))
    holders = holders.join(held.select("text_key").distinct(), "text_key", "left_semi")
    return frequent(held.join(near_copies(holders, line_limit), "text_key", "left_anti"))


def judge_documents(docs: DataFrame, line_limit: int = LINE_LIMIT) -> DataFrame:
    """Measures, removed line hashes and verdict per document row.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated windows. ``kept`` is false for these and for
    depleted documents, of which under 30 % of the characters remain without template lines. A null text counts as empty
    and fails for its length; a null source is a host of its own; repeated rows are judged alike and returned as often
    as they come; an empty table gives an empty result; columns other than doc_id, source and text are not read.
    """
    measures = stored(document_measures(docs), "line-quality")
    lines = measures.select("row_id", "host", F.explode("lines").alias("line")).select(
        "row_id", "host", F.col("line.h").alias("h"), F.col("line.n").alias("n")
    )
    removed = (
        lines.join(stored(template_lines(measures, line_limit), "template-lines"), ["host", "h"])
        .groupBy("row_id")
        .agg(F.sum("n").alias("removed_chars"), F.collect_set("h").alias("removed_lines"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    left = F.col("line_chars") - F.coalesce("removed_chars", F.lit(0))
    return (
        measures.drop("lines", "sketch", "host")
        .join(removed, "row_id", "left")
        .withColumn("base_failed", failed)
        .withColumn("chars_left", left)
        .withColumn("kept", ~failed & (left >= MIN_LEFT_SHARE * F.col("line_chars")))
    )


def clean_documents(docs: DataFrame, line_limit: int = LINE_LIMIT) -> DataFrame:
    """``docs`` without rejected documents and without template lines in the others; same columns.

    Rows are matched to their verdict by doc_id and text, so equal rows share one verdict.
    """
    verdicts = (
        judge_documents(docs, line_limit)
        .filter("kept")
        .groupBy(F.col("doc_id").alias("_verdict_id"), F.col("text_hash").alias("_verdict_text"))
        .agg(F.first("removed_lines").alias("_removed_lines"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_verdict_id")) & (F.xxhash64(whole_text()) == F.col("_verdict_text"))
    line_kept = lambda x: ~F.coalesce(F.array_contains("_removed_lines", line_hash(x)), F.lit(False))
    text = F.when(F.col("_removed_lines").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(F.split("text", "\n"), line_kept), "\n")
    )
    out = docs.join(verdicts.hint("shuffle_hash"), same).withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_documents(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "chars_left",
    )
