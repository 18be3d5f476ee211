"""Phrases whose words occur together more often than chance, by dynamic counting over cyclic shards.

The texts are dealt into ``SHARDS`` shards, which are scanned in turn, again and again. A phrase is counted from the step
after both phrases that it holds (all words but the last, all but the first) have reached the threshold, whatever their
length, and until it has met every shard once. Short and long phrases are thus counted in the same scans.

These scans count hashes, which take far less room between tasks than the phrases. They only rule phrases out: phrases with one
hash are counted together, so none is missed. A last scan counts the phrases that are left, and the longest ones, by their
words. It has one task per core, and each adds up its phrases over all its texts before it passes them on.

When a phrase reached the threshold is kept in a table of ``SLOTS`` bytes, in two slots addressed by a hash. Every task reads
this table, whose size does not depend on the texts. A phrase whose slots are both filled by others can start the count of a
phrase that never becomes frequent, which costs work but no accuracy: each phrase has one starting step, and the last scan
counts the phrases themselves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.llm.common import BREAK, SPACE, arrow_batches, read_table, split_words, stored, whole_text
from sitepulse.session import new_work_dir, remove_work_dirs

LEAST = 100
LONGEST = 5
SHARDS = 2
TOP = 2000
SLOTS = 1 << 24
NEVER = 255  # in the table of slots: the threshold is not reached yet
BATCH_BYTES = 4_000_000  # texts handed to Python at a time
CHUNK_BYTES = 1_000_000  # texts split into words at a time
BATCH_ROWS = 50_000  # phrases written out as strings at a time
HELD_ROWS = 1_000_000  # phrases that a task holds to add up their counts

SPREAD = np.uint64(0x9E3779B97F4A7C15)
# Bytes as they count: A-Z in lower case, tabs as spaces, and punctuation and line ends as breaks between pieces.
READ_AS = np.arange(256, dtype=np.uint8)
READ_AS[65:91] += 32
READ_AS[9] = SPACE
READ_AS[[*b".,;:!?\n\x0b\x0c\r"]] = BREAK

WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
HASHES = 1 << 40  # a multiple of SLOTS
SHIFTS = (0, 16)  # the two slots of a phrase are read from its hash at these bits
HASHED = "key bigint, n bigint"
COUNTS = "lang string, phrase string, length int, n bigint"


def spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * SPREAD
    return x ^ (x >> np.uint64(32))


def tally(keys: list[np.ndarray], sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """First place and number of occurrences of every distinct combination of ``keys``, whose values lie below ``sizes``."""
    code, size = keys[0].astype(np.int64), sizes[0]
    for key, n in zip(keys[1:], sizes[1:]):
        if size * n >= 2**62:
            code, known = pd.factorize(code)
            size = len(known)
        code, size = code * n + key, size * n
    code, known = pd.factorize(code)
    first = np.empty(len(known), np.int64)
    first[code[::-1]] = np.arange(len(code))[::-1]
    return first, np.bincount(code, minlength=len(known))


def growing_phrases(
    words: pa.Array, word: np.ndarray, lang: np.ndarray, langs: pa.Array, piece: np.ndarray, reached: np.ndarray, longest: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length the places of all phrases whose parts have reached the threshold, with the phrases' hashes, the steps
    after which their slots were reached, and their starting steps."""
    hashes = [pd.util.hash_array(a.to_numpy(zero_copy_only=False), categorize=False) for a in (words, langs)]
    own = hashes[0][word]
    mark = spread(own + hashes[1][lang] * SPREAD) if len(word) else own
    at = np.arange(len(word))
    started = np.zeros(len(word), np.int64)
    for length in range(1, longest + 1):
        number = (mark % np.uint64(HASHES)).astype(np.int64)
        seen = np.maximum(*[reached[(number >> shift) % SLOTS] for shift in SHIFTS])
        yield length, at, mark, seen, started
        # Phrases one word longer, where both phrases they hold have reached the threshold.
        ready = np.flatnonzero((at[1:] == at[:-1] + 1) & (seen[1:] != NEVER) & (seen[:-1] != NEVER))
        ready = ready[piece[at[ready]] == piece[at[ready] + length]]
        # A phrase starts after its parts, also where a part's slot was filled early by another phrase.
        known = np.maximum(seen, started)
        started = np.maximum(known[ready], known[ready + 1]) + 1
        at, mark = at[ready], spread(mark[ready] * SPREAD + own[at[ready] + length])


def hash_chunk(texts: pa.Array, langs: pa.Array, reached: np.ndarray, step: int, shards: int, longest: int) -> Iterator:
    """Counts of the phrases that ``step`` has to count, by a key made of hash, starting step and length."""
    words, word, text, piece = split_words(texts, READ_AS)
    langs = langs.dictionary_encode()
    lang = langs.indices.to_numpy()[text]
    for length, _, mark, _, started in growing_phrases(words, word, lang, langs.dictionary, piece, reached, longest):
        now = np.flatnonzero((started <= step) & (step < started + shards))
        if now.size:
            keys = (mark[now] % np.uint64(HASHES)).astype(np.int64) << 12 | started[now] << 4 | length
            first, n = tally([keys], [1])
            yield pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(n)], ["key", "n"])


def count_chunk(texts: pa.Array, langs: pa.Array, reached: np.ndarray, step: int, shards: int, longest: int) -> Iterator:
    """Counts of the phrases that can be frequent, in batches of up to ``BATCH_ROWS`` phrases of one length.

    Left out are phrases that have met every shard before ``step`` without reaching the threshold.
    """
    words, word, text, piece = split_words(texts, READ_AS)
    langs = langs.dictionary_encode()
    lang = langs.indices.to_numpy()[text]
    for length, at, _, seen, started in growing_phrases(words, word, lang, langs.dictionary, piece, reached, longest):
        at = at[(length == longest) | (seen != NEVER) | (step < started + shards)]
        if at.size:
            keys = [lang[at], *[word[at + k] for k in range(length)]]
            first, n = tally(keys, [len(langs.dictionary), *[len(words)] * length])
            for start in range(0, len(n), BATCH_ROWS):
                place = at[first[start : start + BATCH_ROWS]]
                parts = [words.take(pa.array(word[place + k])) for k in range(length)]
                yield pa.RecordBatch.from_arrays(
                    [
                        langs.dictionary.take(pa.array(lang[place])).cast(pa.string()),
                        pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string()),
                        pa.array(np.full(len(place), length, np.int32)),
                        pa.array(n[start : start + BATCH_ROWS]),
                    ],
                    ["lang", "phrase", "length", "n"],
                )


def added_up(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of ``count_chunk`` with equal phrases added up, holding fewer than ``HELD_ROWS`` phrases at a time.

    If there are more, the rarest leave early and can come again. New counts are added to the held ones before they take much
    room themselves.
    """
    held, fresh = [], 0
    for batch in counts:
        held.append(batch)
        fresh += batch.num_rows
        if fresh > HELD_ROWS // 8:
            sums = phrase_sums(held)
            if sums.num_rows > HELD_ROWS // 2:
                sums = sums.sort_by([("n", "descending")])
                yield from sums.slice(HELD_ROWS // 4).to_batches(BATCH_ROWS)
                sums = sums.slice(0, HELD_ROWS // 4)
            held, fresh = sums.to_batches(), 0
    if held:
        yield from phrase_sums(held).to_batches(BATCH_ROWS)


def phrase_sums(counts: list[pa.RecordBatch]) -> pa.Table:
    names = counts[0].schema.names
    sums = pa.Table.from_batches(counts).group_by(names[:-1], use_threads=False).aggregate([("n", "sum")])
    return sums.select([*names[:-1], "n_sum"]).rename_columns(names)


def count_texts(texts: DataFrame, count, schema: str, table: Broadcast, step: int, shards: int, longest: int) -> DataFrame:
    """What ``count`` (``hash_chunk`` or ``count_chunk``) finds in ``texts``, chunk by chunk.

    Phrases are added up within each task. Hashes are not: most of them occur once.
    """

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = np.frombuffer(zlib.decompress(table.value), np.uint8)
        for batch in batches:
            size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
            cuts = np.unique(np.searchsorted(size, np.arange(0, size[-1] + CHUNK_BYTES, CHUNK_BYTES))) if len(size) else []
            for start, stop in zip(cuts, [*cuts[1:], len(size)]):
                chunk = batch.slice(start, stop - start)
                if chunk.num_rows:
                    yield from count(chunk.column("text"), chunk.column("lang"), reached, step, shards, longest)

    combine = added_up if count is count_chunk else iter

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return combine(count_chunks(batches))

    return texts.select("lang", "text").mapInArrow(count_batches, schema)


def reached_slots(keys: DataFrame, longest: int) -> tuple[np.ndarray, bool]:
    """Distinct slots of ``keys``, and whether a phrase among them is shorter than ``longest``.

    The slots travel as bitmaps, so that at most ``SLOTS`` bits reach the driver.
    """
    slots = F.array(*[F.shiftright("key", 12 + shift) % SLOTS for shift in SHIFTS])
    keys = keys.select("key", F.explode(slots).alias("slot"))
    number = F.col("slot") + 1  # bitmaps count from 1
    bits = keys.groupBy(F.bitmap_bucket_number(number).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"), F.min(F.col("key") % 16).alias("length")
    )
    found, shorter = [np.zeros(0, np.int64)], False
    for row in bits.toLocalIterator():
        places = np.flatnonzero(np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little"))
        found.append((row["bucket"] - 1) * len(row["bits"]) * 8 + places)
        shorter |= row["length"] < longest
    return np.concatenate(found), shorter


def frequent_phrases(
    docs: DataFrame, least: int = LEAST, longest: int = LONGEST, shards: int = SHARDS
) -> tuple[DataFrame, DataFrame]:
    """Phrases (lang, phrase, length, n) of up to ``longest`` words with ``n >= least``, and all words (lang, n) per language.

    Counts are exact. Occurrences overlap freely but stay within a piece of text between punctuation marks or line ends.
    """
    spark = docs.sparkSession
    path = f"{new_work_dir(spark, 'shards')}/rows"
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.concat(whole_text(), F.lit("\n")).alias("text"),
        (F.monotonically_increasing_id() % shards).cast("int").alias("shard"),
    )
    texts.write.partitionBy("shard").parquet(path)
    texts = spark.read.schema(texts.schema).parquet(path)
    words = texts.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(WORD))).cast("bigint").alias("n"))
    words = stored(words.filter("n > 0"), "words")

    def table() -> Broadcast:
        return spark.sparkContext.broadcast(zlib.compress(reached, 1))  # mostly empty, so a few bytes per phrase

    reached = np.full(SLOTS, NEVER, np.uint8)
    counting = None
    step, last = 0, -1  # last: latest step after which a phrase reached the threshold that longer ones wait for
    while step <= last + shards:
        slots = table()
        rows = count_texts(texts.filter(F.col("shard") == step % shards), hash_chunk, HASHED, slots, step, shards, longest - 1)
        rows = rows.withColumn("before", F.lit(0).cast("bigint"))
        if counting is not None:
            rows = rows.union(counting.select("key", "n", F.col("n").alias("before")))
        sums = rows.groupBy("key").agg(F.sum("n").alias("n"), F.sum("before").alias("before"))
        new = (F.col("n") >= least) & (F.col("before") < least)
        complete = F.shiftright("key", 4) % 256 + shards == step + 1
        with arrow_batches(spark, BATCH_BYTES):
            totals = stored(sums.filter(new | ~complete), "phrase-totals")
        slots.destroy()
        if counting is not None:
            remove_work_dirs(counting)
        found, shorter = reached_slots(totals.filter(new), longest - 1)
        reached[found] = np.minimum(reached[found], step)
        last = step if shorter else last
        counting = totals.filter(~complete)
        step += 1
    remove_work_dirs(counting)
    slots = table()
    # Each task passes on every phrase of its texts, so with more tasks than cores there would only be more to shuffle.
    texts_by_core = texts.coalesce(spark.sparkContext.defaultParallelism)
    phrases = count_texts(texts_by_core, count_chunk, COUNTS, slots, step, shards, longest)
    phrases = phrases.groupBy("lang", "phrase").agg(F.min("length").alias("length"), F.sum("n").alias("n"))
    with arrow_batches(spark, BATCH_BYTES):
        phrases = stored(phrases.filter(F.col("n") >= least), "phrases")
    slots.destroy()
    remove_work_dirs(texts)
    return phrases, words


def without_parts(phrases: DataFrame) -> DataFrame:
    """Phrases that do not lie in a longer one with the same count.

    If a longer phrase is as frequent, so is every phrase between the two; looking one word further is enough.
    """
    words = F.split("phrase", " ")
    ends = F.array(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1))
    parts = phrases.filter("length > 2").select("lang", F.explode(F.transform(ends, lambda p: F.array_join(p, " "))).alias("phrase"), "n")
    parts = parts.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = phrases.join(parts, ["lang", "phrase"], "left").filter(F.coalesce("longer", F.lit(0)) < F.col("n"))
    return kept.select(*phrases.columns)


def weakest_cuts(candidates: DataFrame, phrases: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score): how much more often than chance the two sides of the weakest cut come together."""
    both = F.split("phrase", " ")
    cuts = F.transform(
        F.sequence(F.lit(1), F.size(both) - 1),
        lambda k: F.struct(
            k.alias("k"),
            F.array_join(F.slice(both, 1, k), " ").alias("head"),
            F.array_join(F.slice(both, k + 1, F.size(both)), " ").alias("tail"),
        ),
    )
    rows = candidates.select("lang", "phrase", F.col("n").alias("a"), F.explode(cuts).alias("cut")).select("*", "cut.*")
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    rows = rows.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(words, "lang")
    # Whole-number division of 38-digit products; a, l and r have up to 17 digits and n up to 15.
    together = "1000BD * cast(a as decimal(17, 0)) * cast(n as decimal(15, 0))"
    score = F.expr(f"({together}) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    rows = rows.withColumn("score", score)
    weakest = rows.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    return weakest.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST) -> DataFrame:
    """The ``top`` collocations of every language: (lang, rank, phrase, a, l, r, n, score).

    ``a`` counts the phrase, ``l`` and ``r`` the two sides of its weakest cut, ``n`` all words of the language; ``score`` is
    1000 a n / (l r), rounded down. A null ``lang`` is the language ``und`` and a null text is empty. Repeated rows count as
    often as they come. Languages without a phrase of ``least`` occurrences, and an empty table, give no rows.
    """
    phrases, words = frequent_phrases(docs, least)
    scored = weakest_cuts(without_parts(phrases.filter("length > 1")), phrases, words)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("bigint")).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Collocations of all documents."""
    return collocations(read_table(spark, root, "documents"))
