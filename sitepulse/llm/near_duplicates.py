"""Near-duplicate classes by weighted MinHash over word shingles.

Signatures are drawn as darts: each shingle's region (weight x rank) receives hashed darts at a fixed density, every dart
belongs to one of ``HASHES`` coordinates, and a coordinate keeps its earliest dart. Ranks are searched in doubling
intervals until every coordinate has one, so a text costs time in proportion to its shingles plus the darts.

Copies with equal shingle sets are joined first, by a fingerprint. The representatives meet in bands of their signature.
Each band compares its members with its smallest id, which settles large groups of near copies at once. The members of
bands that still hold several classes then meet again wherever they share one of their rarest shingles, so many of each
that no pair at the limit can miss. Documents that have only a common passage to share, too short for the limit, do not
meet there, however many they are. Every link is checked on the whole shingle sets. Classes are the connected components
of the links.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.common import chunks_by_size, read_table, stored
from sitepulse.session import remove_work_dirs

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5  # a pair at the limit misses every band with probability 5e-5
HASHES = BANDS * ROWS
SIZE_STEP = 1.05  # ratio of neighbouring size classes
COMMON_COUNT, COMMON_SHARE = 32, 1 / 2000  # shingles in more documents than both are ordered by their number of documents
FIRST_RANK, WIDEST = 2.0**-4, 2.0**8  # widths of the first and of the largest rank interval

STEP = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x100000001B3
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hash of integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(float) * 2.0**-53


def powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts: (row, hash, count), sorted by row and hash.

    Words are runs of letters and digits, compared without case. A text of one to four words is a single shingle; a text
    without words is one shingle of all its characters if it has any.
    """
    raw = [text.lower().encode("utf-8", "replace") for text in texts]
    raw = [b if any(map(WORD_BYTES.__getitem__, set(b))) else b.hex().encode() for b in raw]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    starts_at = np.cumsum([1, *(len(b) + 1 for b in raw)])
    inside = WORD_BYTES[data]
    start = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    end = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    if not start.size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # Polynomial hashes of all words from one running sum.
    total = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, data.size))])
    inverse = powers(pow(BASE, -1, 1 << 64), data.size)
    words = mixed((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64) * STEP)
    row = np.searchsorted(starts_at, start, "right") - 1
    wide_row = np.concatenate([row, np.full(SHINGLE_WORDS, -1)])
    wide_words = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    joined = np.zeros(row.size, np.uint64)
    for k in range(SHINGLE_WORDS):
        same = wide_row[k : k + row.size] == row
        joined += np.where(same, wide_words[k : k + row.size] * powers(int(STEP), SHINGLE_WORDS + 1)[k + 1], np.uint64(0))
    first = np.concatenate([[True], row[1:] != row[:-1]])
    use = same | (first & (np.bincount(row, minlength=len(texts))[row] < SHINGLE_WORDS))
    row, joined = row[use], mixed(joined[use])
    order = np.lexsort((joined, row))
    row, joined = row[order], joined[order]
    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (joined[1:] != joined[:-1])]))
    return row[new], joined[new], np.diff(np.append(new, row.size))


def poisson_steps(mean: float) -> np.ndarray:
    """Cumulative Poisson probabilities, for drawing counts from uniform numbers."""
    terms = [np.exp(-mean)]
    while len(terms) < mean or terms[-1] > 1e-18:
        terms.append(terms[-1] * mean / len(terms))
    return np.cumsum(terms)


def signatures(row: np.ndarray, element: np.ndarray, weight: np.ndarray, n_rows: int, hashes: int = HASHES) -> np.ndarray:
    """Earliest dart per coordinate for every row with elements; two rows agree in a coordinate with the probability of
    their weighted Jaccard similarity."""
    best = np.zeros((n_rows, hashes), np.uint64)
    rank = np.full((n_rows, hashes), np.inf)
    todo = np.zeros(n_rows, bool)
    todo[row] = True
    low, width, interval = 0.0, FIRST_RANK, 0
    while todo.any():
        active = todo[row]
        layer, below, above = 0, 0.0, 1.0  # weight intervals [0, 1), [1, 2), [2, 4), ...
        while True:
            use = np.flatnonzero(active & (weight > below))
            if not use.size:
                break
            seed = mixed(element[use] + np.uint64((interval * 64 + layer + 1) * int(STEP) % 2**64))
            thrown = np.searchsorted(poisson_steps(width * (above - below)), unit(seed), "right")
            at = np.repeat(np.arange(use.size), thrown)
            number = np.arange(at.size) - np.repeat(np.cumsum(thrown) - thrown, thrown)
            dart = mixed(seed[at] ^ mixed(number.astype(np.uint64) + np.uint64(1)))
            if above > 1:
                hit = below + (above - below) * unit(mixed(dart + STEP)) < weight[use[at]]
                at, dart = at[hit], dart[hit]
            coordinate = (mixed(dart ^ STEP) % np.uint64(hashes)).astype(np.int64)
            place = row[use[at]] * hashes + coordinate
            reached = low + width * unit(dart)
            np.minimum.at(rank.reshape(-1), place, reached)
            first = reached == rank.reshape(-1)[place]
            best.reshape(-1)[place[first]] = dart[first]
            layer, below, above = layer + 1, above, above * 2
        todo &= np.isinf(rank).any(1)
        low += width
        width = min(low, WIDEST)
        interval += 1
    return best


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, mark_a, mark_b, bands): fingerprint of the shingle set and one hash per band."""

    def sketch(batches):
        for batch in batches:
            batch = batch[batch["text"].notna()]
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy("int64")
            for start, stop in chunks_by_size(texts):
                row, element, count = shingles(texts[start:stop])
                n = stop - start
                signature = signatures(row, element, np.ones(count.size), n)
                bands = np.zeros((n, BANDS), np.uint64)
                for k in range(ROWS):
                    bands = mixed(bands * STEP + signature[:, k * BANDS : (k + 1) * BANDS])
                bands = mixed(bands + np.arange(1, BANDS + 1, dtype=np.uint64) * STEP)
                marks = np.zeros((2, n), np.uint64)
                np.add.at(marks[0], row, element)
                np.add.at(marks[1], row, mixed(element + STEP))
                yield pd.DataFrame(
                    {
                        "doc_id": ids[start:stop],
                        "mark_a": marks[0].view("int64"),
                        "mark_b": marks[1].view("int64"),
                        "bands": list(bands.view("int64")),
                    }
                )

    schema = "doc_id bigint, mark_a bigint, mark_b bigint, bands array<bigint>"
    rows = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInPandas(sketch, schema)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, shingles): the distinct shingle hashes of every text, shortened to 32 bits."""

    def read(batches):
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy("int64")
            for start, stop in chunks_by_size(texts):
                row, element, _ = shingles(texts[start:stop])
                cuts = np.searchsorted(row, np.arange(1, stop - start))
                short = (element >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pd.DataFrame({"doc_id": ids[start:stop], "shingles": np.split(short, cuts)})

    return docs.select("doc_id", "text").mapInPandas(read, "doc_id bigint, shingles array<int>")


def links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets have a Jaccard similarity of at least ``SIMILARITY``."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    alike = both >= SIMILARITY * (F.size("set_a") + F.size("set_b") - both)
    # Sizes alone rule out many pairs before the sets are compared.
    near = F.least(F.size("set_a"), F.size("set_b")) >= SIMILARITY * F.greatest(F.size("set_a"), F.size("set_b"))
    return pairs.join(left, "a").join(right, "b").filter(near).filter(alike).select("a", "b")


def components(edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node of every connected component of the edges (a, b).

    Each round takes the smallest label among the neighbours and then the label of that label, so that long chains
    shorten by half or more per round.
    """
    both = stored(edges.union(edges.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        seen = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
        better = seen.agg(F.min("label").alias("near")).join(labels, "node")
        better = better.select("node", F.col("label").alias("old"), F.least("near", "label").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        new = stored(
            better.join(jump, "label", "left").select("node", "old", F.coalesce("next", "label").alias("label")), "labels"
        )
        labels = new.select("node", "label")
        if new.filter("old <> label").isEmpty():
            return labels


def first_pairs(banded: DataFrame) -> DataFrame:
    """Distinct pairs (a, b), b being the smallest doc_id of a band that holds both."""
    pivots = banded.groupBy("band").agg(F.min("doc_id").alias("b"))
    return banded.join(stored(pivots, "pivots"), "band").filter("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()


def size_class(size: int) -> int:
    return int(np.log(size) / np.log(SIZE_STEP) + 1e-9)


def rare_shingles(docs: DataFrame) -> DataFrame:
    """(key, rest, doc_id, label, size, side): where documents (doc_id, label, shingles) meet those of each size class.

    Shingles are ordered from rare to common. Two sets that reach the limit share so many shingles that the first common
    one lies near the beginning of both; how near depends on both sizes, hence one key per shingle and pair of size
    classes. ``rest`` counts the shingles from there on, the most that the two can share. ``side`` tells the two size
    classes apart; partners have sides that add up to 2.
    """
    counts = docs.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"))
    # At most average length / COMMON_SHARE rows. Any order gives the same links, this one gives few pairs to check.
    common = counts.filter(F.col("n") > max(COMMON_COUNT, COMMON_SHARE * docs.count())).toPandas().sort_values("shingle")
    shared = docs.sparkSession.sparkContext.broadcast((common["shingle"].to_numpy("int32"), common["n"].to_numpy("int64")))

    def meet(batches):
        known, number = shared.value
        for batch in batches:
            parts = []
            for doc_id, label, own in zip(batch["doc_id"], batch["label"], batch["shingles"]):
                own = np.asarray(own, np.int32)
                size = own.size
                if not size:
                    continue
                place = np.searchsorted(known, own)
                held = np.zeros(size, np.int64)
                hit = np.flatnonzero(place < known.size)
                hit = hit[known[place[hit]] == own[hit]]
                held[hit] = number[place[hit]]
                own = mixed(own[np.lexsort((own, held))].astype(np.uint64))
                mine = size_class(size)
                least, most = int(np.ceil(SIMILARITY * size - 1e-6)), int(size / SIMILARITY + 1e-6)
                for other in range(size_class(least), size_class(most) + 1):
                    smallest = max(least, int(SIZE_STEP**other * (1 - 1e-6)))
                    needed = int(np.ceil(SIMILARITY / (1 + SIMILARITY) * (size + smallest) - 1e-6))
                    n = size - needed + 1
                    if n < 1:
                        continue
                    pair = min(mine, other) * 4096 + max(mine, other) + 1
                    key = mixed(own[:n] + np.uint64(pair * int(STEP) % 2**64)).view("int64")
                    side = 1 + (mine > other) - (mine < other)
                    parts.append((key, size - np.arange(n), doc_id, label, size, side))
            if parts:
                lengths = [len(part[0]) for part in parts]
                columns = {name: np.concatenate([part[k] for part in parts]) for k, name in enumerate(["key", "rest"])}
                for k, name in enumerate(["doc_id", "label", "size", "side"], 2):
                    columns[name] = np.repeat([part[k] for part in parts], lengths)
                yield pd.DataFrame(columns)

    return docs.select("doc_id", "label", "shingles").mapInPandas(
        meet, "key bigint, rest int, doc_id bigint, label bigint, size int, side int"
    )


def remaining_pairs(banded: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of different classes, from bands with several classes, that can reach ``SIMILARITY``."""
    marked = banded.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    marked = stored(marked.withColumn("label", F.coalesce("label", "doc_id")), "marked")
    several = marked.groupBy("band").agg(F.min("label").alias("x"), F.max("label").alias("y")).filter("x <> y")
    unsettled = marked.join(several.select("band"), "band").select("doc_id", "label").distinct()
    met = stored(rare_shingles(stored(sets.join(unsettled, "doc_id"), "unsettled")), "rare-shingles")
    # Members of a key's largest class need no comparison among themselves: one side of each pair is from another class.
    classes = met.groupBy("key", "label").agg(F.count("*").alias("n"), F.min("side").alias("x"), F.max("side").alias("y"))
    classes = classes.groupBy("key").agg(
        F.max(F.struct("n", "label"))["label"].alias("largest"), F.count("*").alias("n"), (F.min("x") + F.max("y")).alias("sides")
    )
    classes = classes.filter("n > 1 and sides = 2")
    met = stored(met.join(classes.select("key", "largest"), "key"), "meetings")
    one = met.filter("label <> largest").select(
        "key", (2 - F.col("side")).alias("side"), *[F.col(c).alias(f"{c}_a") for c in ("rest", "doc_id", "label", "size")]
    )
    enough = F.least("rest_a", "rest") >= SIMILARITY / (1 + SIMILARITY) * (F.col("size_a") + F.col("size")) - 1e-6
    pairs = one.join(met, ["key", "side"]).filter("label_a <> label").filter(enough)
    pairs = pairs.select(F.least("doc_id_a", "doc_id").alias("a"), F.greatest("doc_id_a", "doc_id").alias("b"))
    return pairs.distinct()


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id) per document; ``class_id`` is the smallest doc_id of its class of near duplicates.

    Two documents are near duplicates when their sets of five-word shingles have a similarity of at least 0.8. Texts of
    fewer words, and equal texts without words, match only as a whole. A document with a null text is alone in its
    class; rows without a doc_id are left out; a repeated doc_id is one document. An empty table gives an empty result.
    """
    sketched = stored(sketches(docs), "sketches")
    # Stored before the join, so that the join can split a large group of copies over several tasks.
    copies = stored(sketched.groupBy("mark_a", "mark_b").agg(F.min("doc_id").alias("copy_of")), "copies")
    members = stored(sketched.join(copies, ["mark_a", "mark_b"]).select("doc_id", "copy_of", "bands"), "members")
    remove_work_dirs(sketched)
    remove_work_dirs(copies)
    banded = members.filter("doc_id = copy_of").select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    banded = stored(banded.join(shared, "band"), "bands")
    wanted = banded.select("doc_id").distinct()
    texts = docs.filter(F.col("text").isNotNull()).select(F.col("doc_id").cast("bigint"), "text")
    sets = stored(shingle_sets(texts.join(wanted.hint("shuffle_hash"), "doc_id")).dropDuplicates(["doc_id"]), "shingles")
    found = stored(links(first_pairs(banded), sets), "links")
    more = stored(links(remaining_pairs(banded, components(found), sets), sets), "links")
    labels = components(found.union(more))
    remove_work_dirs(sets)
    labelled = members.join(labels.withColumnRenamed("node", "copy_of"), "copy_of", "left")
    classes = labelled.select("doc_id", F.coalesce("label", "copy_of").alias("class_id"))
    alone = docs.filter(F.col("text").isNull() & F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"))
    return classes.union(alone.withColumn("class_id", F.col("doc_id"))).groupBy("doc_id").agg(
        F.min("class_id").alias("class_id")
    )


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, root, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row, the first, of every near-duplicate class; same columns.

    Rows are compared one by one, whatever their doc_id: repeated rows leave one, different texts with one doc_id both stay,
    and rows without a doc_id are compared like others. Rows with a null text all stay.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    classes = near_duplicate_classes(rows.select(F.col("_row").alias("doc_id"), "text"))
    dropped = classes.filter("class_id <> doc_id").select(F.col("doc_id").alias("_row"))
    return rows.join(dropped.hint("shuffle_hash"), "_row", "left_anti").select(*docs.columns)
