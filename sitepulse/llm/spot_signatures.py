"""Document fingerprints from the words that follow common words.

Common words such as "the" or "of" are frequent in prose and rare in menus and lists. Each of them, with the next
``CHAIN`` content words, is a signature of the place where it stands; the set of all signatures is the fingerprint. An edit
changes only the signatures around it, so the share of common signatures (Jaccard) tells how much of two texts is alike.
Tables and lists, which hold few common words, get signatures from one content word in ``SPARSE`` as well.

Searches split the fingerprints by set length: sets that reach a given likeness have similar lengths, and share at least one
of their first signatures. Only such pairs are compared.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.common import chunks_by_size, read_table, split_words, whole_text

CHAIN = 2
LIKENESS = 0.8
SPARSE = 8  # one content word in so many, chosen by its hash, starts a signature too
RANGE_ROWS = 10_000  # documents per range of ids; the driver holds one id for each range

# Common words after which signatures start: articles, prepositions, pronouns and forms of "to be" and "to have" in English,
# Spanish, French and German.
ANCHORS = """
a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they this to was
were which with
al como con de del el en es esta la las lo los más no para pero por que se su sus un una y
au aux avec ce ces dans des du elle est et il je le les leur mais ne ou par pas plus pour qui sa ses son sont sur une
als auch auf aus bei das dem den der die ein eine einen er für hat ich im ist mit nach nicht sich sie sind und von war wie zu
""".split()

# Bytes as they count: letters and digits form words (beyond ASCII all bytes do), a line end closes a text.
READ_AS = np.full(256, 32, np.uint8)
READ_AS[[10, *range(48, 58), *range(97, 123), *range(128, 256)]] = [10, *range(48, 58), *range(97, 123), *range(128, 256)]

FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def text_hash(text: str) -> int:
    return int.from_bytes(hashlib.sha256(text.encode()).digest()[:4], "little")


def signature_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct 32-bit signatures of every text.

    The beginning of a text counts as a common word, so that short texts have a signature too. A text without content words
    has one signature of all its characters; an empty one has none.
    """
    lines = pa.array([text.lower().replace("\n", " ") + "\n" for text in texts], pa.large_string())
    words, word, text, _ = split_words(lines, READ_AS)
    words = words.to_numpy(zero_copy_only=False)
    code = pd.util.hash_array(words, categorize=False)
    common = np.isin(words, ANCHORS)[word]
    content = np.flatnonzero(~common)
    anchors = np.flatnonzero(common | (code % np.uint64(SPARSE) == 0)[word])
    # (text, hash of the anchor, number of the first content word after it)
    begin = np.searchsorted(text[content], np.arange(len(texts)))
    owner = np.concatenate([text[anchors], np.arange(len(texts))])
    mark = np.concatenate([code[word[anchors]], np.ones(len(texts), np.uint64)])
    follows = np.concatenate([np.searchsorted(content, anchors, "right"), begin])
    whole = np.ones(len(owner), bool)
    for k in range(CHAIN):
        at = np.minimum(follows + k, max(len(content) - 1, 0))
        own = (follows + k < len(content)) & (text[content[at]] == owner if len(content) else False)
        mark = (mark ^ (mark >> np.uint64(31))) * FACTORS[0]
        mark = mark + np.where(own, code[word[content[at]]] if len(content) else np.uint64(0), np.uint64(0)) * FACTORS[1 + k % 2]
        first_of_text = np.arange(len(owner)) >= len(anchors)
        whole &= own | (first_of_text & (k > 0))
    mark = (mark ^ (mark >> np.uint64(29))) * FACTORS[2]
    short = (mark >> np.uint64(32)).astype(np.int64)
    both = np.unique(owner[whole].astype(np.int64) << 32 | short[whole])
    sets = np.split((both & 0xFFFFFFFF).astype(np.uint32), np.searchsorted(both >> 32, np.arange(1, len(texts))))
    return [
        found if found.size or not text else np.array([text_hash(text)], np.uint32) for found, text in zip(sets, texts)
    ]


def printed(signatures: np.ndarray) -> str:
    """A fingerprint as text: the sorted signatures, four bytes each, in base64."""
    return base64.b64encode(signatures.astype("<u4").tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two signature sets; two empty ones are alike."""
    if not a.size or not b.size:
        return float(a.size == b.size)
    shared = np.intersect1d(a, b, assume_unique=True).size
    return shared / (a.size + b.size - shared)


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, signatures) per row of ``docs``: the sorted signature set of the text, empty for a null or empty text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, stop in chunks_by_size(texts):
                sets = [s.astype(np.int64) for s in signature_sets(texts[start:stop])]
                found = pa.array(sets, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[start:stop], found], ["doc_id", "signatures"])

    rows = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    return rows.mapInArrow(read, "doc_id bigint, signatures array<bigint>")


def matches(queries: DataFrame, prints: DataFrame, least: float = LIKENESS) -> DataFrame:
    """(query_id, doc_id, likeness): fingerprints in ``prints`` that are alike by ``least`` or more to one in ``queries``.

    Both are tables of (doc_id, signatures). Equal fingerprints in ``prints`` are compared once and reported for each of
    their documents. Lengths fall into classes whose bounds grow by the factor 1 / ``least``, so partners stand in the same
    or in neighbouring classes; of ``n`` signatures the first ``n - ceil(least * n) + 1`` must hold a common one. Empty
    fingerprints have no partners.
    """
    size = F.size("signatures")
    length_class = F.floor(F.log(size) / -np.log(least))
    leading = lambda name: F.slice(name, 1, (F.size(name) - F.ceil(least * F.size(name) - 1e-9) + 1).cast("int"))
    kept = prints.filter(size > 0).select("doc_id", "signatures", F.xxhash64("signatures").alias("group"))
    groups = kept.groupBy("group", "signatures").agg(F.count("*").alias("copies"))
    keys = groups.select("group", "signatures", length_class.alias("class"), F.explode(leading("signatures")).alias("key"))
    asked = queries.filter(size > 0).select(F.col("doc_id").alias("query_id"), F.col("signatures").alias("wanted"), length_class.alias("c"))
    asked = asked.withColumn("class", F.explode(F.array(*[F.col("c") + k for k in (-1, 0, 1)])))
    asked = asked.select("query_id", "wanted", "class", F.explode(leading("wanted")).alias("key"))
    n, m = F.size("signatures"), F.size("wanted")
    shared = F.size(F.array_intersect("signatures", "wanted"))
    # Of several common leading signatures the smallest one reports the pair.
    first = F.array_min(F.array_intersect(leading("signatures"), leading("wanted")))
    pairs = asked.join(keys, ["class", "key"]).filter(F.least(n, m) >= least * F.greatest(n, m)).filter(first == F.col("key"))
    pairs = pairs.withColumn("likeness", shared / (n + m - shared)).filter(F.col("likeness") >= least)
    return pairs.select("query_id", "group", "signatures", "likeness").join(kept, ["group", "signatures"]).select(
        "query_id", "doc_id", "likeness"
    )


def in_order(docs: DataFrame) -> DataFrame:
    """(doc_id, text, part, guest), sorted within partitions so that every document precedes the next one by doc_id.

    Documents are dealt into ranges of ids. Each range also receives the first document of the next one as its last row,
    marked as ``guest``; the last range receives the first document of all.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    ranges = rows.count() // RANGE_ROWS + 1
    parts = rows.select("doc_id").repartitionByRange(ranges, "doc_id").select("doc_id", F.spark_partition_id().alias("part"))
    firsts = parts.groupBy("part").agg(F.min("doc_id").alias("first")).filter("first is not null")
    bounds = np.sort(firsts.toPandas()["first"].to_numpy("int64"))

    @F.arrow_udf("array<int>")
    def ranges_of(ids: pa.Array) -> pa.Array:
        values = ids.fill_null(bounds[0] if len(bounds) else 0).to_numpy()
        own = np.maximum(np.searchsorted(bounds, values, "right") - 1, 0)
        leads = bounds[own] == values if len(bounds) else np.ones(len(values), bool)
        before = (own - 1) % max(len(bounds), 1)
        return pa.array([[a, b] if first else [a] for a, b, first in zip(own.tolist(), before.tolist(), leads.tolist())], pa.list_(pa.int32()))

    dealt = rows.select("doc_id", "text", F.posexplode(ranges_of("doc_id")).alias("guest", "part"))
    return dealt.repartitionById(max(len(bounds), 1), "part").sortWithinPartitions("part", "guest", "doc_id", "text")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint of every document and of an edited version, whose second half is the beginning of the next document.

    The next document is the one with the next larger doc_id; the last is followed by the first. Repeated ids follow each
    other in the order of their texts, and a null id counts as the smallest. A null text is empty. An empty table gives an
    empty result.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, guests = [], [], []
        for batch in batches:
            ids += batch.column("doc_id").to_pylist()
            texts += batch.column("text").to_pylist()
            guests += batch.column("guest").to_pylist()
            for start, stop in chunks_by_size(texts[:-1]):
                own = range(start, stop)
                edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in own]
                sets = signature_sets([*texts[start : stop + 1], *edited])
                changed = sets[stop - start + 1 :]
                columns = {
                    "doc_id": pa.array(ids[start:stop], pa.int64()),
                    "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
                    "fingerprint": pa.array([printed(sets[i - start]) for i in own]),
                    "edited_fingerprint": pa.array([printed(found) for found in changed]),
                    "near_edited": pa.array([likeness(a, b) for a, b in zip(sets, changed)]),
                    "near_next": pa.array([likeness(sets[i - start], sets[i - start + 1]) for i in own]),
                }
                found = pa.RecordBatch.from_pydict(columns)
                yield found.filter(pa.array([not guest for guest in guests[start:stop]]))
            ids, texts, guests = ids[-1:], texts[-1:], guests[-1:]

    schema = (
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double"
    )
    return in_order(docs).select("doc_id", "text", "guest").mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and how they change when half of the text does."""
    return compare_edited(read_table(spark, root, "documents"))
