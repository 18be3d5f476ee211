"""Best-fit decreasing packing of tokenised documents into sequences of fixed capacity.

A piece's place depends only on its length and its rank among the pieces of that length, so the packing is planned on
the histogram of lengths, which has at most ``capacity`` rows whatever the corpus. Bins with equal space left are held
as ranges of bin numbers; a segment tree over the remaining capacities finds the tightest open bins in logarithmic
time, and a run of equal pieces enters a range of bins in one step. The result equals placing the pieces one by one,
longest first, over the whole corpus.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.llm.common import chunks_by_size, read_table, stored, tokenizer_file

CAPACITY = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 1_200_000


class OpenBins:
    """Ranges of open bins by remaining capacity, with a segment tree to find the tightest fit."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(self.leaves)]
        self.filled = [0] * (2 * self.leaves)  # non-empty capacities below each node

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1

    def add(self, room: int, first: int, count: int) -> None:
        if not self.ranges[room]:
            self._count(room, 1)
        self.ranges[room].append((first, count))

    def take(self, room: int) -> tuple[int, int]:
        taken = self.ranges[room].pop()
        if not self.ranges[room]:
            self._count(room, -1)
        return taken

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length`` that an open bin has."""
        node = length + self.leaves
        if self.filled[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.filled[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.filled[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None


def plan_bins(histogram: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Runs (length, rank, bin, offset): pieces of ``length`` from ``rank`` on go to consecutive bins from ``bin`` on."""
    bins, runs, opened = OpenBins(capacity), [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = bins.tightest(length)
            if room is None:
                room, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            else:
                first, count = bins.take(room)
            # A bin stays the tightest until no further piece fits, so bins are filled one after the other.
            fits = room // length
            full = min(count, left // fits)
            rest = left - full * fits if full < count else 0
            for k in range(fits):
                pieces = full + (k < rest)
                if pieces:
                    runs.append((length, rank, first, capacity - room + k * length))
                    rank += pieces
            left -= full * fits + rest
            for used, start, number in (
                (fits, first, full),
                (rest, first + full, min(rest, 1)),
                (0, first + full + min(rest, 1), count - full - min(rest, 1)),
            ):
                if number:
                    bins.add(room - used * length, start, number)
    return pd.DataFrame(runs, columns=["length", "rank", "bin", "offset"]).astype("int64")


class CachedTokenizer:
    """Token ids as little-endian 32-bit bytes, with the ids of recent words kept.

    The vocabulary never joins text across white space, so a text's ids are its words' ids in order. Texts with control
    characters on whose class Python and the tokenizer disagree are encoded whole.
    """

    odd = re.compile("[\x1c-\x1f]")
    after_letter = re.compile(r"(?<=[a-zß-öø-ÿ])([.,])(?=\s)")  # a lone full stop or comma is a word of its own

    def __init__(self, definition: bytes) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.words: dict[str, bytes] = {}
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        """Encode new words; those of letters alone in one text, as each ends with a piece that marks a word's end."""
        plain = [w for w in words if w.isalpha() and w.isascii() or w.lower().isalpha() and len(w) == len(w.lower())]
        if plain:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.last[ids]) + 1
            if ends.size == len(plain):
                raw, start = ids.tobytes(), 0
                for word, end in zip(plain, ends.tolist()):
                    self.words[word] = raw[4 * start : 4 * end]
                    start = end
                words = [w for w in words if w not in self.words]
        self.words.update(zip(words, self.encode(words)))

    def words_of(self, text: str) -> list[str]:
        """Words with fewer spellings: the vocabulary knows lower case only (two letters are lowered differently)."""
        if "Σ" not in text and "İ" not in text:
            text = text.lower()
        return self.after_letter.sub(r" \1", text).split()

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [None if self.odd.search(text) else self.words_of(text) for text in texts]
        used = {word for words in split if words for word in words}
        new = used.difference(self.words)
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words.clear()
            new = used
        if new:
            self.learn(list(new))
        known = self.words
        return [
            self.encode([text])[0] if words is None else b"".join([known[w] for w in words])
            for text, words in zip(texts, split)
        ]


def token_pieces(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens per document, each with its place among equal lengths of its partition.

    Every document ends with the id 1, so a null or empty text is one piece of one token.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})

    def cut(batches):
        # The broadcast value lives as long as the Python worker, so its tasks share one tokenizer and its known words.
        worker = shared.value
        tokenizer = worker["tokenizer"] = worker.get("tokenizer") or CachedTokenizer(worker["vocabulary"])
        part, seen = TaskContext.get().partitionId(), {}
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            texts = [text if isinstance(text, str) else "" for text in batch["text"]]
            encoded = (ids for a, b in chunks_by_size(texts) for ids in tokenizer(texts[a:b]))
            for doc_id, ids in zip(batch["doc_id"], encoded):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    chunk = ids[at : at + 4 * capacity]
                    length = len(chunk) // 4
                    place = seen[length] = seen.get(length, -1) + 1
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(chunk), part, place))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"]).astype(
                {"doc_id": "Int64"}
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, place bigint"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(cut, schema)


def pack(docs: DataFrame, vocabulary: bytes | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Place every document (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Only documents above the
    capacity are cut. Repeated rows are packed as often as they come; an empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, vocabulary or tokenizer_file(VOCABULARY), capacity), "token-pieces")
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    )
    first = counts.select("part", "length", F.coalesce(before, F.lit(0)).alias("first"))
    # At most one row per token count up to the capacity.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.sparkContext.broadcast(plan_bins(histogram, capacity))

    def place(batches):
        runs = plan.value
        key = runs["length"].to_numpy() << 44 | runs["rank"].to_numpy()
        order = np.argsort(key)
        key, columns = key[order], {c: runs[c].to_numpy()[order] for c in ("rank", "bin", "offset")}
        for batch in batches:
            rank = (batch["first"] + batch["place"]).to_numpy("int64")
            run = np.searchsorted(key, batch["length"].to_numpy("int64") << 44 | rank, "right") - 1
            yield batch.drop(columns=["part", "place", "first"]).assign(
                sequence_id=columns["bin"][run] + rank - columns["rank"][run], offset=columns["offset"][run]
            )

    schema = (
        "length bigint, doc_id bigint, piece int, start bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    )
    placed = pieces.join(first, ["part", "length"]).select(
        "length", F.col("doc_id"), "piece", "start", "ids_crc32", "part", "place", "first"
    )
    return placed.mapInPandas(place, schema).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack(read_table(spark, root, "documents"))
