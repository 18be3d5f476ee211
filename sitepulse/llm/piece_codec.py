"""SentencePiece byte-pair encoding and decoding in vectorised merge rounds.

All new words of a batch are merged together: their symbols lie in one flat array, each round finds the best-ranked
neighbouring pair of every word, merges its occurrences from the left, and closes the gaps, until no word has a pair
left. Words seen before keep their ids. The result equals the library's merging of one pair at a time:

* No piece continues after white space or across a line break, so words are independent.
* Occurrences of a pair are merged in one round unless the new symbol could start a merge of equal or better rank
  before the next occurrence; then the round merges only the first one.
"""

from __future__ import annotations

import hashlib
import heapq
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.common import chunks_by_size, read_table, tokenizer_file

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
CACHED_WORDS = 600_000
LONG_WORD = 400  # symbols from which a word is merged on its own
NONE = np.iinfo(np.int64).max


class PieceCodec:
    """Encoder and decoder for a BPE model with byte fallback, a leading space mark and no text normalisation."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(size)]
        byte_ids = [i for i in range(size) if library.is_byte(i)]
        plain = [i for i in range(size) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.ids = {names[i]: i for i in plain}
        self.byte_id = {int(names[i][3:5], 16): i for i in byte_ids}
        self.size = size
        # Pieces as bytes, for decoding.
        raw = [b""] * size
        for i in plain:
            raw[i] = names[i].replace(SPACE, " ").encode()
        for value, i in self.byte_id.items():
            raw[i] = bytes([value])
        self.raw = raw
        # Ranks by falling score, and every way to put a piece together from two others.
        scores = sorted({library.get_score(i) for i in plain}, reverse=True)
        place = {score: rank for rank, score in enumerate(scores)}
        rank = {i: place[library.get_score(i)] for i in plain}
        pairs, self.restarts = {}, np.zeros(size, bool)
        for i in plain:
            for cut in range(1, len(names[i])):
                left, right = self.ids.get(names[i][:cut]), self.ids.get(names[i][cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = (rank[i], i)
                    for part in (left, right):
                        self.restarts[part] |= len(names[part]) > 1 and rank[i] <= rank[part]
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k][0] for k in self.keys.tolist()], np.int64)
        self.merged = np.array([pairs[k][1] for k in self.keys.tolist()], np.int64)
        self.names = [str(i) for i in range(size)]
        self.by_point = np.full(0x110000, -1, np.int32)
        for name, i in self.ids.items():
            if len(name) == 1:
                self.by_point[ord(name)] = i
        self.words: dict[str, tuple[bytes, str]] = {}

    def symbols(self, word: str) -> list[int]:
        """Ids of single characters; a character without a piece becomes its bytes, which no pair contains."""
        out = []
        for char in word:
            known = self.ids.get(char)
            out.extend([self.byte_id[b] for b in char.encode("utf-8", "replace")] if known is None else [known])
        return out

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word's ids end."""
        lengths = np.array([len(w) for w in words], np.int64)
        symbol = self.by_point[np.frombuffer("".join(words).encode("utf-32-le", "replace"), "<u4")].astype(np.int64)
        word = np.repeat(np.arange(len(words)), lengths)
        # Long words, and words with characters that have no piece, are spelled out one by one.
        apart = lengths > LONG_WORD
        apart[word[symbol < 0]] = True
        spelled = {i: self.symbols(words[i]) for i in np.flatnonzero(apart).tolist()}
        long = {i: self.merge_long(s) for i, s in spelled.items() if len(s) > LONG_WORD}
        short = [(i, s) for i, s in spelled.items() if i not in long]
        plain = ~apart[word]
        symbol = np.concatenate([symbol[plain], np.array([x for _, s in short for x in s], np.int64)])
        word = np.concatenate([word[plain], np.repeat([i for i, _ in short], [len(s) for _, s in short]).astype(np.int64)])
        finished = [(np.full(len(ids), i), np.array(ids, np.int64)) for i, ids in long.items()]
        while symbol.size:
            key = symbol[:-1] * self.size + symbol[1:]
            found = np.minimum(np.searchsorted(self.keys, key), self.keys.size - 1)
            valid = (self.keys[found] == key) & (word[:-1] == word[1:])
            rank = np.append(np.where(valid, self.ranks[found], NONE), NONE)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, word.size)))
            finished.append((word[best == NONE], symbol[best == NONE]))
            hit = np.flatnonzero((rank == best) & (best < NONE))
            if not hit.size:
                break
            new = self.merged[found[hit]]
            # Of overlapping occurrences every second one is merged; where a merge could start a better one, the first.
            run = np.append(True, np.diff(hit) > 1)
            start = hit[np.maximum.accumulate(np.where(run, np.arange(hit.size), 0))]
            leading = np.append(True, word[hit[1:]] != word[hit[:-1]])
            lone = np.maximum.accumulate(np.where(leading, np.arange(hit.size), 0))
            use = ((hit - start) % 2 == 0) & (leading | ~self.restarts[new[lone]])
            symbol[hit[use]] = new[use]
            keep = best < NONE
            keep[hit[use] + 1] = False
            symbol, word = symbol[keep], word[keep]
        word, symbol = (np.concatenate(x) for x in zip(*finished)) if finished else (word, symbol)
        order = np.argsort(word, kind="stable")
        return symbol[order], np.searchsorted(word[order], np.arange(1, len(words) + 1))

    def merge_long(self, symbols: list[int]) -> list[int]:
        """The same merges for one long word, by a queue of pairs."""
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols):
                pair = self.pairs.get(symbols[left] * self.size + symbols[right])
                if pair:
                    heapq.heappush(queue, (pair[0], left, right, pair[1]))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while queue:
            _, left, right, new = heapq.heappop(queue)
            same = symbols[left] >= 0 and after[left] == right
            if same and self.pairs.get(symbols[left] * self.size + symbols[right], (0, -1))[1] == new:
                symbols[left], symbols[right] = new, -1
                after[left] = after[right]
                if after[right] < len(symbols):
                    before[after[right]] = left
                offer(before[left], left)
                offer(left, after[left])
        return [s for s in symbols if s >= 0]

    def prepare(self, texts: list[str]) -> list[list[str]]:
        """Split the texts into words and make sure that the ids of all of them are known."""
        split = [WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        new = {word for words in split for word in words}.difference(self.words)
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words.clear()
            new = {word for words in split for word in words}
        new = list(new)
        ids, ends = self.merge_words(new)
        raw, names, start = ids.astype("<u4").tobytes(), [self.names[i] for i in ids.tolist()], 0
        for word, end in zip(new, ends.tolist()):
            self.words[word] = (raw[4 * start : 4 * end], ",".join(names[start:end]))
            start = end
        return split

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(b"".join([self.words[w][0] for w in words]), "<u4") for words in self.prepare(texts)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space mark that encoding puts in front."""
        raw = self.raw
        text = b"".join([raw[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def encode_documents(docs: DataFrame, model: bytes | None = None) -> DataFrame:
    """(doc_id, ids, text) per row of ``docs``: the ids of the whole text and what they decode to.

    A null text counts as empty and has no ids; repeated rows are returned as often as they come.
    """
    return _coded(docs, model, "ids array<int>, text string", lambda ids, names, text: (ids.astype("int32"), text))


def encoding_digests(docs: DataFrame, model: bytes | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) per row of ``docs``."""

    def digest(ids: np.ndarray, names: str, text: str) -> tuple:
        return ids.size, hashlib.sha256(names.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    return _coded(docs, model, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digest)


def _coded(docs: DataFrame, model: bytes | None, columns: str, describe) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast({"model": model or tokenizer_file(VOCABULARY)})
    names = ["doc_id", *(column.split()[0] for column in columns.split(", "))]

    def code(batches):
        # The broadcast value lives as long as the Python worker, so its tasks share one codec and its known words.
        worker = shared.value
        codec = worker["codec"] = worker.get("codec") or PieceCodec(worker["model"])
        for batch in batches:
            texts = [text if isinstance(text, str) else "" for text in batch["text"]]
            for start, stop in chunks_by_size(texts):
                rows = []
                for words in codec.prepare(texts[start:stop]):
                    found = [codec.words[w] for w in words]
                    ids = np.frombuffer(b"".join([f[0] for f in found]), "<u4")
                    rows.append(describe(ids, ",".join([f[1] for f in found]), codec.decode(ids)))
                out = pd.DataFrame(rows, columns=names[1:])
                out.insert(0, "doc_id", batch["doc_id"].iloc[start:stop].astype("Int64").to_numpy())
                yield out

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(code, f"doc_id bigint, {columns}")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    return encoding_digests(read_table(spark, root, "documents"))
