"""Language identification with string kernels.

Texts are compared by the n-grams of letters they contain (n = 1, 2, 3): a presence kernel per n, normalised, and
blended by their mean. A Nystroem approximation needs only the kernel between a text and a fixed set of landmark texts,
so scoring a batch is one matrix product for the kernel and one for the one-versus-rest ridge regression on top.

The model is fitted on a bounded sample (at most ``SAMPLE_PER_LANGUAGE`` labelled texts of each language, chosen by hash).
Every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.common import read_table, whole_text

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 250
LANDMARKS_PER_LANGUAGE = 32
MAX_GRAMS = 20_000  # n-grams compared: those that most landmarks contain
RIDGE = 1e-3
LEAST_KNOWN = 0.4  # share of n-grams below which a text is in no known language
CODES = 128  # letter classes; 0 stands for everything between words
FOLDS, HELD_OUT = 4, 2


def letter_codes() -> np.ndarray:
    """Code of every character: Latin letters have their own, other letters share the rest, all else is 0."""
    codes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        if chr(point).isalpha():
            if 97 <= point <= 122:
                codes[point] = point - 96
            elif 0xDF <= point <= 0xFF:
                codes[point] = 27 + point - 0xDF
            else:
                codes[point] = 60 + (point * 2654435761 >> 12) % 68
    return codes


class GramReader:
    """Finds the distinct n-grams of a text as integer codes, in time linear in its length."""

    bounds = np.array([0, CODES, CODES + CODES**2, CODES + CODES**2 + CODES**3])

    def __init__(self) -> None:
        self.codes = letter_codes()
        self.seen = np.zeros(self.bounds[-1], np.int64)

    def grams(self, text: str) -> list[np.ndarray]:
        """Distinct 1-, 2- and 3-grams; three empty arrays for a text without letters."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
        letters = np.concatenate([[0], self.codes[points], [0]]).astype(np.int64)
        letters = letters[np.concatenate([[True], (letters[1:] > 0) | (letters[:-1] > 0)])]
        if letters.size < 3:
            return [np.zeros(0, np.int64)] * 3
        pairs = letters[:-1] * CODES + letters[1:]
        triples = pairs[:-1] * CODES + letters[2:]
        return [self.distinct(x + low) for x, low in zip((letters[letters > 0], pairs, triples), self.bounds)]

    def distinct(self, grams: np.ndarray) -> np.ndarray:
        order = np.arange(grams.size)
        self.seen[grams] = order
        return grams[self.seen[grams] == order]


@dataclass
class LanguageModel:
    languages: list[str]
    grams: np.ndarray  # codes of the compared n-grams
    landmarks: np.ndarray  # grams x landmarks, scaled so that a product gives the kernel
    weights: np.ndarray  # landmarks x languages

    def scorer(self):
        """A function from a list of texts to (language, score, share of known n-grams) arrays."""
        reader = GramReader()
        column = np.full(GramReader.bounds[-1], -1, np.int32)
        column[self.grams] = np.arange(self.grams.size)
        names = np.array([*self.languages, UNKNOWN], object)

        def score(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            found = np.full(len(texts), len(self.languages))
            scores, known_share = np.zeros(len(texts)), np.zeros(len(texts))
            for start in range(0, len(texts), 128):
                part = texts[start : start + 128]
                grams = [reader.grams(t) for t in part]
                rows, known = feature_rows(grams, column, self.grams.size)
                known_share[start : start + len(part)] = [np.mean(column[np.concatenate(g)] >= 0) if g[0].size else 0 for g in grams]
                if self.languages:
                    margins = (rows @ self.landmarks) @ self.weights
                    best = margins.argmax(1)
                    top = np.clip((margins[np.arange(len(part)), best] + 1) / 2, 0, 1)
                    found[start : start + len(part)] = np.where(known, best, len(self.languages))
                    scores[start : start + len(part)] = np.where(known, top, 0)
            return names[found], scores, known_share

        return score


def feature_rows(grams: list[list[np.ndarray]], column: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Presence rows scaled by each n-gram length's own norm, and whether a text has letters."""
    rows = np.zeros((len(grams), width), np.float32)
    for row, parts in zip(rows, grams):
        for part in parts:
            places = column[part]
            row[places[places >= 0]] = 1 / np.sqrt(3 * max(part.size, 1))
    return rows, np.array([bool(parts[0].size) for parts in grams], bool)


def fit(labelled: DataFrame) -> LanguageModel:
    """Fit on rows (doc_id, text, lang); rows without a language, an id or a letter are left out.

    Without any usable row the model knows no language and predicts ``und`` for everything.
    """
    usable = labelled.filter(
        F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & whole_text().rlike(r"\p{L}")
    )
    # Each of the sample's places goes to the first document, in hash order, among those dealt to it.
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.lit(SAMPLE_PER_LANGUAGE)).cast("int")
    first = F.min(F.struct(F.xxhash64("doc_id").alias("order"), "doc_id"))
    chosen = usable.groupBy("lang", place.alias("place")).agg(first["doc_id"].alias("doc_id"))

    def read(batches):
        reader = GramReader()
        for batch in batches:
            grams = [reader.grams(text) for text in batch["text"]]
            yield pd.DataFrame(
                {"lang": batch["lang"], "place": batch["place"]} | {f"g{n}": [g[n] for g in grams] for n in range(3)}
            )

    # The sample has a fixed number of rows per language, so it can be broadcast and its n-grams collected.
    texts = usable.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    schema = "lang string, place int, g0 array<bigint>, g1 array<bigint>, g2 array<bigint>"
    rows = texts.select("lang", "place", "text").mapInPandas(read, schema).toPandas()
    rows = rows.sort_values(["lang", "place"]).drop_duplicates(["lang", "place"])
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32), np.zeros((0, 0)))
    grams = [[np.asarray(g, np.int64) for g in parts] for parts in zip(rows["g0"], rows["g1"], rows["g2"])]
    is_landmark = (rows.groupby("lang").cumcount() < LANDMARKS_PER_LANGUAGE).to_numpy()
    landmark_grams = [g for g, use in zip(grams, is_landmark) if use]
    codes, held = np.unique(np.concatenate([g for parts in landmark_grams for g in parts]), return_counts=True)
    codes = np.sort(codes[np.lexsort((codes, -held))[:MAX_GRAMS]])
    column = np.full(GramReader.bounds[-1], -1, np.int32)
    column[codes] = np.arange(codes.size)
    features = feature_rows(grams, column, codes.size)[0]
    landmarks = features[is_landmark].T
    kernel = (features @ landmarks).astype(float)
    inner = kernel[is_landmark]
    targets = np.where(rows["lang"].to_numpy()[:, None] == np.array(languages, object)[None], 1.0, -1.0)
    system = kernel.T @ kernel + RIDGE * len(rows) * inner + 1e-6 * np.eye(len(inner))
    return LanguageModel(languages, codes, np.ascontiguousarray(landmarks), np.linalg.solve(system, kernel.T @ targets))


def predict(docs: DataFrame, model: LanguageModel, language: str = "lang_pred", score: str = "score", known: str = "") -> DataFrame:
    """``docs`` with the columns ``language`` and ``score`` (0 to 1), predicted from the whole ``text``.

    Columns of these names are replaced. ``known`` names a further column, if wanted: the share of the text's n-grams that
    the model has learned, in whatever language. A null text and a text without letters give ``und`` with score 0. Of equally
    good languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.grams, model.landmarks, model.weights))

    @F.arrow_udf("struct<language:string,score:double,known:double>")
    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = LanguageModel(*shared.value).scorer()
        for batch in texts:
            found = scorer([text or "" for text in batch.to_pylist()])
            yield pa.StructArray.from_arrays([pa.array(values) for values in found], ["language", "score", "known"])

    names = {"language": language, "score": score} | ({"known": known} if known else {})
    found = docs.drop(*names.values()).withColumn("_judged", judge(F.col("text").cast("string")))
    return found.withColumns({name: F.col(f"_judged.{field}") for field, name in names.items()}).drop("_judged")


def fold(column: str = "doc_id"):
    return F.crc32(F.col(column).cast("string")) % FOLDS


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of the training."""
    docs = read_table(spark, root, "documents")
    model = fit(docs.filter(fold() != HELD_OUT))
    rows = docs.select("doc_id", F.coalesce(fold() == HELD_OUT, F.lit(False)).alias("held_out"), "text")
    return predict(rows, model).select("doc_id", "held_out", "lang_pred", "score")


def documents_in_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents in which no language can be recognised; same columns.

    These are texts without letters, and texts of whose n-grams less than ``LEAST_KNOWN`` occur in any learned language.
    Without labelled documents nothing is learned, and every text with a letter stays.
    """
    model = fit(docs.filter(fold() != HELD_OUT))
    if not model.languages:
        return docs.filter(whole_text().rlike(r"\p{L}"))
    found = predict(docs, model, "_found_language", "_language_score", "_known_share")
    return found.filter((F.col("_found_language") != UNKNOWN) & (F.col("_known_share") >= LEAST_KNOWN)).select(*docs.columns)
