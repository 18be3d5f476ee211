"""Table access and intermediate storage shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.session import new_work_dir

SPACE, BREAK = 32, 10  # space and line end


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor can reach, so a lost executor costs no recomputation and
    the planner knows the size of the table.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_batches(spark: SparkSession, size: int) -> Iterator[None]:
    """Within this context rows reach Python functions in batches of about ``size`` bytes, and at least one row.

    Otherwise a batch holds a number of rows, and its memory, which is taken several times over, grows with their texts.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def whole_text(column: str = "text") -> Column:
    """The text as a string; a missing text counts as an empty one."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a vocabulary file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as handle:
        return handle.read()


def chunks_by_size(texts: list, limit: int = 2_000_000):
    """Yield (first, last) ranges of ``texts`` holding about ``limit`` characters, and at least one text, each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def split_words(texts: pa.Array, read_as: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of all texts, and for every word its number among them, its text and its piece.

    ``read_as`` maps bytes to what they count as: ``SPACE`` ends a word, ``BREAK`` a piece. Each text must end with a break.
    """
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = read_as[np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]]
    inside = (data != SPACE) & (data != BREAK)
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, stops = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(stops - starts)])
    letters = np.ascontiguousarray(data[inside])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    piece = np.cumsum(data == BREAK, dtype=np.int32)[starts]
    text = np.searchsorted(ends[1:] - ends[0], starts, "right")
    return words.dictionary, words.indices.to_numpy(), text, piece
