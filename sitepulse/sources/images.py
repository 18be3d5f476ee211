"""Image folders as tables: one row per readable image, and the pixel table the raster jobs read."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIXEL_SCHEMA = "image_id string, y int, x int, r int, g int, b int"


PHOTOS = "*.{[jJ][pP][gG],[pP][nN][gG]}"


def scan_images(spark: SparkSession, folder: str, recursive: bool = True, pattern: str = "*", drop_invalid: bool = True) -> DataFrame:
    """Every readable image under ``folder``: path, image_id (file name without extension), width, height,
    channels and the decoded bytes (row-major, BGR or BGRA order). Files the image source cannot decode are dropped, or
    kept with a width of -1."""
    df = (
        spark.read.format("image")
        .option("dropInvalid", drop_invalid)
        .option("recursiveFileLookup", recursive)
        .option("pathGlobFilter", pattern)
        .load(folder)
    )
    return df.select(
        F.col("image.origin").alias("path"),
        F.regexp_extract(F.col("image.origin"), r"([^/]+?)(\.[^./]*)?$", 1).alias("image_id"),
        F.col("image.width").alias("width"),
        F.col("image.height").alias("height"),
        F.col("image.nChannels").alias("channels"),
        F.col("image.data").alias("data"),
    )


def band_sums(images: DataFrame) -> DataFrame:
    """(path, width, height, red, green, blue): size of every image of ``scan_images`` and the sum of each band.

    Single-band images count in all three; an image that could not be decoded has NULL sums.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for width, channels, data in zip(*(batch.column(c).to_pylist() for c in ("width", "channels", "data"))):
                bands = np.frombuffer(data, np.uint8).reshape(-1, channels).sum(0, dtype=np.int64) if width > 0 else [None]
                sums.append(list(bands[2::-1]) if len(bands) > 2 else [bands[0]] * 3)
            columns = [pa.array([row[n] for row in sums], pa.int64()) for n in range(3)]
            sizes = [batch.column(c) for c in ("path", "width", "height")]
            yield pa.RecordBatch.from_arrays([*sizes, *columns], ["path", "width", "height", "red", "green", "blue"])

    rows = images.select("path", "width", "height", "channels", "data")
    return rows.mapInArrow(add, "path string, width int, height int, red bigint, green bigint, blue bigint")


def _line_pixels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        parts = []
        for image_id, y, width, channels, line in zip(pdf["image_id"], pdf["y"], pdf["width"], pdf["channels"], pdf["line"]):
            a = np.frombuffer(line, dtype=np.uint8).reshape(int(width), int(channels)).astype("int32")
            if channels == 1:
                r, g, b = a[:, 0], None, None
            else:
                b, g, r = a[:, 0], a[:, 1], a[:, 2]
            parts.append(
                pd.DataFrame(
                    {
                        "image_id": image_id,
                        "y": np.int32(y),
                        "x": np.arange(int(width), dtype="int32"),
                        "r": r,
                        "g": pd.array(g, dtype="Int32") if g is not None else pd.array([None] * int(width), dtype="Int32"),
                        "b": pd.array(b, dtype="Int32") if b is not None else pd.array([None] * int(width), dtype="Int32"),
                    }
                )
            )
        if parts:
            yield pd.concat(parts, ignore_index=True)


def image_pixels(images: DataFrame) -> DataFrame:
    """One row per pixel (image_id, y, x, r, g, b), the layout of raster pixel tables; single-channel images leave
    g and b NULL.

    Each image is cut into scanlines on the JVM side (one array of line slices, then one row per line), and
    NumPy decodes a line's bytes into its pixels, so Python sees bounded rows rather than whole images.
    """
    stride = F.col("width") * F.col("channels")
    lines = images.select(
        "image_id",
        "width",
        "channels",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.col("height") - 1),
                lambda y: F.substring(F.col("data"), y * stride + 1, stride),
            )
        ).alias("y", "line"),
    ).where(F.col("width") > 0)
    return lines.mapInPandas(_line_pixels, PIXEL_SCHEMA)
