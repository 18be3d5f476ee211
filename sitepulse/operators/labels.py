"""Training labels: oriented-box label lines to upright, tiled, normalised labels, with split statistics.

Label lines are parsed with built-in string functions. Tiling needs no join of boxes against tiles: each image's
tile origins are an array, and a box finds the tiles holding its centre by filtering that array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.numeric import decimal_number

# Port label classes and their training ids.
PORT_CLASSES = ["ship", "harbor", "large-vehicle", "small-vehicle", "storage-tank"]

LABEL_TILE_SIZE = 1024
LABEL_TILE_OVERLAP = 200

# Classes of the activity-specific training sets, numbered in order.
TRAINING_SETS = {
    "retail": ["car", "equipment"],
    "industrial": ["warehouse", "equipment"],
    "city": ["car", "truck", "warehouse"],
}


def parse_oriented_lines(lines: DataFrame, classes: list[str] = PORT_CLASSES) -> DataFrame:
    """Lines ``x1 y1 ... x4 y4 class [difficulty]`` to corners, class and difficulty; malformed lines drop out.

    Kept: at least 9 whitespace-separated tokens, the first 8 numeric (a decimal comma fails), token 9 lower-cased
    in ``classes``. difficulty is token 10 as an integer, else 0.
    """
    tokens = F.split(F.regexp_replace(F.col("line"), r"^\s+|\s+$", ""), r"\s+")
    t = lines.withColumn("_t", tokens)
    nums = F.transform(F.slice(F.col("_t"), 1, 8), decimal_number)
    cls = F.lower(F.try_element_at(F.col("_t"), F.lit(9)))
    diff = F.coalesce(F.try_element_at(F.col("_t"), F.lit(10)).try_cast("int"), F.lit(0))
    t = t.select("split", "image_id", "line_no", nums.alias("coords"), cls.alias("class_name"), diff.alias("difficulty"), "_t")
    return t.where(
        (F.size("_t") >= 9)
        & F.forall(F.col("coords"), lambda v: v.isNotNull())
        & F.col("class_name").isin(classes)
    ).drop("_t")


def label_origins(extent: Column, size: int, overlap: int) -> Column:
    """Origins 0, stride, ... below the extent, each clamped to [0, extent - size], duplicates removed."""
    stride = size - overlap
    return F.array_distinct(
        F.transform(
            F.sequence(F.lit(0), extent - 1, F.lit(stride)),
            lambda o: F.greatest(F.lit(0), F.least(o, extent - size)),
        )
    )


def class_id_expr(classes: list[str] = PORT_CLASSES) -> Column:
    expr = None
    for i, name in enumerate(classes):
        expr = F.when(F.col("class_name") == name, i) if expr is None else expr.when(F.col("class_name") == name, i)
    return expr


def tile_labels(
    parsed: DataFrame,
    images: DataFrame,
    size: int = LABEL_TILE_SIZE,
    overlap: int = LABEL_TILE_OVERLAP,
    broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Upright boxes assigned to every tile holding their centre, clipped, shifted and normalised by the tile size."""
    grid = images.select(
        "image_id",
        label_origins(F.col("width"), size, overlap).alias("_xs"),
        label_origins(F.col("height"), size, overlap).alias("_ys"),
    )
    grid = F.broadcast(grid) if grid.count() <= broadcast_rows else grid
    c = F.col("coords")
    xs = [c[i] for i in (0, 2, 4, 6)]
    ys = [c[i] for i in (1, 3, 5, 7)]
    boxes = parsed.select(
        "split", "image_id", "line_no", "class_name",
        F.least(*xs).alias("bx1"), F.greatest(*xs).alias("bx2"),
        F.least(*ys).alias("by1"), F.greatest(*ys).alias("by2"),
    ).withColumns({"cx": (F.col("bx1") + F.col("bx2")) / 2, "cy": (F.col("by1") + F.col("by2")) / 2})
    j = boxes.join(grid, "image_id")
    j = j.withColumn("x0", F.explode(F.filter("_xs", lambda o: (o <= F.col("cx")) & (F.col("cx") < o + size))))
    j = j.withColumn("y0", F.explode(F.filter("_ys", lambda o: (o <= F.col("cy")) & (F.col("cy") < o + size))))
    x1 = F.greatest(F.col("bx1"), F.col("x0")) - F.col("x0")
    x2 = F.least(F.col("bx2"), F.col("x0") + size) - F.col("x0")
    y1 = F.greatest(F.col("by1"), F.col("y0")) - F.col("y0")
    y2 = F.least(F.col("by2"), F.col("y0") + size) - F.col("y0")

    def unit(v: Column) -> Column:
        return F.least(F.lit(1.0), F.greatest(F.lit(0.0), v / F.lit(float(size))))

    return j.select(
        "split",
        "image_id",
        F.concat(F.col("image_id"), F.lit("_tile_"), F.col("y0").cast("string"), F.lit("_"), F.col("x0").cast("string")).alias("tile"),
        "line_no",
        class_id_expr().alias("class_id"),
        unit((x1 + x2) / 2).alias("xc"),
        unit((y1 + y2) / 2).alias("yc"),
        unit(x2 - x1).alias("w"),
        unit(y2 - y1).alias("h"),
    )


def label_text(tiled: DataFrame) -> DataFrame:
    """One text line per tiled box: ``class xc yc w h`` at 6 decimals."""
    return tiled.select(
        "split", "tile", "line_no",
        F.format_string("%d %.6f %.6f %.6f %.6f", "class_id", "xc", "yc", "w", "h").alias("value"),
    )


def split_stats(lines: DataFrame, tiled: DataFrame) -> DataFrame:
    """Per split: images kept and skipped, tiles written and objects placed."""
    kept = tiled.groupBy("split").agg(
        F.count_distinct("image_id").alias("images_kept"),
        F.count_distinct("tile").alias("tiles"),
        F.count(F.lit(1)).alias("objects"),
    )
    seen = lines.groupBy("split").agg(F.count_distinct("image_id").alias("_seen"))
    j = seen.join(kept, "split", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "split",
        F.coalesce(F.col("images_kept"), zero).alias("images_kept"),
        (F.col("_seen") - F.coalesce(F.col("images_kept"), zero)).alias("images_skipped"),
        F.coalesce(F.col("tiles"), zero).alias("tiles"),
        F.coalesce(F.col("objects"), zero).alias("objects"),
    )


def class_shares(tiled: DataFrame, classes: list[str] = PORT_CLASSES) -> DataFrame:
    """Objects and percent per class over train and val; classes without objects are listed with 0."""
    spark = tiled.sparkSession
    names = spark.createDataFrame([(i, n) for i, n in enumerate(classes)], "class_id int, class_name string")
    t = tiled.where(F.col("split").isin("train", "val"))
    counts = t.groupBy("class_id").agg(F.count(F.lit(1)).alias("objects"))
    total = t.agg(F.count(F.lit(1)).alias("_all")).withColumn("_one", F.lit(1))
    j = names.join(counts, "class_id", "left").withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    objects = F.coalesce(F.col("objects"), F.lit(0)).cast("bigint")
    return j.select(
        "class_id", "class_name", objects.alias("objects"),
        F.coalesce(F.lit(100.0) * F.try_divide(objects, F.col("_all")), F.lit(0.0)).alias("pct"),
    )


def remap(parsed: DataFrame) -> DataFrame:
    """One row per training set and label whose class the set has, numbered as in the set; classes match by name."""
    numbers = F.array(*[
        F.struct(F.lit(target).alias("target"), F.lit(i).alias("class_id"), F.lit(name).alias("name"))
        for target, names in TRAINING_SETS.items() for i, name in enumerate(names)
    ])
    sets = F.filter(numbers, lambda x: x["name"] == F.col("class_name"))
    return parsed.withColumn("_set", F.explode(sets)).select(
        "_set.target", "split", "image_id", "line_no", "_set.class_id", "class_name", "coords"
    )
