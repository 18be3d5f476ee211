"""Training-label jobs: parse oriented-box lines, tile them into normalised labels, split and class statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import labels
from sitepulse.operators.labels import LABEL_TILE_OVERLAP, LABEL_TILE_SIZE, PORT_CLASSES
from sitepulse.session import new_work_dir
from sitepulse.sources.tables import read_table


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return labels.parse_oriented_lines(read_table(spark, root, "label_lines"))


def _tiled(spark: SparkSession, root: str) -> DataFrame:
    images = read_table(spark, root, "images").select("image_id", "width", "height")
    return labels.tile_labels(_parsed(spark, root), images)


def parse_oriented_labels(spark: SparkSession, root: str) -> DataFrame:
    """Oriented-box label lines parsed into corners, class and difficulty; malformed lines dropped."""
    return _parsed(spark, root)


# Label files are tiny, so a task's time goes by their number.
LABEL_FILES_PER_TASK = 200


def write_label_files(tiled: DataFrame, path: str) -> None:
    """One text file of ``class xc yc w h`` lines per tile, under split= and tile= folders.

    Tasks are set by the number of files: Spark would size them by bytes, and so leave thousands of small files to one task.
    ``tiled`` is read twice and should be a stored table.
    """
    tiles = tiled.agg(F.approx_count_distinct(F.struct("split", "tile"))).first()[0]
    text = labels.label_text(tiled).repartition(tiles // LABEL_FILES_PER_TASK + 1, "split", "tile")
    text = text.sortWithinPartitions("split", "tile", "line_no")
    text.select("split", "tile", "value").write.mode("overwrite").partitionBy("split", "tile").text(path)


def run_tile_labels(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """The whole label job: tiled labels stored as a table and as per-tile label files."""
    paths = {"labels": f"{out_dir}/tiled_labels", "files": f"{out_dir}/label_files"}
    tiled = _tiled(spark, root)
    tiled.write.mode("overwrite").parquet(paths["labels"])
    write_label_files(spark.read.parquet(paths["labels"]), paths["files"])
    return paths


def tile_labels(spark: SparkSession, root: str) -> DataFrame:
    """Run the label job into a fresh work folder and return the stored tile-relative labels."""
    paths = run_tile_labels(spark, root, new_work_dir(spark, "tile_labels"))
    return spark.read.parquet(paths["labels"])


def label_split_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per split: labelled images kept and skipped, tiles written and objects placed."""
    return labels.split_stats(read_table(spark, root, "label_lines"), _tiled(spark, root))


def label_class_shares(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of labelled objects per class over train and val, unseen classes as zero."""
    return labels.class_shares(_tiled(spark, root))


def remap_classes(spark: SparkSession, root: str) -> DataFrame:
    """Labels of the retail, industrial and city training sets, renumbered by class name, for images that exist.

    The sets are written with their labels, lists of images and a report, and the labels returned from the store.
    """
    out = new_work_dir(spark, "training-sets")
    write_training_sets(read_table(spark, root, "label_lines"), read_table(spark, root, "images"), out)
    return spark.read.schema(TRAINING_LABELS).parquet(f"{out}/labels").select(
        "target", "split", "image_id", "line_no", "class_id", "class_name", "coords"
    )


TRAINING_LABELS = (
    "image_id string, line_no int, class_id int, class_name string, coords array<double>, target string, split string"
)


def write_training_sets(lines: DataFrame, images: DataFrame, out: str) -> None:
    """Write ``labels`` and ``images`` per training set and split, and a ``report`` of both, under the new folder ``out``.

    The report counts the images and objects of each set and split, and the labelled images that it skips: those without an
    object of the set's classes, and those whose image does not exist.
    """
    classes = sorted({name for names in labels.TRAINING_SETS.values() for name in names})
    kept = labels.remap(labels.parse_oriented_lines(lines, classes)).join(images.select("image_id"), "image_id", "left_semi")
    kept.select(*(field.split()[0] for field in TRAINING_LABELS.split(", "))).write.partitionBy("target", "split").parquet(f"{out}/labels")
    stored = lines.sparkSession.read.schema(TRAINING_LABELS).parquet(f"{out}/labels")
    listed = stored.groupBy("target", "split", "image_id").agg(F.count(F.lit(1)).alias("objects"))
    listed.write.partitionBy("target", "split").parquet(f"{out}/images")
    labelled = lines.groupBy("split").agg(F.count_distinct("image_id").alias("labelled"))
    targets = F.explode(F.array(*map(F.lit, labels.TRAINING_SETS)))
    sums = listed.groupBy("target", "split").agg(F.count(F.lit(1)).alias("images_kept"), F.sum("objects").alias("objects_kept"))
    report = labelled.withColumn("target", targets).join(sums, ["target", "split"], "left").na.fill(0)
    report.select(
        "target", "split", "images_kept", "objects_kept", (F.col("labelled") - F.col("images_kept")).alias("images_skipped")
    ).write.parquet(f"{out}/report")


_CLASSES_SQL = ", ".join(f"'{c}'" for c in PORT_CLASSES)
_STRIDE = LABEL_TILE_SIZE - LABEL_TILE_OVERLAP

PARSED_CTE = f"""
tok AS (
  SELECT split, image_id, line_no, regexp_split_to_array(trim(line, ' \t\r\n'), '\\s+') AS t FROM label_lines
),
parsed AS (
  SELECT split, image_id, line_no, [try_cast(x AS DOUBLE) for x in t[1:8]] AS coords, lower(t[9]) AS class_name,
    coalesce(try_cast(t[10] AS INT), 0) AS difficulty
  FROM tok
  WHERE len(t) >= 9 AND len(list_filter(t[1:8], lambda x: try_cast(x AS DOUBLE) IS NULL)) = 0
    AND lower(t[9]) IN ({_CLASSES_SQL})
)"""

PARSE_ORIENTED_LABELS_SQL = f"WITH {PARSED_CTE} SELECT * FROM parsed"

TILED_CTE = (
    PARSED_CTE
    + f""",
b AS (
  SELECT p.split, p.image_id, p.line_no, p.class_name, i.width, i.height,
    least(coords[1], coords[3], coords[5], coords[7]) AS bx1, greatest(coords[1], coords[3], coords[5], coords[7]) AS bx2,
    least(coords[2], coords[4], coords[6], coords[8]) AS by1, greatest(coords[2], coords[4], coords[6], coords[8]) AS by2
  FROM parsed p JOIN images i USING (image_id)
),
ox AS (SELECT DISTINCT image_id, greatest(0, least(o, width - {LABEL_TILE_SIZE})) AS x0
       FROM (SELECT image_id, width, unnest(range(0, width, {_STRIDE})) AS o FROM images)),
oy AS (SELECT DISTINCT image_id, greatest(0, least(o, height - {LABEL_TILE_SIZE})) AS y0
       FROM (SELECT image_id, height, unnest(range(0, height, {_STRIDE})) AS o FROM images)),
bt AS (
  SELECT b.*, ox.x0, oy.y0 FROM b
  JOIN ox ON ox.image_id = b.image_id AND ox.x0 <= (bx1 + bx2) / 2 AND (bx1 + bx2) / 2 < ox.x0 + {LABEL_TILE_SIZE}
  JOIN oy ON oy.image_id = b.image_id AND oy.y0 <= (by1 + by2) / 2 AND (by1 + by2) / 2 < oy.y0 + {LABEL_TILE_SIZE}
),
cl AS (
  SELECT *, greatest(bx1, x0) - x0 AS cx1, least(bx2, x0 + {LABEL_TILE_SIZE}) - x0 AS cx2,
    greatest(by1, y0) - y0 AS cy1, least(by2, y0 + {LABEL_TILE_SIZE}) - y0 AS cy2 FROM bt
),
tiled AS (
  SELECT split, image_id, image_id || '_tile_' || y0 || '_' || x0 AS tile, line_no,
    (list_position([{_CLASSES_SQL}], class_name) - 1)::INT AS class_id,
    least(1.0, greatest(0.0, (cx1 + cx2) / 2 / {LABEL_TILE_SIZE})) AS xc,
    least(1.0, greatest(0.0, (cy1 + cy2) / 2 / {LABEL_TILE_SIZE})) AS yc,
    least(1.0, greatest(0.0, (cx2 - cx1) / {LABEL_TILE_SIZE})) AS w,
    least(1.0, greatest(0.0, (cy2 - cy1) / {LABEL_TILE_SIZE})) AS h
  FROM cl
)"""
)

TILE_LABELS_SQL = f"WITH {TILED_CTE} SELECT * FROM tiled"

LABEL_SPLIT_STATS_SQL = f"""
WITH {TILED_CTE},
k AS (SELECT split, count(DISTINCT image_id) AS kept, count(DISTINCT tile) AS tiles, count(*) AS objects
      FROM tiled GROUP BY ALL),
s AS (SELECT split, count(DISTINCT image_id) AS seen FROM label_lines GROUP BY ALL)
SELECT s.split, coalesce(k.kept, 0)::BIGINT AS images_kept, (s.seen - coalesce(k.kept, 0))::BIGINT AS images_skipped,
  coalesce(k.tiles, 0)::BIGINT AS tiles, coalesce(k.objects, 0)::BIGINT AS objects
FROM s LEFT JOIN k USING (split)
"""

LABEL_CLASS_SHARES_SQL = f"""
WITH {TILED_CTE},
names AS (SELECT (generate_subscripts(l, 1) - 1)::INT AS class_id, unnest(l) AS class_name FROM (SELECT [{_CLASSES_SQL}] AS l)),
t AS (SELECT * FROM tiled WHERE split IN ('train', 'val')),
c AS (SELECT class_id, count(*) AS n FROM t GROUP BY ALL)
SELECT names.class_id, names.class_name, coalesce(c.n, 0)::BIGINT AS objects,
  coalesce(100.0 * coalesce(c.n, 0) / nullif((SELECT count(*) FROM t), 0), 0) AS pct
FROM names LEFT JOIN c USING (class_id)
"""
