"""Imagery detection jobs: tile layout, duplicate suppression, per-image counts and method comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import detection, frames, imagery
from sitepulse.operators.detection import CONFIDENCE, IOU_LIMIT, TILE_OVERLAP, TILE_SIZE, TILED_DATASETS
from sitepulse.operators.imagery import CLASSES
from sitepulse.plans.imagery import LATEST_CTE
from sitepulse.session import new_work_dir
from sitepulse.sources.sinks import write_partitioned
from sitepulse.sources.tables import read_table


def _tiled_images(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "images").where(F.col("dataset").isin(TILED_DATASETS))


def detection_tile_grid(spark: SparkSession, root: str) -> DataFrame:
    """Tile layout of every site photo of the tiled datasets, with repeated tiles flagged."""
    return detection.tile_grid(_tiled_images(spark, root))


def suppress_duplicate_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Boxes kept by greedy non-maximum suppression per image and class after the confidence cut."""
    kept = detection.suppress_duplicates(read_table(spark, root, "detections"))
    return kept.select(*detection.BOX_COLUMNS)


RUN_PARAMETERS = {
    "tile_size": str(TILE_SIZE),
    "overlap": str(TILE_OVERLAP),
    "conf_threshold": str(CONFIDENCE),
    "iou_threshold": str(IOU_LIMIT),
}

TILED_COUNT_COLUMNS = [
    "image_id", "dataset", "location", "year", "total", "class_counts", "tiles", "per_tile", "confidences",
]


def tiled_counts(boxes: DataFrame, images: DataFrame) -> DataFrame:
    """Per-image kept counts of the tiled detection job, with tile count and rate per tile."""
    return kept_counts(detection.suppress_duplicates(boxes), images)


def kept_counts(kept: DataFrame, images: DataFrame) -> DataFrame:
    """Per-image counts of boxes that are already suppressed."""
    counts = detection.image_counts(kept, images.select("image_id"))
    return (
        images.select("image_id", "dataset", "location", "year")
        .join(counts, "image_id")
        .join(detection.tile_counts(images), "image_id")
        .withColumn("per_tile", F.col("total") / F.col("tiles"))
        .select(*TILED_COUNT_COLUMNS)
    )


def run_tiled_detection(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """The whole imagery job: cut, suppress, count, and store boxes and per-image records per site and year.

    Kept boxes are written partitioned by dataset, location and year; each per-image record carries the run
    parameters in ``metadata``. Re-running a site-year replaces only its partitions.
    """
    paths = {"boxes": f"{out_dir}/kept_boxes", "images": f"{out_dir}/image_counts"}
    images = _tiled_images(spark, root)
    boxes = read_table(spark, root, "detections")
    kept = detection.suppress_duplicates(boxes).join(
        images.select("image_id", "dataset", "location", "year"), "image_id"
    )
    write_partitioned(kept, paths["boxes"], ["dataset", "location", "year"])
    params = F.create_map(*[x for k, v in RUN_PARAMETERS.items() for x in (F.lit(k), F.lit(v))])
    stored = spark.read.schema(kept.schema).parquet(paths["boxes"])
    records = kept_counts(stored, images).withColumn("metadata", params)
    write_partitioned(records, paths["images"], ["dataset", "location", "year"])
    return paths


def tiled_detection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run the tiled detection job into a fresh work folder and return the stored per-image counts."""
    paths = run_tiled_detection(spark, root, new_work_dir(spark, "tiled_detection"))
    return spark.read.parquet(paths["images"]).select(*TILED_COUNT_COLUMNS)


# Site-years whose photos are known to be wrong.
EXCLUDED_SITE_YEARS = [("tanjung_arwa", 2017), ("saltmere", 2023)]


def site_inference_summary(spark: SparkSession, root: str) -> DataFrame:
    """Results of the tiled detection run by site, by year and overall, without the site-years known to be wrong.

    The results per image are stored in two parts, kept and excluded, and summarised from the store.
    """
    counts = tiled_detection_counts(spark, root).where("location IS NOT NULL AND year IS NOT NULL")
    excluded = spark.createDataFrame(EXCLUDED_SITE_YEARS, "location string, year int")
    out = new_work_dir(spark, "inference-results")
    kept = frames.exclude_observations(counts, excluded, ["location", "year"])
    kept.write.parquet(f"{out}/kept")
    counts.join(excluded, ["location", "year"], "left_semi").write.parquet(f"{out}/excluded")
    return frames.inference_summary(spark.read.schema(kept.schema).parquet(f"{out}/kept"))


def image_detection_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-image class totals of raw boxes above the confidence cut, before suppression; empty images kept."""
    return detection.raw_detection_stats(read_table(spark, root, "detections"), _tiled_images(spark, root))


def compare_methods(spark: SparkSession, root: str) -> DataFrame:
    """Whole-image against tiled counts per image: improvement and its percent."""
    images = _tiled_images(spark, root)
    tiled = tiled_counts(read_table(spark, root, "detections"), images)
    latest = imagery.latest_annotations(read_table(spark, root, "annotations"))
    full = latest.select("dataset", "location", "year", "image", F.col("total_detections").alias("full"))
    keyed = images.select(
        "image_id", "dataset", "location", "year", imagery.normalised_name("image_name").alias("image")
    ).join(tiled.select("image_id", F.col("total").alias("tiled")), "image_id")
    j = keyed.join(full, ["dataset", "location", "year", "image"])
    improvement = F.col("tiled") - F.col("full")
    return j.select(
        "image_id",
        "location",
        "year",
        "full",
        "tiled",
        improvement.alias("improvement"),
        (F.lit(100.0) * improvement / F.greatest(F.col("full"), F.lit(1))).alias("improvement_pct"),
    )


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL

_DATASETS = ", ".join(f"'{d}'" for d in TILED_DATASETS)
_STRIDE = TILE_SIZE - TILE_OVERLAP


def _n(extent: str) -> str:
    return f"greatest(floor(({extent} - {TILE_OVERLAP}) / {_STRIDE}) + 1, 1)::INT"


def _start(i: str, extent: str) -> str:
    return f"CASE WHEN {i} * {_STRIDE} + {TILE_SIZE} > {extent} THEN greatest(0, {extent} - {TILE_SIZE}) ELSE {i} * {_STRIDE} END"


DETECTION_TILE_GRID_SQL = f"""
WITH i AS (SELECT image_id, width, height, {_n('height')} AS nr, {_n('width')} AS nc FROM images
           WHERE dataset IN ({_DATASETS})),
r AS (SELECT image_id, height, unnest(range(nr)) AS tile_row FROM i),
c AS (SELECT image_id, width, unnest(range(nc)) AS tile_col FROM i),
t AS (
  SELECT r.image_id, r.tile_row::INT AS tile_row, c.tile_col::INT AS tile_col,
    ({_start('c.tile_col', 'c.width')})::INT AS x, ({_start('r.tile_row', 'r.height')})::INT AS y, c.width AS w, r.height AS h
  FROM r JOIN c USING (image_id)
)
SELECT image_id, tile_row, tile_col, x, y, least({TILE_SIZE}, w - x)::INT AS width, least({TILE_SIZE}, h - y)::INT AS height,
  row_number() OVER (PARTITION BY image_id, x, y ORDER BY tile_row, tile_col) > 1 AS repeated
FROM t
"""


def _iou(a: str, b: str) -> str:
    inter = (
        f"(greatest(0, least({a}.x2, {b}.x2) - greatest({a}.x1, {b}.x1)) * "
        f"greatest(0, least({a}.y2, {b}.y2) - greatest({a}.y1, {b}.y1)))"
    )
    union = f"(({a}.x2 - {a}.x1) * ({a}.y2 - {a}.y1) + ({b}.x2 - {b}.x1) * ({b}.y2 - {b}.y1) - {inter})"
    return f"({inter} / nullif({union}, 0))"


_BOX_TYPE = "STRUCT(det_id BIGINT, confidence DOUBLE, x1 DOUBLE, y1 DOUBLE, x2 DOUBLE, y2 DOUBLE)"

KEPT_CTE = f"""
g AS (
  SELECT image_id, class_name,
    list({{'det_id': det_id, 'confidence': confidence, 'x1': x1, 'y1': y1, 'x2': x2, 'y2': y2}}::{_BOX_TYPE}
         ORDER BY confidence DESC, det_id) AS boxes
  FROM detections WHERE confidence >= {CONFIDENCE} GROUP BY ALL
),
k AS (
  SELECT image_id, class_name,
    list_reduce(boxes, lambda acc, x:
      CASE WHEN len(list_filter(acc, lambda q: {_iou('q', 'x')} > {IOU_LIMIT})) > 0 THEN acc
           ELSE list_append(acc, x) END, []::{_BOX_TYPE}[]) AS kept
  FROM g
),
kb AS (SELECT image_id, class_name, unnest(kept, recursive := true) FROM k)"""

SUPPRESS_DUPLICATE_BOXES_SQL = f"""
WITH {KEPT_CTE}
SELECT kb.det_id, kb.image_id, kb.class_name, kb.confidence, kb.x1, kb.y1, kb.x2, kb.y2 FROM kb
"""

TILED_CTE = f"""{KEPT_CTE},
pc AS (SELECT image_id, class_name, count(*) AS n FROM kb GROUP BY ALL),
m AS (SELECT image_id, map_from_entries(list({{'k': class_name, 'v': n}})) AS cc, sum(n) AS total FROM pc GROUP BY ALL),
cf AS (SELECT image_id, list(confidence ORDER BY confidence DESC, det_id) AS confs FROM kb GROUP BY ALL),
tiled AS (
  SELECT i.image_id, i.dataset, i.location, i.year, coalesce(m.total, 0)::BIGINT AS total,
    coalesce(m.cc, MAP {{}}::MAP(VARCHAR, BIGINT)) AS class_counts, ({_n('height')} * {_n('width')})::INT AS tiles,
    coalesce(m.total, 0) / ({_n('height')} * {_n('width')}) AS per_tile, coalesce(cf.confs, []::DOUBLE[]) AS confidences,
    lower(trim(i.image_name)) AS image
  FROM images i LEFT JOIN m USING (image_id) LEFT JOIN cf USING (image_id)
  WHERE i.dataset IN ({_DATASETS})
)"""

TILED_DETECTION_COUNTS_SQL = f"""
WITH {TILED_CTE}
SELECT image_id, dataset, location, year, total, class_counts, tiles, per_tile, confidences FROM tiled
"""

IMAGE_DETECTION_STATS_SQL = f"""
WITH b AS (SELECT *, replace(class_name, '-', '_') AS cls FROM detections WHERE confidence >= {CONFIDENCE}),
a AS (SELECT image_id, count(*) AS total, {', '.join(f"count(*) FILTER (WHERE cls = '{c}') AS {c}" for c in CLASSES)},
        avg(confidence) AS mean_confidence FROM b GROUP BY image_id)
SELECT i.image_id, i.location, i.year, coalesce(a.total, 0)::BIGINT AS total,
  {', '.join(f'coalesce(a.{c}, 0)::BIGINT AS {c}' for c in CLASSES)}, a.mean_confidence
FROM images i LEFT JOIN a USING (image_id) WHERE i.dataset IN ({_DATASETS})
"""

COMPARE_METHODS_SQL = f"""
WITH {TILED_CTE}, {LATEST_CTE}
SELECT t.image_id, t.location, t.year, l.total_detections AS full, t.total AS tiled,
  t.total - l.total_detections AS improvement,
  100.0 * (t.total - l.total_detections) / greatest(l.total_detections, 1) AS improvement_pct
FROM tiled t JOIN latest l ON l.dataset = t.dataset AND l.location = t.location AND l.year = t.year AND l.image = t.image
"""

SITE_INFERENCE_SUMMARY_SQL = f"""
WITH {TILED_CTE},
r AS (
  SELECT location, year, total, tiles FROM tiled WHERE location IS NOT NULL AND year IS NOT NULL
    AND (location, year) NOT IN ({', '.join(f"('{location}', {year})" for location, year in EXCLUDED_SITE_YEARS)})
)
SELECT CASE WHEN grouping(year) = 0 THEN 'year' WHEN grouping(location) = 0 THEN 'location' ELSE 'all' END AS level,
  location, year, count(*)::BIGINT AS images, sum(total)::BIGINT AS detections, sum(total) / count(*) AS avg_detections_per_image,
  sum(tiles)::BIGINT AS valid_tiles, coalesce(sum(total) / nullif(sum(tiles), 0), 0) AS avg_detections_per_tile
FROM r GROUP BY GROUPING SETS ((location), (year), ()) HAVING count(*) > 0
"""
