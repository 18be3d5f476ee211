"""Imagery catalogue and upload-notice jobs, and SQL registration of stored outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import catalog, detection, imagery
from sitepulse.operators.catalog import CLOUD_LIMIT, SEARCH_BUFFER
from sitepulse.session import materialised, new_work_dir
from sitepulse.sources.sinks import write_partitioned
from sitepulse.sources.tables import read_table


def site_search_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Search rectangle and imagery collection per site."""
    return catalog.search_boxes(read_table(spark, root, "sites"))


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    boxes = catalog.search_boxes(read_table(spark, root, "sites"))
    return catalog.scenes_meeting_sites(read_table(spark, root, "scenes"), boxes)


def select_best_scene(spark: SparkSession, root: str) -> DataFrame:
    """Per site and year, the catalogue scene to download and its asset URL."""
    return catalog.best_scenes(_pairs(spark, root))


def scene_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Scenes per site, year and collection that meet the site box, with cloud statistics."""
    return catalog.coverage(_pairs(spark, root))


def _routed(spark: SparkSession, root: str) -> DataFrame:
    return catalog.route_records(read_table(spark, root, "file_events"))


def pending_ping_days(spark: SparkSession, root: str) -> DataFrame:
    """Days in the span of the daily ping files named in upload notices that still lack a complete file."""
    return catalog.pending_ping_days(_routed(spark, root))


def route_file_events(spark: SparkSession, root: str) -> DataFrame:
    """Upload notices flattened to one row per object and routed by key."""
    return _routed(spark, root).select(*catalog.ROUTED_COLUMNS)


def upload_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes per file type and year, re-deliveries removed."""
    return catalog.upload_inventory(_routed(spark, root))


def pending_images(spark: SparkSession, root: str) -> DataFrame:
    """Site-years from 2017 to 2024 with no image upload yet."""
    return catalog.pending_images(_routed(spark, root), read_table(spark, root, "sites"))


def upload_rate_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute windows with too many uploads or too many bytes, as alert rows."""
    return catalog.upload_rate_alerts(_routed(spark, root))


def register_folders(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Expose stored folders as SQL views, merging compatible Parquet schemas across their files.

    Returns one row per view with its path, merged columns and row count.
    """
    rows = []
    for name, path in folders.items():
        df = spark.read.option("mergeSchema", True).parquet(path)
        df.createOrReplaceTempView(name)
        rows.append((name, path, df.columns, df.count()))
    return spark.createDataFrame(rows, "table string, path string, columns array<string>, rows bigint")


def register_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store detection boxes, yearly detection summaries and heuristic predictions, then register them for SQL.

    Each dataset's summary keeps only the class columns it has, so the folders hold different but compatible
    schemas that the registered view merges.
    """
    work = new_work_dir(spark, "registered")
    images = read_table(spark, root, "images").where(F.col("dataset").isin(detection.TILED_DATASETS))
    kept = detection.suppress_duplicates(read_table(spark, root, "detections")).join(
        images.select("image_id", "dataset", "location", "year"), "image_id"
    )
    write_partitioned(kept, f"{work}/detections", ["dataset", "location", "year"])
    records = imagery.latest_annotations(read_table(spark, root, "annotations"))
    summary = materialised(imagery.yearly_detection_summary(records), "detection-summary")
    # One row per dataset (a handful) saying which class columns it has; each dataset's folder keeps only those.
    present = summary.groupBy("dataset").agg(*[F.count(f"total_{c}").alias(c) for c in imagery.CLASSES]).collect()
    base = ["location", "year", "total_images", "total_detections", "avg_detections_per_image"]
    for flags in present:
        cols = [f"total_{c}" for c in imagery.CLASSES if flags[c] > 0]
        part = summary.where(F.col("dataset") == flags["dataset"])
        part.select(*base, *cols).write.mode("overwrite").parquet(f"{work}/detection_summaries/dataset={flags['dataset']}")
    preds = imagery.heuristic_forecast(summary).select(
        F.col("kind").alias("model_type"), F.col("value").alias("predicted_value"), F.current_timestamp().alias("timestamp")
    )
    preds.write.mode("overwrite").partitionBy("model_type").parquet(f"{work}/predictions")
    return register_folders(
        spark,
        {
            "detections": f"{work}/detections",
            "detection_summaries": f"{work}/detection_summaries",
            "predictions": f"{work}/predictions",
        },
    )


SITE_SEARCH_BOXES_SQL = f"""
SELECT location, lon - {SEARCH_BUFFER} AS min_lon, lat - {SEARCH_BUFFER} AS min_lat, lon + {SEARCH_BUFFER} AS max_lon,
  lat + {SEARCH_BUFFER} AS max_lat,
  CASE WHEN upper(country) = 'US' AND category = 'retail' THEN 'naip' ELSE 'sentinel-2-l2a' END AS collection
FROM sites
"""

PAIRS_CTE = f"""
boxes AS ({SITE_SEARCH_BOXES_SQL}),
pairs AS (
  SELECT b.location, b.collection AS site_collection, s.scene_id, s.collection, s.acquired_at, s.cloud_cover, s.assets,
    year(s.acquired_at)::INT AS year
  FROM scenes s JOIN boxes b ON s.min_lon <= b.max_lon AND b.min_lon <= s.max_lon
    AND s.min_lat <= b.max_lat AND b.min_lat <= s.max_lat
)"""

SELECT_BEST_SCENE_SQL = f"""
WITH {PAIRS_CTE},
ok AS (
  SELECT * FROM pairs WHERE collection = site_collection
    AND (collection <> 'sentinel-2-l2a' OR cloud_cover < {CLOUD_LIMIT})
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY location, year ORDER BY
    CASE WHEN collection = 'sentinel-2-l2a' THEN cloud_cover ELSE -epoch_us(acquired_at)::DOUBLE END, scene_id) AS rn
  FROM ok
)
SELECT location, year, scene_id, collection, cloud_cover,
  assets[CASE WHEN collection = 'naip' THEN 'image' ELSE 'visual' END] AS asset_url
FROM best WHERE rn = 1 AND assets[CASE WHEN collection = 'naip' THEN 'image' ELSE 'visual' END] IS NOT NULL
"""

SCENE_COVERAGE_SQL = f"""
WITH {PAIRS_CTE}
SELECT location, year, collection, count(*)::BIGINT AS scenes, min(cloud_cover) AS min_cloud,
  avg(cloud_cover) AS mean_cloud, count(*) FILTER (WHERE cloud_cover < {CLOUD_LIMIT})::BIGINT AS clear
FROM pairs GROUP BY ALL
"""

_IMAGE_SQL = " OR ".join(f"ends_with(k, '{s}')" for s in catalog.IMAGE_SUFFIXES)

ROUTED_CTE = f"""
rec AS (
  SELECT event_id, received_at, (generate_subscripts(Records, 1) - 1)::INT AS record_no, unnest(Records) AS r
  FROM file_events
),
dec AS (
  SELECT event_id, received_at, record_no, r.s3.bucket.name AS bucket, url_decode(replace(r.s3.object.key, '+', ' ')) AS key,
    coalesce(r.s3.object.size, 0)::BIGINT AS size, r.eventTime AS event_time
  FROM rec
),
ty AS (
  SELECT *, lower(key) AS k FROM dec
),
routed AS (
  SELECT event_id, received_at, record_no, bucket, key, size, event_time,
    CASE WHEN contains(k, 'satellite') AND ({_IMAGE_SQL}) THEN 'satellite_image'
         WHEN contains(k, 'ais') AND ends_with(k, '.csv') THEN 'ais_data'
         WHEN ends_with(k, '.pt') THEN 'model'
         WHEN contains(k, 'features') AND ends_with(k, '.csv') THEN 'features'
         WHEN contains(k, 'detection') OR contains(k, 'annotation') THEN 'results'
         ELSE 'unknown' END AS file_type,
    list_position(string_split(k, '/'), 'satellite') AS seg_at
  FROM ty
),
routed2 AS (
  SELECT *,
    CASE file_type WHEN 'satellite_image' THEN 'detect' WHEN 'ais_data' THEN 'process_ais' WHEN 'model' THEN 'register_model'
      WHEN 'features' THEN 'update_catalog' WHEN 'results' THEN 'update_catalog' ELSE 'logged' END AS action,
    file_type IN ('satellite_image', 'ais_data') AS trigger,
    CASE WHEN file_type = 'satellite_image' AND seg_at > 0 THEN string_split(key, '/')[seg_at + 1] END AS location,
    CASE WHEN file_type = 'satellite_image' AND seg_at > 0 THEN string_split(key, '/')[seg_at + 2] END AS year_segment
  FROM routed
)"""

ROUTE_FILE_EVENTS_SQL = f"""
WITH {ROUTED_CTE}
SELECT event_id, record_no, bucket, key, size, event_time, file_type, action, trigger, location FROM routed2
"""

UPLOAD_INVENTORY_SQL = f"""
WITH {ROUTED_CTE},
d AS (SELECT * FROM routed2 QUALIFY row_number() OVER (PARTITION BY bucket, key, event_time ORDER BY event_id) = 1)
SELECT file_type, try_cast(substr(event_time, 1, 4) AS INT) AS year, count(*)::BIGINT AS files,
  sum(size)::BIGINT AS bytes
FROM d GROUP BY ALL
"""

PENDING_IMAGES_SQL = f"""
WITH {ROUTED_CTE},
expected AS (SELECT location, unnest(range(2017, 2025))::INT AS year FROM sites),
present AS (SELECT location, try_cast(year_segment AS INT) AS year FROM routed2
            WHERE file_type = 'satellite_image' AND size > 0 AND location IS NOT NULL)
SELECT * FROM expected e WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.location = e.location AND p.year = e.year)
"""

UPLOAD_RATE_ALERTS_SQL = f"""
WITH {ROUTED_CTE},
w AS (SELECT time_bucket(INTERVAL 300 SECOND, received_at) AS window_start, count(*) AS uploads, sum(size) AS bytes
      FROM routed2 GROUP BY ALL)
SELECT window_start, 'uploads' AS metric, uploads::DOUBLE AS value FROM w WHERE uploads >= 10
UNION ALL SELECT window_start, 'bytes', bytes::DOUBLE FROM w WHERE bytes > 5e9
"""


PENDING_PING_DAYS_SQL = f"""
WITH {ROUTED_CTE},
named AS (
  SELECT CAST(try_strptime(regexp_extract(key, '(^|/)AIS_(\\d{{4}}_\\d{{2}}_\\d{{2}})\\.(csv|zip)$', 2, 'i'), '%Y_%m_%d') AS DATE)
           AS date, size
  FROM routed2
),
per_day AS (SELECT date, count(*) AS files, max(size) AS largest_bytes FROM named WHERE date IS NOT NULL GROUP BY date),
cal AS (
  SELECT CAST(g.d AS DATE) AS date
  FROM (SELECT min(date) AS lo, max(date) AS hi FROM per_day) AS s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS g(d)
)
SELECT cal.date, coalesce(files, 0)::BIGINT AS files, largest_bytes::BIGINT AS largest_bytes,
  CASE WHEN files IS NULL THEN 'missing' ELSE 'undersized' END AS status
FROM cal LEFT JOIN per_day USING (date)
WHERE files IS NULL OR coalesce(largest_bytes, 0) <= {catalog.DAILY_PING_MIN_BYTES}
"""
