"""Streaming jobs over the input tables: each reads its table as a file stream, runs until the input is
processed, and returns the stored output. Work and checkpoint folders live under the session's checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import vessels
from sitepulse.plans import forecast
from sitepulse.session import new_work_dir
from sitepulse.sources.tables import read_table, stream_table
from sitepulse.streaming import jobs

PROFILE_SCHEMA = (
    "source_file string, total_rows bigint, unique_vessels bigint, cargo_vessels bigint, tanker_vessels bigint, "
    "passenger_vessels bigint, fishing_vessels bigint, tug_vessels bigint, avg_speed double, max_speed double, "
    "stationary_pct double, first_time timestamp, last_time timestamp"
)


def stream_route_files(spark: SparkSession, root: str) -> DataFrame:
    """Upload notices routed as they arrive and logged once per object, partitioned by file type."""
    work = new_work_dir(spark, "stream_route_files")
    jobs.route_files(stream_table(spark, root, "file_events"), f"{work}/routed", f"{work}/checkpoint")
    return jobs.routed_log(spark, f"{work}/routed").select(
        "event_id", "bucket", "key", "size", "event_time", "file_type", "action", "trigger", "location"
    )


def stream_ping_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One JSON profile record per newly arrived ping file."""
    work = new_work_dir(spark, "stream_ping_profiles")
    jobs.ping_profiles(stream_table(spark, root, "vessel_pings"), f"{work}/profiles", f"{work}/checkpoint")
    return spark.read.schema(PROFILE_SCHEMA).json(f"{work}/profiles")


def stream_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts appended as days close; once the input is processed the remaining days are closed too."""
    work = new_work_dir(spark, "stream_daily_counts")
    out = f"{work}/daily"
    jobs.daily_counts(stream_table(spark, root, "vessel_pings"), read_table(spark, root, "sites"), out, work)
    jobs.close_days(spark, f"{work}/staging", out, None)
    return spark.read.parquet(out).select(*vessels.DAILY_COUNT_COLUMNS)


def stream_detection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per site-year totals kept current as annotation records arrive."""
    work = new_work_dir(spark, "stream_detection_summary")
    jobs.detection_summary(
        stream_table(spark, root, "annotations"), f"{work}/records", f"{work}/summary", f"{work}/checkpoint"
    )
    return spark.read.parquet(f"{work}/summary").select(
        "dataset", "location", F.col("year").cast("int").alias("year"), "total_images", "total_detections",
        "avg_detections_per_image",
    )


def stream_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Newly arrived forecasting rows scored once with the stored forest bundle."""
    work = new_work_dir(spark, "stream_predictions")
    bundle = forecast.trained_bundle(spark, root)
    rows = forecast.forecasting_rows(spark, root)
    rows.write.mode("overwrite").parquet(f"{work}/incoming")
    incoming = spark.readStream.schema(spark.read.parquet(f"{work}/incoming").schema).parquet(f"{work}/incoming")
    jobs.predictions(incoming, bundle, "run-1", f"{work}/predictions", f"{work}/checkpoint")
    return spark.read.schema(
        "location string, date date, prediction double, model_type string, run_id string"
    ).json(f"{work}/predictions").select("location", "date", "model_type", "prediction")


ALERT_SCHEMA = "window_start timestamp, metric string, value double"


def stream_upload_rate_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Upload threshold alerts from the notice stream: each five-minute window alerts once, when the watermark
    closes it; once the input is processed the windows still open are closed too."""
    work = new_work_dir(spark, "stream_upload_rate_alerts")
    out = f"{work}/alerts"
    query = jobs.upload_alert_log(stream_table(spark, root, "file_events"), out, f"{work}/checkpoint")
    jobs.close_alert_windows(read_table(spark, root, "file_events"), out, jobs.emitted_watermark(query))
    return spark.read.schema(ALERT_SCHEMA).parquet(out)


def _routed_sql() -> str:
    from sitepulse.plans.catalog import ROUTED_CTE

    return ROUTED_CTE


STREAM_ROUTE_FILES_SQL = f"""
WITH {_routed_sql()}
SELECT event_id, bucket, key, size, event_time, file_type, action, trigger, location FROM routed2
QUALIFY row_number() OVER (PARTITION BY bucket, key, event_time ORDER BY event_id) = 1
"""


def _summary_sql() -> str:
    from sitepulse.plans.imagery import SUMMARY_CTE

    return SUMMARY_CTE


STREAM_DETECTION_SUMMARY_SQL = f"""
WITH {_summary_sql()}
SELECT dataset, location, year, total_images, total_detections, avg_detections_per_image FROM summary
"""


def _alerts_sql() -> str:
    from sitepulse.plans.catalog import UPLOAD_RATE_ALERTS_SQL

    return UPLOAD_RATE_ALERTS_SQL


STREAM_UPLOAD_RATE_ALERTS_SQL = _alerts_sql()
