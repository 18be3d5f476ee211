"""Explicit-schema readers for the raw input tables.

Every table is read with a fixed schema so that a changed or reordered file fails loudly instead of binding
columns by position. Zone-less times are stored as ``timestamp_ntz``; they are turned into session timestamps
(the session runs in UTC) right after the scan, so later jobs compare and window them as instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_TYPE = (
    "array<struct<eventTime:string, s3:struct<bucket:struct<name:string>, "
    "object:struct<key:string, size:bigint>>>>"
)

# Schema of each raw table as stored (time columns zone-less).
SCHEMAS = {
    "vessel_pings": "mmsi bigint, base_date_time string, lat double, lon double, sog double, cog double, "
    "vessel_type string, vessel_name string, source_file string, row_no bigint",
    "sites": "location string, name string, country string, category string, lat double, lon double, "
    "fence_min_lat double, fence_max_lat double, fence_min_lon double, fence_max_lon double",
    "images": "image_id string, dataset string, location string, year int, image_name string, width int, "
    "height int, captured_at timestamp_ntz",
    "raster_pixels": "image_id string, y int, x int, r int, g int, b int",
    "detections": "image_id string, det_id bigint, class_id int, class_name string, confidence double, "
    "x1 double, y1 double, x2 double, y2 double, tile_row int, tile_col int",
    "annotations": "image_name string, dataset string, location string, year int, annotated_path string, "
    "recorded_at timestamp_ntz, total_detections bigint, class_counts map<string,bigint>, "
    "metadata map<string,string>",
    "label_lines": "split string, image_id string, line_no int, line string",
    "scenes": "scene_id string, collection string, acquired_at timestamp_ntz, min_lon double, min_lat double, "
    "max_lon double, max_lat double, cloud_cover double, assets map<string,string>",
    "indicators": "series string, date date, value double",
    "site_targets": "location string, year int, trade_volume double, import_value double, "
    "foot_traffic double, retail_sales double",
    "articles": "article_id bigint, published_at timestamp_ntz, title string, description string, "
    "source string, keyword string, lang string, url string",
    "file_events": f"event_id bigint, received_at timestamp_ntz, Records {RECORDS_TYPE}",
}

# Zone-less time columns per table, converted to session timestamps after reading.
TIME_COLUMNS = {
    "images": ["captured_at"],
    "annotations": ["recorded_at"],
    "scenes": ["acquired_at"],
    "articles": ["published_at"],
    "file_events": ["received_at"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def with_session_times(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast zone-less time columns to session timestamps, keeping column order."""
    if not columns:
        return df
    return df.withColumns({c: F.col(c).cast("timestamp") for c in columns})


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return with_session_times(df, TIME_COLUMNS.get(name, []))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a file stream: every new Parquet file under ``root`` that is named like the table or lies in
    a folder named so."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")
    return with_session_times(df, TIME_COLUMNS.get(name, []))
