"""Intake of zipped ping files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import vessels
from sitepulse.sources import files


def ingest_ping_archives(spark: SparkSession, folder: str, sites: DataFrame, out: str) -> DataFrame:
    """Store the contents of all archives under ``folder`` in the new folder ``out`` and report on every archive.

    ``out`` is one table partitioned by ``record``: data lines (row), lines with the wrong number of fields with archive
    and line number (bad_line), and archives (read or unreadable). The report counts data lines, bad lines, lines inside
    a port fence, vessels and vessel names; a damaged archive counts 0 everywhere and stops no other.
    """
    files.scan_archives(spark, folder).write.partitionBy("record").parquet(out)
    stored = spark.read.schema(files.ARCHIVE_RECORDS).parquet(out)
    rows = stored.where(F.col("record") == files.ROW)
    counts = rows.groupBy("archive").agg(
        F.count("*").alias("rows"),
        F.count_distinct("mmsi").alias("vessels"),
        F.count_distinct(F.nullif("vessel_name", F.lit(""))).alias("names"),
    )
    in_port = vessels.in_any_fence(rows.select("archive", "lat", "lon"), vessels.port_fences(sites))
    bad = stored.where(F.col("record") == files.BAD_LINE)
    report = stored.where(F.col("record").isin(files.READ, files.UNREADABLE)).select(
        "archive", F.col("record").alias("status")
    )
    for part in (
        counts,
        bad.groupBy("archive").agg(F.count("*").alias("bad_lines")),
        in_port.groupBy("archive").agg(F.count("*").alias("port_rows")),
    ):
        report = report.join(part, "archive", "left")
    return report.na.fill(0).select("archive", "status", "rows", "bad_lines", "port_rows", "vessels", "names")
