"""Macro indicator series: alignment on observed dates, gap filling, monthly and yearly means, profiles.

Series arrive in long form (series, date, value). Alignment pivots on the fixed list of series names; filling and
statistics run in long form with windows partitioned by series, so no step needs all series in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def series_names(indicators: DataFrame) -> list[str]:
    """Distinct series names in the order the table first lists them (a small, fixed set)."""
    ordered = indicators.withColumn("_pos", F.monotonically_increasing_id())
    rows = ordered.groupBy("series").agg(F.min("_pos").alias("p")).orderBy("p").collect()
    return [r["series"] for r in rows]


def align(indicators: DataFrame, names: list[str]) -> DataFrame:
    """One row per date seen for any series, one column per series (the larger value if two differ)."""
    return indicators.groupBy("date").pivot("series", names).agg(F.max("value"))


def aligned_long(aligned: DataFrame, names: list[str]) -> DataFrame:
    """The aligned table as (date, series, value), one row per cell, NULL cells included."""
    return aligned.unpivot("date", names, "series", "value")


def fill_gaps(aligned: DataFrame, names: list[str]) -> DataFrame:
    """Forward fill each series in date order, then fill leading gaps with the first value (long form)."""
    long = aligned_long(aligned, names)
    w = Window.partitionBy("series").orderBy("date")
    before = F.last("value", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    first = F.first("value", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    filled = F.coalesce(F.col("value"), before, first)
    return long.select(
        "date", "series", filled.alias("value"), (F.col("value").isNull() & filled.isNotNull()).alias("filled")
    )


def monthly_and_yearly(filled: DataFrame) -> DataFrame:
    """Monthly means dated the 15th, and yearly means of the monthly means dated July 1."""
    monthly = filled.groupBy("series", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.avg("value").alias("value")
    )
    yearly = monthly.groupBy("series", "year").agg(F.avg("value").alias("value"))
    m = monthly.select(
        F.lit("month").alias("grain"), "series", "year", "month", F.make_date("year", "month", F.lit(15)).alias("date"), "value"
    )
    y = yearly.select(
        F.lit("year").alias("grain"), "series", "year", F.lit(None).cast("int").alias("month"),
        F.make_date("year", F.lit(7), F.lit(1)).alias("date"), "value",
    )
    return m.unionByName(y)


def null_profile(aligned: DataFrame, names: list[str]) -> DataFrame:
    """Missing cells and their percent per series column of the aligned table; complete series are absent."""
    long = aligned_long(aligned, names)
    g = long.groupBy("series").agg(
        F.count_if(F.col("value").isNull()).alias("missing"), F.count(F.lit(1)).alias("_rows")
    )
    return g.where(F.col("missing") > 0).select(
        "series", "missing", (F.lit(100.0) * F.col("missing") / F.col("_rows")).alias("pct")
    )


def describe(indicators: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, linearly interpolated quartiles and max per series."""
    d = indicators.where(F.col("value").isNotNull()).select("series", "date", "value").distinct()
    q = F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    g = d.groupBy("series").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        q.alias("_q"),
        F.max("value").alias("max"),
    )
    return g.select(
        "series", "count", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max",
    )
