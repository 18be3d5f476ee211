"""Fusing vessel and imagery signals: yearly outer fusion, daily image flags, the nearest-day match and the
yearly port and retail panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.joins import broadcast_if_small


def fuse_yearly(vessel_years: DataFrame, imagery_years: DataFrame) -> DataFrame:
    """Full outer join of yearly vessel and imagery features with unified counts and activity."""
    v = vessel_years.select("location", "year", "avg_daily_ships", "avg_activity_index", F.lit(True).alias("_ais"))
    s = imagery_years.select("location", "year", "ship_count", "port_activity_index", F.lit(True).alias("_sat"))
    j = s.join(v, ["location", "year"], "full")
    both = F.col("ship_count").isNotNull() & F.col("avg_daily_ships").isNotNull()
    ratio = F.when(both, F.try_divide(F.col("ship_count").cast("double"), F.col("avg_daily_ships")))
    return j.select(
        "location",
        "year",
        F.coalesce(F.col("_sat"), F.lit(False)).alias("has_satellite"),
        F.coalesce(F.col("_ais"), F.lit(False)).alias("has_ais"),
        "ship_count",
        "avg_daily_ships",
        F.coalesce(F.col("ship_count").cast("double"), F.col("avg_daily_ships")).alias("unified_ship_count"),
        (F.lit(0.5) * F.coalesce(F.col("port_activity_index"), F.lit(0.0))
         + F.lit(0.5) * F.coalesce(F.col("avg_activity_index"), F.lit(0.0))).alias("unified_activity_index"),
        F.coalesce(ratio, F.lit(1.0)).alias("sat_ais_ratio"),
    )


def imaged_days(images: DataFrame) -> DataFrame:
    """Distinct (location, date) with at least one captured image."""
    return images.where(F.col("captured_at").isNotNull()).select(
        "location", F.to_date("captured_at").alias("date")
    ).distinct()


def fuse_daily(daily: DataFrame, images: DataFrame) -> DataFrame:
    """Daily counts flagged with days that have an image; several images of a day count once."""
    days = imaged_days(images).withColumn("_img", F.lit(True))
    j = daily.join(days, ["location", "date"], "left")
    has = F.coalesce(F.col("_img"), F.lit(False))
    return j.select(
        "location", "date", "unique_ships", has.alias("has_image"),
        F.when(has, F.lit(1.0)).otherwise(F.lit(0.7)).alias("data_quality"),
    )


def image_day_ships(tiled: DataFrame, images: DataFrame) -> DataFrame:
    """Ships counted by tiled detection per (location, capture day)."""
    return (
        images.where(F.col("captured_at").isNotNull())
        .select("image_id", "location", F.to_date("captured_at").alias("image_date"))
        .join(tiled.select("image_id", "class_counts"), "image_id")
        .groupBy("location", "image_date")
        .agg(F.sum(F.coalesce(F.try_element_at("class_counts", F.lit("ship")), F.lit(0))).cast("bigint").alias("image_ships"))
    )


def asof_nearest(
    left: DataFrame, right: DataFrame, key: str, left_date: str, right_date: str, tolerance_days: int
) -> DataFrame:
    """For each left row, the right row with the same key and the nearest date within the tolerance.

    Ties go to the earlier right date; left rows without a match are dropped. Each left row is expanded to its
    2 * tolerance + 1 candidate dates and equi-joined on (key, date), so the work is linear in both sides and
    a long or hot series never lands in one task.
    """
    offsets = F.sequence(F.lit(-tolerance_days), F.lit(tolerance_days))
    cand = left.withColumn("_off", F.explode(offsets)).withColumn("_d", F.date_add(F.col(left_date), F.col("_off")))
    r = right.withColumnRenamed(right_date, "_d")
    j = cand.join(r, [key, "_d"])
    payload = F.struct(*[F.col(c) for c in j.columns if c not in (key, left_date, "_off")])
    best = j.groupBy(key, left_date).agg(
        F.min_by(payload, F.struct(F.abs("_off").alias("a"), F.col("_off").alias("o"))).alias("m")
    )
    return best.select(key, left_date, "m.*").withColumnRenamed("_d", right_date)


def port_retail_years(summary: DataFrame, sites: DataFrame, daily: DataFrame) -> DataFrame:
    """Per port year: ships and images over all port sites, left-joined to cars and images over all retail sites
    (missing as 0), per-image rates, the mean daily distinct vessels over all fences on every row, and the
    year-over-year percent change of ships and cars (NULL after a zero year).

    Everything is aggregated to one row per year before the only ordered window, which therefore sees years only.
    """
    cats = broadcast_if_small(sites.select("location", "category").distinct())
    s = summary.join(cats, "location")
    port = s.where(F.col("category") == "port").groupBy("year").agg(
        F.sum(F.coalesce(F.col("total_ship"), F.lit(0))).cast("bigint").alias("satellite_ships"),
        F.sum("total_images").cast("bigint").alias("port_images"),
    )
    retail = s.where(F.col("category") == "retail").groupBy("year").agg(
        F.sum(F.coalesce(F.col("total_car"), F.lit(0))).cast("bigint").alias("satellite_cars"),
        F.sum("total_images").cast("bigint").alias("retail_images"),
    )
    vessel_mean = daily.agg(F.coalesce(F.avg("unique_ships"), F.lit(0.0)).alias("vessel_avg_daily_ships"))
    j = (
        port.join(retail.withColumnRenamed("year", "_ryear"), F.col("year").eqNullSafe(F.col("_ryear")), "left")
        .drop("_ryear")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(vessel_mean.withColumn("_one", F.lit(1))), "_one")
        .withColumns({
            "satellite_cars": F.coalesce(F.col("satellite_cars"), F.lit(0)).cast("bigint"),
            "retail_images": F.coalesce(F.col("retail_images"), F.lit(0)).cast("bigint"),
        })
    )
    w = Window.orderBy("year")

    def yoy(c: str) -> Column:
        prev = F.lag(c).over(w)
        return F.lit(100.0) * F.try_divide((F.col(c) - prev).cast("double"), F.when(prev != 0, prev))

    return j.select(
        "year", "satellite_ships", "satellite_cars", "port_images", "retail_images",
        (F.col("satellite_ships") / F.greatest(F.col("port_images"), F.lit(1))).alias("ships_per_image"),
        (F.col("satellite_cars") / F.greatest(F.col("retail_images"), F.lit(1))).alias("cars_per_image"),
        "vessel_avg_daily_ships",
        yoy("satellite_ships").alias("ships_yoy_change"),
        yoy("satellite_cars").alias("cars_yoy_change"),
    )

