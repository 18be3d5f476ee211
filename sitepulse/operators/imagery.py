"""Stored annotation records to current per-image counts, yearly site summaries and imagery features.

Annotation runs are appended, never rewritten; readers pick the newest record per normalised image name.
Everything downstream works on yearly site rows, which are small, so windows partitioned by location are cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.joins import broadcast_if_small
from sitepulse.functions.numeric import pct_change, ratio_or, round_half_even, weighted_sum

# Detection classes reported in yearly summaries, in column order (map keys use hyphens, columns underscores).
CLASSES = [
    "ship", "storage_tank", "harbor", "large_vehicle", "small_vehicle",
    "car", "equipment", "truck", "warehouse",
]

# Weights of the imagery port activity index.
IMAGERY_ACTIVITY_WEIGHTS = {"ship": 0.4, "storage_tank": 0.3, "harbor": 0.2, "large_vehicle": 0.1}

# Category-specific indices: (index name, {class: weight}) per site category.
CATEGORY_INDICES = {
    "retail": [
        ("car_density", {"car": 1.0}),
        ("parking_activity_index", {"car": 1.0, "equipment": 0.5}),
    ],
    "port": [
        ("congestion_index", {"ship": 2.0, "large_vehicle": 1.0, "small_vehicle": 0.5}),
        ("port_activity_index", {"ship": 1.0, "large_vehicle": 1.0, "small_vehicle": 1.0, "storage_tank": 1.0}),
    ],
    "city": [
        ("vehicle_density", {"car": 1.0, "truck": 1.0}),
        ("traffic_index", {"car": 1.0, "truck": 1.5}),
        ("logistics_activity", {"truck": 1.0, "warehouse": 1.0}),
        ("industrial_activity_index", {"truck": 2.0, "warehouse": 1.0}),
    ],
}
CATEGORY_INDICES["industrial"] = CATEGORY_INDICES["city"]


def normalised_name(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def map_total(m: Column) -> Column:
    """Sum of a count map's values (0 for an empty map)."""
    return F.aggregate(F.map_values(m), F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0)))


def class_count(m: Column, cls: str) -> Column:
    """Count of one class in a map whose keys may spell it with hyphens; NULL when the class is absent."""
    hits = F.filter(F.map_entries(m), lambda e: F.replace(e["key"], F.lit("-"), F.lit("_")) == F.lit(cls))
    return F.when(
        F.size(hits) > 0,
        F.aggregate(hits, F.lit(0).cast("bigint"), lambda acc, e: acc + F.coalesce(e["value"], F.lit(0))),
    )


LATEST_COLUMNS = [
    "dataset", "location", "year", "image", "recorded_at", "total_detections", "class_counts", "metadata", "runs",
]


def latest_annotations(annotations: DataFrame) -> DataFrame:
    """The current record per (dataset, location, year, normalised image name).

    Newest ``recorded_at`` wins; then the larger class-count total; then the smaller annotated path. ``runs``
    counts the group's records. One hash aggregate with ``min_by`` over an ordering struct.
    """
    a = annotations.withColumn("image", normalised_name("image_name"))
    order = F.struct(
        (-F.unix_micros("recorded_at")).alias("t"),
        (-map_total(F.col("class_counts"))).alias("c"),
        F.col("annotated_path").alias("p"),
    )
    payload = F.struct("recorded_at", "total_detections", "class_counts", "metadata")
    g = a.groupBy("dataset", "location", "year", "image").agg(
        F.min_by(payload, order).alias("best"), F.count(F.lit(1)).alias("runs")
    )
    return g.select(
        "dataset", "location", "year", "image",
        "best.recorded_at", "best.total_detections", "best.class_counts", "best.metadata", "runs",
    )


def published_summary(annotations: DataFrame, run_time: Column) -> DataFrame:
    """Per (dataset, location, year): stored and added records, images, and the sums of the images' current records.

    Records of ``run_time`` count as added. Classes that sum to 0 are absent from ``class_counts``.
    """
    keys = ["dataset", "location", "year"]
    added = F.col("recorded_at") == run_time
    records = annotations.groupBy(*keys).agg(
        F.count_if(~added).alias("records_before"), F.count_if(added).alias("records_added")
    )
    latest = latest_annotations(annotations)
    sums = latest.groupBy(*keys).agg(
        F.count("image").alias("images"), F.sum("total_detections").cast("bigint").alias("total_detections")
    )
    classes = latest.select(*keys, F.explode("class_counts").alias("name", "n")).groupBy(*keys, "name").agg(F.sum("n").alias("n"))
    maps = classes.where("n <> 0").groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("name", "n"))).alias("class_counts")
    )
    none = F.create_map().cast("map<string,bigint>")
    return records.join(sums, keys).join(maps, keys, "left").select(
        *keys, "records_before", "records_added", "images", "total_detections",
        F.coalesce("class_counts", none).alias("class_counts"),
    )


def yearly_detection_summary(latest: DataFrame) -> DataFrame:
    """Per (dataset, location, year): images, detections, mean per image and per-class totals (NULL if unseen)."""
    per_class = [F.sum(class_count(F.col("class_counts"), c)).alias(f"total_{c}") for c in CLASSES]
    return latest.groupBy("dataset", "location", "year").agg(
        F.count(F.lit(1)).alias("total_images"),
        F.sum("total_detections").cast("bigint").alias("total_detections"),
        *per_class,
    ).select(
        "dataset", "location", "year", "total_images", "total_detections",
        (F.col("total_detections") / F.col("total_images")).alias("avg_detections_per_image"),
        *[f"total_{c}" for c in CLASSES],
    )


def annotation_rollup(latest: DataFrame) -> DataFrame:
    """Images, detections, distinct locations and sorted years at location, dataset and overall level."""
    g = latest.rollup("dataset", "location").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("images"),
        F.sum("total_detections").cast("bigint").alias("detections"),
        F.count_distinct("location").alias("locations"),
        F.array_sort(F.collect_set("year")).alias("years"),
    )
    level = F.when(F.col("_gid") == 0, "location").when(F.col("_gid") == 1, "dataset").otherwise("all")
    return g.select("dataset", "location", level.alias("level"), "images", "detections", "locations", "years")


def class_rank(latest: DataFrame) -> DataFrame:
    """Class totals per dataset, ranked largest first (ties by class name)."""
    totals = (
        latest.select("dataset", F.explode("class_counts").alias("class_name", "n"))
        .groupBy("dataset", "class_name")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"))
    )
    w = Window.partitionBy("dataset").orderBy(F.desc("total"), F.asc("class_name"))
    return totals.withColumn("rank", F.row_number().over(w).cast("int"))


def _site_year_totals(summary: DataFrame) -> DataFrame:
    """Yearly summary rows summed over datasets per (location, year), absent class totals as 0."""
    return summary.groupBy("location", "year").agg(
        F.sum("total_images").alias("images"),
        F.sum("total_detections").alias("detections"),
        *[F.coalesce(F.sum(f"total_{c}"), F.lit(0)).cast("bigint").alias(c) for c in CLASSES],
    )


IMAGERY_FEATURE_COLUMNS = [
    "location", "year", "ship_count", "storage_tank_count", "harbor_count", "port_activity_index",
    "yoy_ship_growth", "yoy_activity_growth", "capacity_utilization", "per_image",
]


def imagery_features(summary: DataFrame) -> DataFrame:
    """Yearly imagery features per site: counts, activity index, year-over-year growth, capacity use, rate."""
    t = _site_year_totals(summary)
    w = Window.partitionBy("location").orderBy("year")
    f = t.withColumn("port_activity_index", weighted_sum(IMAGERY_ACTIVITY_WEIGHTS))
    return f.select(
        "location",
        "year",
        F.col("ship").alias("ship_count"),
        F.col("storage_tank").alias("storage_tank_count"),
        F.col("harbor").alias("harbor_count"),
        "port_activity_index",
        pct_change(F.col("ship"), F.lag("ship").over(w)).alias("yoy_ship_growth"),
        pct_change(F.col("port_activity_index"), F.lag("port_activity_index").over(w)).alias("yoy_activity_growth"),
        ratio_or("ship", "harbor", 0.0).alias("capacity_utilization"),
        (F.col("detections") / F.greatest(F.col("images"), F.lit(1))).cast("double").alias("per_image"),
    )


def activity_indices(summary: DataFrame, sites: DataFrame) -> DataFrame:
    """Long table of the category-specific indices of each site and year."""
    t = _site_year_totals(summary).join(broadcast_if_small(sites.select("location", "category")), "location")
    cat = F.col("category")
    expr = None
    for category, indices in CATEGORY_INDICES.items():
        arr = F.array(*[F.struct(F.lit(name).alias("index"), weighted_sum(w).alias("value")) for name, w in indices])
        expr = F.when(cat == category, arr) if expr is None else expr.when(cat == category, arr)
    return t.select("location", "year", "category", F.explode(expr).alias("ix")).select(
        "location", "year", "category", "ix.index", "ix.value"
    )


def top_locations(features: DataFrame, k: int = 10) -> DataFrame:
    """The k sites with the highest mean yearly port activity index (a top-k report)."""
    means = features.groupBy("location").agg(F.avg("port_activity_index").alias("mean_activity"))
    w = Window.orderBy(F.desc("mean_activity"), F.asc("location"))
    return (
        means.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("rank", "location", "mean_activity")
    )


def _ends(features: DataFrame, value: str) -> DataFrame:
    return features.groupBy("location").agg(
        F.min_by(value, "year").alias("_first"), F.max_by(value, "year").alias("_last")
    )


def rebase_index(features: DataFrame) -> DataFrame:
    """Port activity rebased to 100 in each site's first year, with first-to-last growth and direction."""
    ends = _ends(features, "port_activity_index")
    return features.join(ends, "location").select(
        "location",
        "year",
        (F.lit(100.0) * F.try_divide(F.col("port_activity_index"), F.col("_first"))).alias("rebased"),
        pct_change(F.col("_last"), F.col("_first")).alias("growth_pct"),
        F.when(F.col("_last") > F.col("_first"), "Increasing").otherwise("Decreasing").alias("trend"),
    )


def drift_extrapolation(features: DataFrame, columns=("ship_count", "port_activity_index", "per_image")) -> DataFrame:
    """Next-year values: last + (last - third last) / 2, for sites with at least three yearly rows."""
    w = Window.partitionBy("location").orderBy(F.desc("year"))
    r = features.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn").isin(1, 3))
    g = r.groupBy("location").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("year").alias("_year"),
        *[F.max(F.when(F.col("_rn") == 1, F.col(c))).alias(f"_l_{c}") for c in columns],
        *[F.max(F.when(F.col("_rn") == 3, F.col(c))).alias(f"_t_{c}") for c in columns],
    ).where(F.col("_n") == 2)
    return g.select(
        "location",
        (F.col("_year") + 1).cast("int").alias("year"),
        *[
            (F.col(f"_l_{c}") + (F.col(f"_l_{c}") - F.col(f"_t_{c}")) / 2).cast("double").alias(c)
            for c in columns
        ],
    )


def period_label(year: Column, before_end: int = 2019, during_end: int = 2021) -> Column:
    """before up to ``before_end``, during up to ``during_end``, after that."""
    return F.when(year <= before_end, "before").when(year <= during_end, "during").otherwise("after")


def period_impact(features: DataFrame, before_end: int = 2019, during_end: int = 2021) -> DataFrame:
    """Mean activity per period and its change against the before period."""
    m = features.groupBy("location", period_label(F.col("year"), before_end, during_end).alias("period")).agg(
        F.avg("port_activity_index").alias("mean_activity")
    )
    before = m.where(F.col("period") == "before").select("location", F.col("mean_activity").alias("_before"))
    j = m.join(before, "location", "left")
    change = F.col("mean_activity") - F.col("_before")
    return j.select(
        "location",
        "period",
        "mean_activity",
        change.alias("change"),
        (F.lit(100.0) * F.try_divide(change, F.col("_before"))).alias("change_pct"),
    )


def ship_counts_by_year(summary: DataFrame) -> DataFrame:
    """Ships and mean ships per image by year across sites."""
    s = summary.where(F.col("total_ship").isNotNull())
    return s.groupBy("year").agg(
        F.sum("total_ship").cast("bigint").alias("ship_count"),
        F.avg(F.col("total_ship") / F.col("total_images")).alias("ships_per_image"),
    )


def heuristic_forecast(summary: DataFrame) -> DataFrame:
    """Model-free trade and retail estimates from mean yearly counts, with fixed fall-backs."""
    g = summary.agg(F.avg("total_ship").alias("ship"), F.avg("total_car").alias("car"))
    trade = F.coalesce(F.lit(0.05) * F.col("ship"), F.lit(9.5))
    retail = F.coalesce(F.lit(0.1) * F.col("car"), F.lit(100.0))
    return g.select(
        F.explode(
            F.array(
                F.struct(F.lit("trade").alias("kind"), round_half_even(trade, 2).alias("value")),
                F.struct(F.lit("retail").alias("kind"), round_half_even(retail, 2).alias("value")),
            )
        ).alias("r")
    ).select("r.kind", "r.value")


def yearly_model_features(features: DataFrame, targets: DataFrame) -> DataFrame:
    """Per-image rate, its growth, two-year mean and lag, joined to the yearly site targets."""
    j = features.join(targets.select("location", "year", "trade_volume", "retail_sales"), ["location", "year"])
    w = Window.partitionBy("location").orderBy("year")
    prev = F.lag("per_image").over(w)
    growth = F.when(prev.isNull(), F.lit(0.0)).otherwise(F.try_divide(F.col("per_image") - prev, prev))
    return j.select(
        "location",
        "year",
        "per_image",
        growth.alias("growth"),
        F.avg("per_image").over(w.rowsBetween(-1, 0)).alias("mean2"),
        prev.alias("lag1"),
        "trade_volume",
        "retail_sales",
    )


def target_for_category(category: Column) -> Column:
    return F.when(category.isin("port", "industrial"), F.col("trade_volume")).otherwise(F.col("retail_sales"))
