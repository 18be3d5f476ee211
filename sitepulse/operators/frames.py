"""General table operators used across jobs: column resolution and coercion, period slicing, lookups,
overlays, exclusions, grouped statistics, accuracy summaries, repeatable splits and latest rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.functions.numeric import round_half_even

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def resolve_columns(df: DataFrame, wanted: dict[str, list[str]]) -> DataFrame:
    """Pick input columns by name: headers are trimmed and lower-cased, an exact match wins, otherwise the first
    header containing one of the given fragments. Unresolved targets are absent from the result."""
    headers = {c: c.strip().lower() for c in df.columns}
    chosen = []
    for target, fragments in wanted.items():
        exact = [c for c, h in headers.items() if h == target]
        loose = [c for c, h in headers.items() for frag in fragments if frag in h]
        pick = (exact or loose or [None])[0]
        if pick is not None:
            chosen.append(F.col(f"`{pick}`").alias(target))
    return df.select(*chosen)


def coerce_numeric(df: DataFrame, columns: list[str], default: float = 0.0) -> DataFrame:
    """Junk, NaN or missing values of count columns become ``default``."""
    return df.withColumns(
        {c: F.coalesce(F.nanvl(F.col(c).try_cast("double"), F.lit(None).cast("double")), F.lit(default)) for c in columns}
    )


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    return df.na.drop(how="any", subset=subset)


def trade_mix(vessel_years: DataFrame, image_years: DataFrame) -> DataFrame:
    """Cargo and tanker shares of ship days in percent and their sum as trade intensity, beside the ships per image.

    ``image_years`` may hold several data sets per site and year, which are summed. Ten times the ships per image is the
    estimate of daily ships. Years without images keep NULL in both columns.
    """
    images = image_years.groupBy("location", "year").agg(
        F.try_divide(F.sum(F.coalesce("total_ship", F.lit(0))), F.sum("total_images")).alias("sat_ships_per_image")
    )
    percent = lambda days: F.try_divide(F.lit(100.0) * F.col(days), F.col("total_ship_days"))
    return vessel_years.join(images, ["location", "year"], "left").select(
        "location", "year",
        percent("total_cargo_days").alias("cargo_ratio"),
        percent("total_tanker_days").alias("tanker_ratio"),
        (F.col("total_cargo_days") + F.col("total_tanker_days")).alias("trade_intensity"),
        "sat_ships_per_image",
        (F.lit(10.0) * F.col("sat_ships_per_image")).alias("sat_daily_estimate"),
    )


def slice_periods(df: DataFrame, year_col: str = "year", year: int | None = None, first: int | None = None,
                  last: int | None = None) -> DataFrame:
    """Rows of one year or of a year range (a plain predicate, so partition pruning applies)."""
    y = F.col(year_col)
    if year is not None:
        return df.where(y == year)
    cond = F.lit(True)
    if first is not None:
        cond = cond & (y >= first)
    if last is not None:
        cond = cond & (y <= last)
    return df.where(cond)


def join_monthly(left: DataFrame, right: DataFrame, keys: tuple[str, ...] = ("year", "month")) -> DataFrame:
    """Add a second provider's monthly columns; months it lacks stay NULL."""
    return left.join(right, list(keys), "left")


def yearly_trends(features: DataFrame, years: DataFrame) -> DataFrame:
    """Statistics per year and feature over long rows (image_id, feature, value), with the change of the mean in percent.

    The change is against the previous year that has images. Images without a year are left out.
    """
    dated = features.join(years.where(F.col("year").isNotNull()), "image_id")
    stats = dated.groupBy("year", "feature").agg(
        F.count("*").alias("images"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    before = F.lag("mean").over(Window.partitionBy("feature").orderBy("year"))
    return stats.withColumn("yoy_pct", F.try_divide(100 * (F.col("mean") - before), before))


def lookup_values(df: DataFrame, column: str, mapping: dict, output: str) -> DataFrame:
    """Map values through a small literal table; a miss is NULL."""
    table = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn(output, F.try_element_at(table, F.col(column)))


def overlay_observed(baseline: DataFrame, observed: DataFrame, keys: list[str], columns: list[str],
                     tag_column: str = "data_source", tag: str = "observed") -> DataFrame:
    """Observed rows replace the baseline's values and source tag; observed keys absent from the baseline are not
    inserted."""
    o = observed.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    j = baseline.join(o, keys, "left")
    hit = F.col("_hit").isNotNull()
    out = j.withColumns({c: F.when(hit, F.col(f"_o_{c}")).otherwise(F.col(c)) for c in columns})
    out = out.withColumn(tag_column, F.when(hit, F.lit(tag)).otherwise(F.col(tag_column)))
    return out.drop("_hit", *[f"_o_{c}" for c in columns])


def exclude_observations(df: DataFrame, exclusions: DataFrame, keys: list[str]) -> DataFrame:
    """Remove listed rows (for example site-years known to be bad)."""
    return df.join(exclusions.select(*keys).distinct(), keys, "left_anti")


def grouped_stats(df: DataFrame, group: list[str], stats=("mean", "std", "min", "max")) -> DataFrame:
    """Mean, sample deviation, min and max of every numeric column per group, named ``{column}_{stat}``."""
    fns = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in group]
    return df.groupBy(*group).agg(*[fns[s](c).alias(f"{c}_{s}") for c in numeric for s in stats])


QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
RANGES = 1000  # parts into which one pass splits the values that may still hold a quartile


def values_at(values: DataFrame, ranks: dict[str, set[int]], ends: dict[str, tuple[float, float]]) -> dict[tuple[str, int], float]:
    """Exact values at given places, from 0, of the sorted values of each column; ``values`` is long: (column, x).

    ``ends`` holds the smallest and largest value per column. Every pass counts the values in equal ranges between the ends
    and goes on with the ranges that hold a wanted place, until each holds a single value. Only counts per range are shuffled
    or reach the driver, whatever the number of rows.
    """
    spark = values.sparkSession
    found: dict[tuple[str, int], float] = {}
    todo = {(column, *ends[column], 0): set(places) for column, places in ranks.items() if places}
    while todo:
        spans = spark.createDataFrame([key[:3] for key in todo], "column string, low double, high double")
        part = (F.col("x") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2) * RANGES
        part = F.when(F.col("low") < F.col("high"), F.floor(part)).otherwise(0)
        inside = values.join(F.broadcast(spans), "column").where("x BETWEEN low AND high")
        counts = inside.groupBy("column", "low", "high", part.alias("part")).agg(
            F.count("*").alias("n"), F.min("x").alias("first"), F.max("x").alias("last")
        )
        by_span = {key: rows.sort_values("part") for key, rows in counts.toPandas().groupby(["column", "low", "high"])}
        narrower: dict[tuple[str, float, float, int], set[int]] = {}
        for (column, low, high, before), places in todo.items():
            for row in by_span[column, low, high].itertuples():
                here = {place for place in places if before <= place < before + row.n}
                if here and row.first == row.last:
                    found |= {(column, place): row.first for place in here}
                elif here:
                    narrower[column, row.first, row.last, before] = here
                before += row.n
        todo = narrower
    return found


def describe_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per numeric column: count, missing, mean, sample deviation, min, interpolated quartiles and max.

    NULL and NaN are missing and enter nothing else. Quartiles are exact, at any number of rows.
    """
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    named = [F.struct(F.lit(c).alias("column"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("x")) for c in cols]
    long = df.select(F.explode(F.array(*named)).alias("v")).select("v.*")
    stats = {r["column"]: r.asDict() for r in long.groupBy("column").agg(
        F.count("x").alias("count"), F.count_if(F.col("x").isNull()).alias("missing"), F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"), F.min("x").alias("min"), F.max("x").alias("max"),
    ).collect()}
    places = {c: {name: q * (r["count"] - 1) for name, q in QUARTILES.items()} for c, r in stats.items() if r["count"]}
    ranks = {c: {n for at in own.values() for n in (math.floor(at), math.ceil(at))} for c, own in places.items()}
    found = values_at(long.where("x IS NOT NULL"), ranks, {c: (stats[c]["min"], stats[c]["max"]) for c in ranks})
    for c, own in places.items():
        for name, at in own.items():
            low, high = found[c, math.floor(at)], found[c, math.ceil(at)]
            stats[c][name] = low + (high - low) * (at - math.floor(at))
    nothing = {"count": 0, "missing": 0}
    names = ["count", "missing", "mean", "std", "min", *QUARTILES, "max"]
    rows = [(c, *[stats.get(c, nothing).get(name) for name in names]) for c in cols]
    schema = "column string, count bigint, missing bigint, " + ", ".join(f"{name} double" for name in names[2:])
    return df.sparkSession.createDataFrame(rows, schema)


def forecast_accuracy(df: DataFrame, group: str = "model_type") -> DataFrame:
    """Mean absolute error and mean absolute percentage error (divided by the signed actual; zero actuals
    skipped) per model type."""
    e = F.col("predicted_value") - F.col("actual_value")
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.lit(100.0) * F.try_divide(F.abs(e), F.col("actual_value"))).alias("mape"),
    )


def random_split(df: DataFrame, keys: list[str], seed: int = 42, test_fraction: float = 0.3) -> DataFrame:
    """Repeatable split by a hash of the row key and the seed: of n rows the first ceil(fraction * n) in hash order are test.

    ``keys`` must identify a row. The split does not depend on partitioning or row order.
    """
    drawn = df.select(*keys).withColumn("_draw", F.xxhash64(F.lit(seed), *[F.col(k).cast("string") for k in keys]))
    # Rounded first, so that 0.3 * 10 counts as 3 and not as a little more.
    size = math.ceil(round(test_fraction * df.count(), 6))
    test = drawn.orderBy("_draw", *keys).limit(size).select(*keys, F.lit("test").alias("split"))
    return df.join(test, keys, "left").withColumn("split", F.coalesce("split", F.lit("train")))


def latest_rows(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The newest row per key (a hash aggregate with ``max_by``, no sort of the whole key)."""
    payload = F.struct(*[c for c in df.columns if c not in keys])
    return df.groupBy(*keys).agg(F.max_by(payload, F.col(order)).alias("_r")).select(*keys, "_r.*")


def scene_summary(results: DataFrame) -> DataFrame:
    """Detections, valid tiles and per-scene rates by year, by location and overall (means to 2 places).

    ``results`` has location, year, total_detections, valid_tiles; a scene without valid tiles has rate 0.
    """
    rate = F.coalesce(F.try_divide(F.col("total_detections").cast("double"), F.col("valid_tiles")), F.lit(0.0))
    r = results.withColumn("_rate", rate)
    g = r.groupingSets([["year"], ["location"], []], "year", "location").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("scenes"),
        F.sum("total_detections").cast("bigint").alias("detections"),
        F.sum("valid_tiles").cast("bigint").alias("valid_tiles"),
        round_half_even(F.avg("total_detections"), 2).alias("mean_detections"),
        round_half_even(F.avg("_rate"), 2).alias("mean_rate_per_tile"),
    )
    level = F.when(F.col("_gid") == 1, "year").when(F.col("_gid") == 2, "location").otherwise("all")
    return g.select(level.alias("level"), "year", "location", "scenes", "detections", "valid_tiles",
                    "mean_detections", "mean_rate_per_tile")


def inference_summary(images: DataFrame) -> DataFrame:
    """Results of a detection run by location, by year and overall, from one row (location, year, total, tiles) per image.

    Means weigh every image or tile the same. Without tiles the rate per tile is 0.
    """
    sums = images.groupingSets([["location"], ["year"], []], "location", "year").agg(
        F.grouping_id().alias("level"),
        F.count(F.lit(1)).alias("images"),
        F.sum("total").cast("bigint").alias("detections"),
        F.sum("tiles").cast("bigint").alias("valid_tiles"),
    )
    per_tile = F.coalesce(F.try_divide(F.col("detections").cast("double"), F.col("valid_tiles")), F.lit(0.0))
    level = F.when(F.col("level") == 1, "location").when(F.col("level") == 2, "year").otherwise("all")
    return sums.where("images > 0").select(
        level.alias("level"), "location", "year", "images", "detections",
        (F.col("detections") / F.col("images")).alias("avg_detections_per_image"),
        "valid_tiles", per_tile.alias("avg_detections_per_tile"),
    )
