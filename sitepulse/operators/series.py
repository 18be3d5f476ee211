"""Row-frame window features over per-location daily series.

Frames count rows, not calendar days: a "7-day" mean is the mean of the current and six previous observed
days. All features of one table share a single partition-and-order spec, so Spark sorts each series once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sitepulse.functions.numeric import pct_change, ratio_or, weighted_sum

# Weights of the daily vessel activity index.
VESSEL_ACTIVITY_WEIGHTS = {"cargo_ships": 0.4, "tanker_ships": 0.3, "unique_ships": 0.2, "tug_ships": 0.1}


def series_window(keys: list[str] | str = "location", order: str = "date") -> WindowSpec:
    keys = [keys] if isinstance(keys, str) else keys
    return Window.partitionBy(*keys).orderBy(order)


def trailing_mean(c: str, w: WindowSpec, n: int) -> Column:
    """Mean over the current and up to n-1 previous rows (partial frames allowed)."""
    return F.avg(F.col(c)).over(w.rowsBetween(1 - n, 0))


def full_frame_mean(c: str, w: WindowSpec, n: int) -> Column:
    """Mean over exactly the current and n-1 previous rows; NULL until n values exist."""
    frame = w.rowsBetween(1 - n, 0)
    return F.when(F.count(F.col(c)).over(frame) == n, F.avg(F.col(c)).over(frame))


def full_frame_std(c: str, w: WindowSpec, n: int) -> Column:
    """Sample deviation over a full frame of n rows; NULL until n values exist."""
    frame = w.rowsBetween(1 - n, 0)
    return F.when(F.count(F.col(c)).over(frame) == n, F.stddev_samp(F.col(c)).over(frame))


def partial_std(c: str, w: WindowSpec, n: int) -> Column:
    """Sample deviation over the current and up to n-1 previous rows; NULL on a single row."""
    return F.stddev_samp(F.col(c)).over(w.rowsBetween(1 - n, 0))


def growth_pct(c: str, w: WindowSpec, k: int) -> Column:
    """100 * (x - x k rows back) / (x k rows back); NULL when there is no such row or it is 0."""
    return pct_change(F.col(c), F.lag(F.col(c), k).over(w))


def vessel_activity_index() -> Column:
    return weighted_sum(VESSEL_ACTIVITY_WEIGHTS)


def moving_averages(daily: DataFrame, sizes=(2, 3, 6, 7, 14, 30)) -> DataFrame:
    w = series_window()
    return daily.select("location", "date", *[trailing_mean("unique_ships", w, n).alias(f"ma{n}") for n in sizes])


def percent_changes(daily: DataFrame, lags=(1, 7, 30)) -> DataFrame:
    w = series_window()
    return daily.select("location", "date", *[growth_pct("unique_ships", w, k).alias(f"pct_{k}") for k in lags])


def rolling_volatility(daily: DataFrame, sizes=(7, 30)) -> DataFrame:
    w = series_window()
    cols = [full_frame_std("unique_ships", w, n).alias(f"vol{n}_full") for n in sizes]
    cols += [partial_std("unique_ships", w, n).alias(f"vol{n}_partial") for n in sizes]
    return daily.select("location", "date", *cols)


VESSEL_FEATURE_COLUMNS = [
    "location", "date", "unique_ships", "cargo_ships", "activity_index",
    "ships_ma7", "ships_ma14", "ships_ma30", "cargo_ma7", "cargo_ma14", "cargo_ma30",
    "activity_ma7", "activity_ma14", "activity_ma30",
    "ships_wow_growth", "ships_mom_growth", "cargo_wow_growth",
    "ships_volatility_7d", "ships_volatility_30d", "cargo_ratio", "activity_level", "trend_7d",
    "year", "month", "weekday",
]


def vessel_features(daily: DataFrame, windows=(7, 14, 30)) -> DataFrame:
    """Daily vessel feature table: moving averages, growth, volatility, ratios, trend and calendar parts."""
    w = series_window()
    base = daily.withColumn("activity_index", vessel_activity_index())
    feats = {}
    for n in windows:
        feats[f"ships_ma{n}"] = trailing_mean("unique_ships", w, n)
        feats[f"cargo_ma{n}"] = trailing_mean("cargo_ships", w, n)
        feats[f"activity_ma{n}"] = trailing_mean("activity_index", w, n)
    feats["ships_wow_growth"] = growth_pct("unique_ships", w, 7)
    feats["ships_mom_growth"] = growth_pct("unique_ships", w, 30)
    feats["cargo_wow_growth"] = growth_pct("cargo_ships", w, 7)
    feats["ships_volatility_7d"] = full_frame_std("unique_ships", w, 7)
    feats["ships_volatility_30d"] = full_frame_std("unique_ships", w, 30)
    out = base.withColumns(feats)
    out = out.withColumns(
        {
            "cargo_ratio": ratio_or("cargo_ships", "unique_ships", 0.0),
            "activity_level": ratio_or("unique_ships", "ships_ma30", 1.0),
            "trend_7d": F.when(F.col("ships_ma7") > F.col("ships_ma30"), 1).otherwise(-1),
            "year": F.year("date"),
            "month": F.month("date"),
            "weekday": F.weekday("date"),
        }
    )
    return out.select(*VESSEL_FEATURE_COLUMNS)


TARGET_LAGS = (1, 7, 14, 30)
TARGET_WINDOWS = (7, 14, 30)


def forecasting_table(features: DataFrame, target: str = "unique_ships") -> DataFrame:
    """Model-ready rows: features plus target lags, full-frame rolling statistics, quarter and weekend flag.

    Rows with any NULL are removed, so every series loses at least its first 30 rows.
    """
    w = series_window()
    extra = {f"target_lag{k}": F.lag(F.col(target), k).over(w) for k in TARGET_LAGS}
    for n in TARGET_WINDOWS:
        extra[f"target_roll_mean{n}"] = full_frame_mean(target, w, n)
    for n in TARGET_WINDOWS:
        extra[f"target_roll_std{n}"] = full_frame_std(target, w, n)
    extra["quarter"] = F.quarter("date")
    extra["is_weekend"] = F.when(F.weekday("date") >= 5, 1).otherwise(0)
    return features.withColumns(extra).na.drop(how="any")


def monthly_vessel_features(daily: DataFrame) -> DataFrame:
    """Monthly means of daily counts and of derived daily features per location."""
    w = series_window()
    d = daily.withColumns(
        {
            "activity_index": vessel_activity_index(),
            "cargo_ratio": ratio_or("cargo_ships", "unique_ships", 0.0),
            "volatility": partial_std("unique_ships", w, 7),
            "ma30": trailing_mean("unique_ships", w, 30),
        }
    ).withColumn("activity_level", ratio_or("unique_ships", "ma30", 1.0))
    return d.groupBy("location", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.avg("unique_ships").alias("avg_ships"),
        F.avg("cargo_ships").alias("avg_cargo_ships"),
        F.avg("tanker_ships").alias("avg_tanker_ships"),
        F.avg("activity_index").alias("avg_activity_index"),
        F.avg("cargo_ratio").alias("avg_cargo_ratio"),
        F.avg("volatility").alias("avg_volatility"),
        F.avg("activity_level").alias("avg_activity_level"),
    )


def yearly_vessel_features(daily: DataFrame) -> DataFrame:
    """Yearly traffic statistics per location from daily counts."""
    d = daily.withColumns(
        {"activity_index": vessel_activity_index(), "cargo_ratio": ratio_or("cargo_ships", "unique_ships", 0.0)}
    )
    return d.groupBy("location", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("unique_ships").alias("avg_daily_ships"),
        F.sum("unique_ships").cast("bigint").alias("total_ship_days"),
        F.stddev_samp("unique_ships").alias("ships_std"),
        F.avg("cargo_ships").alias("avg_daily_cargo"),
        F.sum("cargo_ships").cast("bigint").alias("total_cargo_days"),
        F.avg("tanker_ships").alias("avg_daily_tanker"),
        F.sum("tanker_ships").cast("bigint").alias("total_tanker_days"),
        F.avg("activity_index").alias("avg_activity_index"),
        F.avg("cargo_ratio").alias("avg_cargo_ratio"),
    )


def traffic_summary(daily: DataFrame) -> DataFrame:
    """Headline figures per location over all observed days."""
    from sitepulse.functions.numeric import round_half_even

    share = F.lit(100.0) * F.try_divide(
        (F.col("cargo_ships") + F.col("tanker_ships")).cast("double"), F.col("unique_ships").cast("double")
    )
    return daily.groupBy("location").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        round_half_even(F.avg("unique_ships"), 1).alias("avg_daily_ships"),
        F.max("unique_ships").alias("max_daily_ships"),
        F.sum("cargo_ships").cast("bigint").alias("total_cargo"),
        F.sum("tanker_ships").cast("bigint").alias("total_tanker"),
        F.avg(share).alias("trade_share_pct"),
    )


def recent_days(daily: DataFrame, n: int = 30) -> DataFrame:
    """The newest ``n`` observed days per location (a top-n report)."""
    w = Window.partitionBy("location").orderBy(F.desc("date"))
    return (
        daily.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .select("location", "date", "unique_ships", "cargo_ships", "tanker_ships")
    )


def linear_trend(daily: DataFrame, origin: str = "2023-01-01") -> DataFrame:
    """Least-squares line of unique_ships against days since ``origin`` per location."""
    x = F.datediff(F.col("date"), F.to_date(F.lit(origin))).cast("double")
    y = F.col("unique_ships").cast("double")
    return daily.groupBy("location").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.when(F.var_pop(x) > 0, F.regr_r2(y, x)).alias("r2"),
    )
