"""Forecasting jobs on the daily vessel table: split, scaling, model fits, holdout metrics, stored bundle, scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.operators import forecast, frames, series, vessels
from sitepulse.session import checkpoint_root, input_fingerprint, materialised, new_work_dir
from sitepulse.sources.tables import read_table, table_path

TARGET = "unique_ships"
RIDGE_ALPHA = 1.0
# Training rows of these years are left out by the sensitivity refit.
DISRUPTION_YEARS = (2020, 2021)
MODEL_ORDER = ["linear", "ridge", "forest", "boosting"]


def forecasting_rows(spark: SparkSession, root: str) -> DataFrame:
    pings = read_table(spark, root, "vessel_pings")
    daily = vessels.daily_counts_from_pings(pings, read_table(spark, root, "sites"))
    return series.forecasting_table(series.vessel_features(daily))


def _prepared(spark: SparkSession, root: str):
    data = forecasting_rows(spark, root)
    features = forecast.feature_columns(data, TARGET)
    split = materialised(forecast.chronological_split(data), "forecast-split")
    stats = materialised(forecast.scaler_stats(split, features), "feature-scales")
    scaled = materialised(forecast.standardise(split, stats, features), "scaled-features")
    return features, split, stats, scaled


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """First 80% of each location's forecasting rows by date are train, the rest test."""
    return forecast.chronological_split(forecasting_rows(spark, root)).select("location", "date", "split")


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Forecasting features scaled with each location's training mean and population deviation (long form)."""
    features, _, _, scaled = _prepared(spark, root)
    return forecast.standardised_long(scaled, features)


def _linear(spark: SparkSession, root: str) -> DataFrame:
    features, _, _, scaled = _prepared(spark, root)
    return forecast.fit_least_squares(scaled, features, TARGET)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Holdout MAE, RMSE, R squared and guarded MAPE of a per-location linear fit."""
    return forecast.metrics(_linear(spark, root), ["location"])


def prediction_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per test row of the linear forecaster: actual, prediction, residual, absolute and percent error."""
    return forecast.prediction_errors(_linear(spark, root))


def exclusion_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Holdout MAE of the linear fit with and without training rows from the disruption years."""
    features, _, _, scaled = _prepared(spark, root)
    allp = forecast.metrics(forecast.fit_least_squares(scaled, features, TARGET), ["location"])
    years = set(DISRUPTION_YEARS)
    reduced = forecast.fit_least_squares(
        scaled, features, TARGET, train_filter=lambda pdf: ~pdf["date"].map(lambda d: d.year in years)
    )
    exc = forecast.metrics(reduced.where(F.col("predicted").isNotNull()), ["location"])
    j = allp.select("location", F.col("mae").alias("mae_all")).join(
        exc.select("location", F.col("mae").alias("mae_excluded")), "location", "left"
    )
    return j.withColumn("delta", F.col("mae_excluded") - F.col("mae_all"))


def _forest(spark: SparkSession, root: str):
    features, split, stats, scaled = _prepared(spark, root)
    model = forecast.fit_trees(forecast.tree_pipeline(features, TARGET, "forest"), scaled.where(F.col("split") == "train"))
    return features, split, stats, scaled, model


def run_train_forecaster(spark: SparkSession, root: str, bundle_path: str) -> DataFrame:
    """Fit the forest, evaluate it on the holdout, and store model, scaler, features and metrics together."""
    features, split, stats, scaled, model = _forest(spark, root)
    preds = forecast.tree_predictions(model, scaled, TARGET, "forest")
    m = forecast.metrics(preds, ["location"])
    counts = split.groupBy("location").agg(
        F.count_if(F.col("split") == "train").alias("rows_train"), F.count_if(F.col("split") == "test").alias("rows_test")
    )
    result = counts.join(m, "location", "left").select("location", "rows_train", "rows_test", "mae", "rmse", "r2", "mape")
    forecast.save_bundle(spark, bundle_path, model, stats, features, TARGET, "forest", result)
    return spark.read.parquet(f"{bundle_path}/metrics").drop("run_time")


def bundle_path(spark: SparkSession, root: str) -> str:
    """Where the forest bundle trained on the current input tables is stored."""
    tables = [table_path(root, "vessel_pings"), table_path(root, "sites")]
    return f"{checkpoint_root(spark)}/forecaster-bundles/{input_fingerprint(spark, tables)}"


def trained_bundle(spark: SparkSession, root: str) -> forecast.Bundle:
    """The stored forest bundle for these inputs, trained first if there is none yet."""
    path = bundle_path(spark, root)
    if not _complete(spark, path):
        run_train_forecaster(spark, root, path)
    return forecast.Bundle(spark, path)


def _complete(spark: SparkSession, path: str) -> bool:
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/meta/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def train_forecaster(spark: SparkSession, root: str) -> DataFrame:
    """The whole training job; stores the bundle for these inputs and returns its holdout metrics per location."""
    return run_train_forecaster(spark, root, bundle_path(spark, root))


BUNDLE_META_SCHEMA = "features string, target string, model_type string, saved_at timestamp"


def forecast_bundle_metadata(spark: SparkSession, root: str) -> DataFrame:
    """What the stored forecaster for these inputs is: per-location holdout metrics and run time, with the
    feature list, target, model type and save time of the bundle (trained first if there is none yet)."""
    path = bundle_path(spark, root)
    trained_bundle(spark, root)
    meta = spark.read.schema(BUNDLE_META_SCHEMA).json(f"{path}/meta").select(
        F.from_json("features", "array<string>").alias("features"), "target", "model_type", "saved_at",
        F.lit(1).alias("_one"),
    )
    return (
        spark.read.parquet(f"{path}/metrics")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(meta), "_one")
        .select(
            "location", "model_type", "target", "features", "rows_train", "rows_test", "mae", "rmse", "r2", "mape",
            "run_time", "saved_at",
        )
    )


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Feature importances of the trained forest, largest first."""
    bundle = trained_bundle(spark, root)
    names = [*bundle.features, "location_index"]
    imp = bundle.model.stages[-1].featureImportances.toArray().tolist()
    df = spark.createDataFrame(list(zip(names, [float(v) for v in imp])), "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def _validation_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Stored test-row predictions of the linear, ridge, forest and boosting models."""
    features, _, _, scaled = _prepared(spark, root)
    train = scaled.where(F.col("split") == "train")
    preds = forecast.fit_least_squares(scaled, features, TARGET, model_name="linear").unionByName(
        forecast.fit_least_squares(scaled, features, TARGET, ridge_alpha=RIDGE_ALPHA, model_name="ridge")
    )
    # The forest candidate is the stored forecaster itself (same split, scaling and parameters).
    forest = trained_bundle(spark, root).model
    boosting = forecast.fit_trees(forecast.tree_pipeline(features, TARGET, "boosting"), train)
    for model, name in ((forest, "forest"), (boosting, "boosting")):
        preds = preds.unionByName(forecast.tree_predictions(model, scaled, TARGET, name))
    return materialised(preds, "validation-predictions")


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute and percentage error per model type over the validation predictions of all locations."""
    names = {"forest": "random_forest", "boosting": "gradient_boosting"}
    rows = _validation_predictions(spark, root).replace(names, subset=["model"])
    return frames.forecast_accuracy(
        rows.select(
            F.col("model").alias("model_type"), F.col("predicted").alias("predicted_value"), F.col("actual").alias("actual_value")
        )
    )


def random_split(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable random 70/30 split of the forecasting rows, for models that are not judged by time."""
    keys = forecasting_rows(spark, root).select("location", "date")
    return frames.random_split(materialised(keys, "forecast-keys"), ["location", "date"]).select("location", "date", "split")


def select_best_model(spark: SparkSession, root: str) -> DataFrame:
    """Linear, ridge, forest and boosting fits per location; the lowest holdout MAE is marked best."""
    preds = _validation_predictions(spark, root)
    m = forecast.metrics(preds, ["location", "model"])
    order = F.array_position(F.array(*[F.lit(x) for x in MODEL_ORDER]), F.col("model"))
    w = Window.partitionBy("location").orderBy(F.col("mae").asc_nulls_last(), order)
    return m.select(
        "location", "model", "mae", "rmse", "r2", (F.row_number().over(w) == 1).alias("best")
    )


def forecast_next_period(spark: SparkSession, root: str) -> DataFrame:
    """Score each location's latest forecasting row with the stored forest bundle."""
    bundle = trained_bundle(spark, root)
    data = forecasting_rows(spark, root)
    w = Window.partitionBy("location").orderBy(F.desc("date"))
    latest = data.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    scored = bundle.score(latest)
    return scored.select(
        "location", "date", F.col("prediction").alias("forecast"), F.col(TARGET).alias("last_actual"),
        (F.lit(100.0) * F.try_divide(F.col("prediction") - F.col(TARGET), F.col(TARGET).cast("double"))).alias("change_pct"),
    )


def forecast_two_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Daily vessel counts of every port for the next 14 days, stored with the time of the run and returned from the store."""
    daily = vessels.daily_counts_from_pings(read_table(spark, root, "vessel_pings"), read_table(spark, root, "sites"))
    series = daily.select("location", "date", F.col(TARGET).alias("value"))
    path = f"{new_work_dir(spark, 'two-weeks')}/forecasts"
    found = forecast.forecast_ahead(series).withColumn("run_at", F.current_timestamp())
    found.write.partitionBy("run_at").parquet(path)
    return spark.read.parquet(path).select("location", "step", "date", "forecast", "change_pct")


def _forecasting_sql() -> str:
    from sitepulse.plans.vessels import FEATURES_CTE, FORECASTING_CTE
    from sitepulse.plans.sqlparts import CLEAN_PINGS_CTE

    return f"{CLEAN_PINGS_CTE}, {FEATURES_CTE}, {FORECASTING_CTE}"


SPLIT_CTE = (
    _forecasting_sql()
    + """,
sp AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY location ORDER BY date)
                      <= floor(0.8 * count(*) OVER (PARTITION BY location)) THEN 'train' ELSE 'test' END AS split
  FROM forecasting
)"""
)

CHRONOLOGICAL_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT location, date, split FROM sp"

STANDARDIZE_FEATURES_SQL = f"""
WITH {SPLIT_CTE},
lg AS (
  UNPIVOT (SELECT * EXCLUDE (year, month, unique_ships) FROM sp)
  ON COLUMNS(* EXCLUDE (location, date, split)) INTO NAME feature VALUE x
),
st AS (SELECT location, feature, avg(x) AS m, stddev_pop(x) AS s FROM lg WHERE split = 'train' GROUP BY ALL)
SELECT lg.location, lg.date, lg.feature, lg.split, CASE WHEN st.s > 0 THEN (lg.x - st.m) / st.s ELSE 0.0 END AS z
FROM lg JOIN st USING (location, feature)
"""
