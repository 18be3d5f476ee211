"""Forecasting: chronological split, training-set scaling, linear, ridge, forest and boosting fits, metrics.

Split and scaling are window and aggregate expressions per location. Least-squares fits are solved per location
inside ``applyInPandas`` (a group is one location's daily rows, bounded by the number of days). Tree models are
single distributed MLlib fits over all locations, with the location as an indexed categorical feature.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.functions.joins import broadcast_if_small
from sitepulse.operators.series import TARGET_LAGS, TARGET_WINDOWS
from sitepulse.session import materialised

EXCLUDED = {"date", "location", "year", "month"}
# Histogram memory per training task, and training rows per task.
TREE_MEMORY_MB = 128
TREE_ROWS = 200_000
NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType)


def feature_columns(df: DataFrame, target: str) -> list[str]:
    """All numeric columns except date, location, year, month and the target."""
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, NUMERIC) and f.name not in EXCLUDED and f.name != target
    ]


def chronological_split(df: DataFrame, train_fraction: float = 0.8, key: str = "location", order: str = "date") -> DataFrame:
    """The first floor(fraction * n) rows of each key in date order are train, the rest test."""
    w = Window.partitionBy(key).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    rn = F.row_number().over(w)
    cut = F.floor(F.lit(train_fraction) * n)
    return df.withColumn("split", F.when(rn <= cut, "train").otherwise("test"))


def scaler_stats(split: DataFrame, features: list[str], key: str = "location") -> DataFrame:
    """Training mean and population deviation of every feature per key (long form)."""
    train = split.where(F.col("split") == "train")
    long = train.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in features
    ])).alias("f")).select(key, "f.feature", "f.x")
    return long.groupBy(key, "feature").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"))


def standardise(split: DataFrame, stats: DataFrame, features: list[str], key: str = "location", fill_missing: bool = False) -> DataFrame:
    """Replace each feature by (x - train mean) / train population deviation, 0 for a constant feature.

    The per-key statistics are pivoted to one row per key (features x 2 columns) and joined back, so the
    scaling is a narrow projection after one small join.
    """
    wide = stats.groupBy(key).pivot("feature", features).agg(F.first("mean").alias("m"), F.first("sd").alias("s"))
    j = split.join(broadcast_if_small(wide) if len(features) else wide, key, "left")
    cols = {}
    for c in features:
        x = F.col(c).cast("double")
        if fill_missing:
            x = F.coalesce(x, F.lit(0.0))
        z = F.when(F.col(f"{c}_s") > 0, (x - F.col(f"{c}_m")) / F.col(f"{c}_s")).otherwise(F.lit(0.0))
        cols[c] = z
    out = j.withColumns(cols)
    return out.drop(*[f"{c}_m" for c in features], *[f"{c}_s" for c in features])


def standardised_long(scaled: DataFrame, features: list[str], key: str = "location") -> DataFrame:
    return scaled.select(key, "date", "split", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("z")) for c in features
    ])).alias("f")).select(key, "date", "f.feature", "split", "f.z")


PREDICTION_SCHEMA = "location string, date date, split string, model string, actual double, predicted double"


def _least_squares(features: list[str], target: str, ridge_alpha: float | None, model_name: str, train_filter=None):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        train_mask = pdf["split"] == "train"
        if train_filter is not None:
            train_mask &= train_filter(pdf)
        train = pdf[train_mask]
        test = pdf[pdf["split"] == "test"]
        pred = np.full(len(test), np.nan)
        if len(train) > 0 and len(test) > 0:
            x = train[features].to_numpy(dtype=float)
            y = train[target].to_numpy(dtype=float)
            xt = test[features].to_numpy(dtype=float)
            if ridge_alpha is None:
                design = np.column_stack([np.ones(len(x)), x])
                coef, *_ = np.linalg.lstsq(design, y, rcond=None)
                pred = np.column_stack([np.ones(len(xt)), xt]) @ coef
            else:
                xm, ym = x.mean(axis=0), y.mean()
                xc = x - xm
                beta = np.linalg.solve(xc.T @ xc + ridge_alpha * np.eye(x.shape[1]), xc.T @ (y - ym))
                pred = (xt - xm) @ beta + ym
        return pd.DataFrame({
            "location": test["location"].to_numpy(),
            "date": test["date"].to_numpy(),
            "split": test["split"].to_numpy(),
            "model": model_name,
            "actual": test[target].to_numpy(dtype=float),
            "predicted": pred,
        })

    return fit


def fit_least_squares(
    scaled: DataFrame, features: list[str], target: str, ridge_alpha: float | None = None, model_name: str = "linear",
    train_filter=None,
) -> DataFrame:
    """Per-location ordinary least squares (or ridge with an unpenalised intercept); test-row predictions."""
    cols = ["location", "date", "split", target, *features]
    fn = _least_squares(features, target, ridge_alpha, model_name, train_filter)
    return scaled.select(*cols).groupBy("location").applyInPandas(fn, PREDICTION_SCHEMA)


def tree_pipeline(features: list[str], target: str, kind: str, seed: int = 42) -> Pipeline:
    """Location index plus scaled features into a forest or boosted trees."""
    indexer = StringIndexer(inputCol="location", outputCol="location_index", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*features, "location_index"], outputCol="features", handleInvalid="keep")
    if kind == "forest":
        model = RandomForestRegressor(
            featuresCol="features", labelCol=target, numTrees=100, maxDepth=10, minInstancesPerNode=2,
            featureSubsetStrategy="all", seed=seed, maxBins=64, maxMemoryInMB=TREE_MEMORY_MB,
        )
    else:
        model = GBTRegressor(featuresCol="features", labelCol=target, maxIter=100, maxDepth=5, stepSize=0.1, seed=seed, maxBins=64,
                             maxMemoryInMB=TREE_MEMORY_MB)
    return Pipeline(stages=[indexer, assembler, model])


def fit_trees(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit a tree pipeline on a stored copy of the training rows, with a bin for every location and tasks by row count."""
    data = materialised(train, "tree-rows")
    rows, locations = data.agg(F.count(F.lit(1)), F.count_distinct("location")).first()
    model = pipeline.getStages()[-1]
    model.setMaxBins(max(model.getMaxBins(), locations + 1))  # one more for unseen locations
    data = data.coalesce(rows // TREE_ROWS + 1).persist()  # every tree level reads the rows again
    try:
        return pipeline.fit(data)
    finally:
        data.unpersist()


def tree_predictions(model: PipelineModel, scaled: DataFrame, target: str, model_name: str) -> DataFrame:
    out = model.transform(scaled.where(F.col("split") == "test"))
    return out.select(
        "location", "date", "split", F.lit(model_name).alias("model"),
        F.col(target).cast("double").alias("actual"), F.col("prediction").alias("predicted"),
    )


def metrics(predictions: DataFrame, keys: list[str]) -> DataFrame:
    """MAE, RMSE, R squared (NULL when the actuals are constant) and MAPE with a zero actual dividing by 1."""
    e = F.col("actual") - F.col("predicted")
    g = predictions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("_ssr"),
        (F.sum(F.col("actual") * F.col("actual")) - F.sum("actual") * F.sum("actual") / F.count(F.lit(1))).alias("_sst"),
        F.avg(F.lit(100.0) * F.abs(e) / F.when(F.col("actual") == 0, F.lit(1.0)).otherwise(F.abs("actual"))).alias("mape"),
    )
    r2 = F.when(F.col("_sst") > 1e-12, F.lit(1.0) - F.col("_ssr") / F.col("_sst"))
    return g.select(*keys, "n", "mae", "rmse", r2.alias("r2"), "mape")


def prediction_errors(predictions: DataFrame) -> DataFrame:
    residual = F.col("actual") - F.col("predicted")
    return predictions.select(
        "location", "date", "actual", "predicted", residual.alias("residual"), F.abs(residual).alias("abs_error"),
        (F.lit(100.0) * F.try_divide(F.abs(residual), F.abs("actual"))).alias("pct_error"),
    )


# ---------------------------------------------------------------------------------------------------------------
# Model bundle: model, scaler, feature list, target, type and metrics stored together


def save_bundle(spark: SparkSession, path: str, model: PipelineModel, stats: DataFrame, features: list[str], target: str,
                model_type: str, metrics_df: DataFrame) -> None:
    model.write().overwrite().save(f"{path}/model")
    stats.write.mode("overwrite").parquet(f"{path}/scaler")
    metrics_df.withColumn("run_time", F.current_timestamp()).write.mode("overwrite").parquet(f"{path}/metrics")
    meta = spark.createDataFrame(
        [(json.dumps(features), target, model_type)], "features string, target string, model_type string"
    ).withColumn("saved_at", F.current_timestamp())
    meta.write.mode("overwrite").json(f"{path}/meta")


class Bundle:
    """A stored forecaster: pipeline model, per-location scaler statistics, feature list, target and type."""

    def __init__(self, spark: SparkSession, path: str):
        self.model = PipelineModel.load(f"{path}/model")
        self.stats = spark.read.parquet(f"{path}/scaler")
        meta = spark.read.json(f"{path}/meta").first()
        self.features = json.loads(meta["features"])
        self.target = meta["target"]
        self.model_type = meta["model_type"]
        self.metrics = spark.read.parquet(f"{path}/metrics")

    def score(self, rows: DataFrame, fill_missing: bool = False) -> DataFrame:
        """Scale rows with the stored statistics and predict; missing features may be filled with 0."""
        scaled = standardise(rows.withColumn("split", F.lit("score")), self.stats, self.features, fill_missing=fill_missing)
        return self.model.transform(scaled)


AHEAD_SCHEMA = "location string, step int, date date, forecast double, change_pct double"


def history_features(values: np.ndarray) -> np.ndarray:
    """Features of the value after ``values``: those 1, 7, 14 and 30 back and the means of the last 7, 14 and 30."""
    return np.array([*[values[-lag] for lag in TARGET_LAGS], *[values[-size:].mean() for size in TARGET_WINDOWS]])


def forecast_ahead(series: DataFrame, steps: int = 14, alpha: float = 1.0) -> DataFrame:
    """Forecast the next ``steps`` values of every location's series (location, date, value), each feeding the next.

    A ridge regression per location is fitted once, on standardised features of earlier values; a group is the daily series
    of one location. Locations with no more values than the longest lag are left out.
    """
    longest = max(*TARGET_LAGS, *TARGET_WINDOWS)

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        known = rows["value"].to_numpy(float)
        if len(known) <= longest:
            return pd.DataFrame(columns=["location", "step", "date", "forecast", "change_pct"])
        x = np.stack([history_features(known[:n]) for n in range(longest, len(known))])
        y = known[longest:]
        mean, deviation = x.mean(0), x.std(0)
        varies = np.ptp(x, axis=0) > 0
        scale = lambda features: np.where(varies, (features - mean) / np.where(varies, deviation, 1.0), 0.0)
        z = scale(x)
        weights = np.linalg.solve(z.T @ z + alpha * np.eye(z.shape[1]), z.T @ (y - y.mean()))
        last, values = known[-1], known
        for _ in range(steps):
            values = np.append(values, y.mean() + scale(history_features(values)) @ weights)
        found = values[len(known) :]
        return pd.DataFrame(
            {
                "location": rows["location"].iloc[0],
                "step": np.arange(1, steps + 1),
                "date": [rows["date"].iloc[-1] + pd.Timedelta(days=n) for n in range(1, steps + 1)],
                "forecast": found,
                "change_pct": 100 * (found - last) / last if last else None,
            }
        )

    return series.select("location", "date", "value").groupBy("location").applyInPandas(forecast, AHEAD_SCHEMA)
