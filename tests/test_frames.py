"""General table operators on rows the tests build."""

import datetime as dt

from sitepulse.operators import frames


def test_resolve_columns_prefers_exact_names(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0, "70", 4.0, "t")], "` MMSI ` long, Latitude double, LON double, VesselType string, speed double, BaseDateTime string")
    out = frames.resolve_columns(
        df, {"mmsi": ["mmsi"], "lat": ["lat"], "lon": ["lon"], "vessel_type": ["vesseltype", "vessel_type"], "sog": ["sog", "speed"], "time": ["time", "date"]}
    )
    assert out.columns == ["mmsi", "lat", "lon", "vessel_type", "sog", "time"]
    assert out.first()["lat"] == 2.0


def test_coerce_numeric_and_drop_incomplete(spark):
    df = spark.createDataFrame([("3", 1.0), ("junk", None), (None, float("nan"))], "a string, b double")
    out = frames.coerce_numeric(df, ["a", "b"]).collect()
    assert [(r["a"], r["b"]) for r in out] == [(3.0, 1.0), (0.0, 0.0), (0.0, 0.0)]
    assert frames.drop_incomplete(df).count() == 1


def test_overlay_and_exclusions(spark):
    base = spark.createDataFrame([(2020, 1, 0.1, "simulated"), (2020, 2, 0.2, "simulated")], "year int, month int, score double, data_source string")
    obs = spark.createDataFrame([(2020, 2, 0.9), (2020, 3, 0.5)], "year int, month int, score double")
    out = {(r["month"]): (r["score"], r["data_source"]) for r in frames.overlay_observed(base, obs, ["year", "month"], ["score"]).collect()}
    assert out == {1: (0.1, "simulated"), 2: (0.9, "observed")}
    excl = spark.createDataFrame([(2020, 1)], "year int, month int")
    assert frames.exclude_observations(base, excl, ["year", "month"]).count() == 1


def test_lookup_split_latest_and_stats(spark):
    df = spark.createDataFrame([(2019, "US"), (2020, "XX")], "year int, c string")
    assert [r["name"] for r in frames.lookup_values(df, "c", {"US": "United States"}, "name").orderBy("year").collect()] == ["United States", None]
    rows = spark.createDataFrame([(i, i % 3) for i in range(1000)], "k long, g long")
    a = frames.random_split(rows, ["k"]).toPandas()
    b = frames.random_split(rows.repartition(7), ["k"]).toPandas()
    assert a.sort_values("k")["split"].tolist() == b.sort_values("k")["split"].tolist()
    assert 200 < (a["split"] == "test").sum() < 400
    ts = spark.createDataFrame([("a", dt.date(2020, 1, d), d) for d in (1, 3, 2)], "s string, d date, v long")
    assert frames.latest_rows(ts, ["s"], "d").first()["v"] == 3
    st = frames.grouped_stats(spark.createDataFrame([(1, 1.0), (1, 3.0)], "year int, x double"), ["year"]).first()
    assert st["x_mean"] == 2.0 and st["x_min"] == 1.0 and st["x_max"] == 3.0
    d = frames.describe_columns(spark.createDataFrame([(float(i),) for i in range(5)], "x double")).first()
    assert (d["count"], d["p25"], d["p50"], d["max"]) == (5, 1.0, 2.0, 4.0)


def test_accuracy_and_scene_summary(spark):
    preds = spark.createDataFrame([("lin", 10.0, 8.0), ("lin", 0.0, 1.0)], "model_type string, actual_value double, predicted_value double")
    r = frames.forecast_accuracy(preds).first()
    assert r["mae"] == 1.5 and r["mape"] == 20.0
    scenes = spark.createDataFrame(
        [("a", 2020, 117, 8), ("a", 2021, 0, 0), ("b", 2020, 10, 5)], "location string, year int, total_detections long, valid_tiles long"
    )
    out = {(r["level"], r["year"], r["location"]): r for r in frames.scene_summary(scenes).collect()}
    assert out[("all", None, None)]["scenes"] == 3 and out[("location", None, "a")]["mean_detections"] == 58.5
    assert out[("year", 2021, None)]["mean_rate_per_tile"] == 0.0
