"""Hand-built rows with answers worked out by hand from each rule."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitepulse.functions.codes import vessel_category
from sitepulse.operators import agreement, detection, forecast, fusion, imagery, indicators, labels, sentiment, series, vessels

LA = [("la", "Port LA", "US", "port", 33.75, -118.25, 33.65, 33.85, -118.35, -118.15)]
SITES = (
    "location string, name string, country string, category string, lat double, lon double, "
    "fence_min_lat double, fence_max_lat double, fence_min_lon double, fence_max_lon double"
)
PINGS = (
    "mmsi bigint, base_date_time string, lat double, lon double, sog double, cog double, vessel_type string, "
    "vessel_name string, source_file string, row_no bigint"
)


def close(a, b, tol=1e-6):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= tol)


def test_fence_edges_are_inclusive_and_missing_positions_drop(spark):
    rows = [
        (i, "2023-01-01T00:00:00", lat, -118.2, 1.0, 0.0, "70", None, "f.csv", i)
        for i, lat in enumerate([33.65, 33.85, 33.851, None], start=1)
    ]
    pings = spark.createDataFrame(rows, PINGS)
    out = vessels.clean_pings(pings, spark.createDataFrame(LA, SITES)).orderBy("row_no").collect()
    assert [r["row_no"] for r in out] == [1, 2]


def test_vessel_code_tables(spark):
    codes = ["70", "79.9", "80", "30", "31", "52", "35", None, "abc", " 70.0 ", ""]
    df = spark.createDataFrame([(c,) for c in codes], "code string").select(
        vessel_category("code", "standard").alias("s"), vessel_category("code", "broad").alias("b")
    )
    got = [(r["s"], r["b"]) for r in df.collect()]
    assert [g[0] for g in got] == [
        "cargo", "cargo", "tanker", "fishing", "tug", "tug", "other", "unknown", "unknown", "cargo", "unknown",
    ]
    assert got[4][1] == "fishing" and got[6][1] == "fishing" and got[5][1] == "tug"


def test_first_report_per_minute_follows_file_order(spark):
    rows = [
        (7, "2023-01-01T10:00:50", 33.7, -118.2, 1.0, 0.0, "70", None, "a.csv", 1),
        (7, "2023-01-01T10:00:10", 33.7, -118.2, 1.0, 0.0, "70", None, "a.csv", 2),
        (7, "2023-01-01T10:01:00", 33.7, -118.2, 1.0, 0.0, "70", None, "a.csv", 3),
    ]
    out = vessels.clean_pings(spark.createDataFrame(rows, PINGS), spark.createDataFrame(LA, SITES))
    times = sorted(r["ts"].strftime("%H:%M:%S") for r in out.collect())
    assert times == ["10:00:50", "10:01:00"]


def test_file_profile_speed_statistics(spark):
    rows = [
        (i, "2023-01-01T10:00:00", 0.0, 0.0, s, 0.0, "70", None, "f.csv", i)
        for i, s in enumerate([0.0, 0.5, 10.0, None], start=1)
    ]
    r = vessels.ping_file_profile(spark.createDataFrame(rows, PINGS)).first()
    assert r["avg_speed"] == 3.5 and r["max_speed"] == 10.0 and r["stationary_pct"] == 25.0
    assert r["total_rows"] == 4 and r["unique_vessels"] == 4 and r["cargo_vessels"] == 4


def test_row_frames_partial_and_full(spark):
    df = spark.createDataFrame(
        [("x", dt.date(2023, 1, d), v) for d, v in zip([1, 2, 3, 4], [1, 2, 4, 8])], "location string, date date, v bigint"
    )
    w = series.series_window()
    out = df.select(
        series.trailing_mean("v", w, 3).alias("m"),
        series.full_frame_mean("v", w, 3).alias("fm"),
        series.full_frame_std("v", w, 3).alias("fs"),
    ).collect()
    assert [round(r["m"], 6) for r in out] == [1.0, 1.5, 2.333333, 4.666667]
    assert out[0]["fm"] is None and out[1]["fm"] is None
    assert [None if r["fs"] is None else round(r["fs"], 6) for r in out] == [None, None, 1.527525, 3.05505]


def test_growth_from_zero_base_is_null(spark):
    df = spark.createDataFrame(
        [("x", dt.date(2023, 1, d), v) for d, v in zip([1, 2, 3, 4], [0, 0, 2, 4])], "location string, date date, v bigint"
    )
    out = df.select(series.growth_pct("v", series.series_window(), 1).alias("g")).collect()
    assert [r["g"] for r in out] == [None, None, None, 100.0]


def test_detection_tile_grid_of_a_site_photo(spark):
    images = spark.createDataFrame([("a", 8192, 4902), ("small", 64, 32)], "image_id string, width int, height int")
    grid = detection.tile_grid(images)
    a = grid.where("image_id = 'a'")
    assert a.count() == 60 and a.where("repeated").count() == 6
    assert a.select("tile_row").distinct().count() == 6 and a.select("tile_col").distinct().count() == 10
    s = grid.where("image_id = 'small'").collect()
    assert len(s) == 1 and (s[0]["x"], s[0]["y"], s[0]["width"], s[0]["height"]) == (0, 0, 64, 32)
    counts = {r["image_id"]: r["tiles"] for r in detection.tile_counts(images).collect()}
    assert counts == {"a": 60, "small": 1}


def test_label_tile_origins(spark):
    df = spark.createDataFrame([(1700,), (800,)], "e int").select(labels.label_origins(F.col("e"), 1024, 200).alias("o"))
    assert [r["o"] for r in df.collect()] == [[0, 676], [0]]


def test_greedy_suppression_keeps_boxes_whose_suppressor_was_suppressed(spark):
    boxes = spark.createDataFrame(
        [
            ("i", 1, 0, "ship", 0.9, 0.0, 0.0, 10.0, 10.0, 0, 0),
            ("i", 2, 0, "ship", 0.8, 3.0, 0.0, 13.0, 10.0, 0, 0),
            ("i", 3, 0, "ship", 0.7, 6.0, 0.0, 16.0, 10.0, 0, 0),
            ("i", 4, 0, "ship", 0.2, 6.0, 0.0, 16.0, 10.0, 0, 0),
        ],
        "image_id string, det_id bigint, class_id int, class_name string, confidence double, x1 double, y1 double, "
        "x2 double, y2 double, tile_row int, tile_col int",
    )
    kept = sorted(r["det_id"] for r in detection.suppress_duplicates(boxes).collect())
    assert kept == [1, 3]


BOX_SCHEMA = (
    "image_id string, det_id bigint, class_id int, class_name string, confidence double, x1 double, y1 double, "
    "x2 double, y2 double, tile_row int, tile_col int"
)


def _null_last(row):
    return tuple((v is None, v) for v in row)


def test_graph_suppression_matches_fold_on_edge_cases(spark):
    # Made-up boxes: a suppression chain, exact copies, zero-area copies, a missing corner, an inverted box, and
    # two near-identical boxes that straddle a grid cell border.
    rows = [
        ("i", 1, 0, "ship", 0.9, 0.0, 0.0, 10.0, 10.0, 0, 0),
        ("i", 2, 0, "ship", 0.8, 3.0, 0.0, 13.0, 10.0, 0, 0),
        ("i", 3, 0, "ship", 0.7, 6.0, 0.0, 16.0, 10.0, 0, 0),
        ("i", 3, 0, "ship", 0.7, 6.0, 0.0, 16.0, 10.0, 0, 0),
        ("i", 5, 0, "ship", 0.5, 300.0, 300.0, 300.0, 310.0, 0, 0),
        ("i", 5, 0, "ship", 0.5, 300.0, 300.0, 300.0, 310.0, 0, 0),
        ("i", 6, 0, "ship", 0.6, None, 1.0, 5.0, 5.0, 0, 0),
        ("i", 6, 0, "ship", 0.6, None, 1.0, 5.0, 5.0, 0, 0),
        ("i", 7, 0, "ship", 0.95, 250.0, 250.0, 262.0, 262.0, 0, 0),
        ("i", 8, 0, "ship", 0.93, 251.0, 251.0, 263.0, 263.0, 0, 0),
        ("i", 9, 0, "ship", 0.9, 20.0, 20.0, 10.0, 10.0, 0, 0),
        ("j", 1, 0, "ship", 0.9, 0.0, 0.0, 10.0, 10.0, 0, 0),
    ]
    boxes = spark.createDataFrame(rows, BOX_SCHEMA)
    folded = sorted(detection.suppress_duplicates(boxes).collect(), key=_null_last)
    rounds = sorted(detection.suppress_duplicates(boxes, fold_rows=0).collect(), key=_null_last)
    assert rounds == folded
    assert [r["det_id"] for r in folded] == [1, 3, 5, 5, 6, 6, 7, 9, 1]


def test_boxes_without_finite_corners_and_huge_boxes_need_no_fold(spark):
    # Made-up boxes: image "n" holds a box with a NaN corner, which overlaps nothing, and huge boxes; image "g" holds
    # ordinary overlapping boxes.
    nan = float("nan")
    rows = [
        ("n", 1, 0, "ship", 0.9, 0.0, 0.0, 10.0, 10.0, 0, 0),
        ("n", 2, 0, "ship", 0.8, nan, 0.0, 10.0, 10.0, 0, 0),
        ("n", 3, 0, "ship", 0.7, 500.0, 500.0, 510.0, 510.0, 0, 0),
        ("n", 4, 0, "ship", 0.6, 0.0, 0.0, 1e7, 1e7, 0, 0),
        ("n", 8, 0, "ship", 0.5, 0.0, 0.0, 7e6, 1e7, 0, 0),
        ("n", 9, 0, "ship", 0.5, 0.0, 0.0, float("inf"), 1e7, 0, 0),
        ("g", 5, 0, "ship", 0.9, 0.0, 0.0, 10.0, 10.0, 0, 0),
        ("g", 6, 0, "ship", 0.8, 1.0, 1.0, 11.0, 11.0, 0, 0),
        ("g", 7, 0, "ship", 0.7, 300.0, 300.0, 310.0, 310.0, 0, 0),
    ]
    boxes = spark.createDataFrame(rows, BOX_SCHEMA)
    folded = sorted(r["det_id"] for r in detection.suppress_duplicates(boxes).collect())
    routed = sorted(r["det_id"] for r in detection.suppress_duplicates(boxes, fold_rows=0).collect())
    assert routed == folded == [1, 2, 3, 4, 5, 7, 9]


def test_graph_suppression_matches_fold_on_random_clusters(spark):
    # Made-up boxes for the test: jittered clusters per image so that suppression chains form, plus exact copies
    # and zero-area boxes; positions straddle the grid cell borders.
    rng = np.random.default_rng(7)
    rows, det = [], 0
    for img in range(60):
        for _ in range(rng.integers(1, 5)):
            cx, cy = rng.uniform(200, 320, 2)
            w, h = rng.uniform(5, 60, 2)
            for _ in range(rng.integers(1, 12)):
                det += 1
                x1, y1 = cx + rng.normal(0, w / 4), cy + rng.normal(0, h / 4)
                x2 = x1 + (0.0 if rng.random() < 0.05 else w * rng.uniform(0.7, 1.3))
                conf = float(round(rng.uniform(0.2, 1.0), 2))
                box = (f"i{img}", det, 0, "ship", conf, float(x1), float(y1), float(x2), float(y1 + h), 0, 0)
                rows.append(box)
                if rng.random() < 0.1:
                    rows.append(box)
    boxes = spark.createDataFrame(rows, BOX_SCHEMA)
    folded = sorted(tuple(r) for r in detection.suppress_duplicates(boxes).collect())
    rounds = sorted(tuple(r) for r in detection.suppress_duplicates(boxes, fold_rows=0).collect())
    assert rounds == folded and 0 < len(folded) < len(rows)
    crowded = boxes.withColumn("image_id", F.lit("one"))
    folded = sorted(tuple(r) for r in detection.suppress_duplicates(crowded).collect())
    blocks = sorted(tuple(r) for r in detection.suppress_duplicates(crowded, fold_rows=0, block_rows=100).collect())
    assert blocks == folded


def test_boxes_stacked_on_one_place_are_removed_before_they_form_pairs(spark):
    # Made-up boxes: 100,000 nearly equal ones in one image would form five billion pairs.
    boxes = spark.range(100_000).select(
        F.lit("i").alias("image_id"), F.col("id").alias("det_id"), F.lit("ship").alias("class_name"),
        (F.lit(0.5) + F.pmod(F.xxhash64("id"), F.lit(100_000)) / 250_000).alias("confidence"),
        *[(F.lit(float(v)) + F.col("id") % 7 / 100).alias(c) for c, v in {"x1": 10, "y1": 10, "x2": 50, "y2": 50}.items()],
    )
    best = boxes.orderBy(F.desc("confidence"), "det_id").first()
    assert [r.det_id for r in detection.suppress_duplicates(boxes).collect()] == [best.det_id]


def test_graph_suppression_matches_fold_on_tables(spark):
    boxes = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "detections.parquet"))
    folded = sorted(tuple(r) for r in detection.suppress_duplicates(boxes).collect())
    mixed = sorted(tuple(r) for r in detection.suppress_duplicates(boxes, fold_rows=15).collect())
    rounds = sorted(tuple(r) for r in detection.suppress_duplicates(boxes, fold_rows=0).collect())
    assert folded == mixed == rounds and len(folded) > 0


def test_image_name_fields(spark):
    from sitepulse.functions.names import image_name_fields

    names = ["2017-1.jpg", "2018 -4.png", "2019-1003.jpg", "P0000123.png", "2020.jpg", " 2021 - 6.tif", None,
             "harbor_2019_chip1.tif"]
    df = spark.createDataFrame([(n,) for n in names], "n string").select("n", image_name_fields(F.col("n")).alias("f"))
    got = {r["n"]: (r["f"]["name_year"], r["f"]["sequence"], r["f"]["image_date"], r["f"]["quarter"]) for r in df.collect()}
    assert got["2017-1.jpg"] == (2017, 1, dt.date(2017, 1, 1), 1)
    assert got["2018 -4.png"] == (2018, 4, dt.date(2018, 1, 1), 2)
    assert got["2019-1003.jpg"] == (2019, 1003, dt.date(2019, 1, 1), None)
    assert got["2020.jpg"] == (2020, 1, dt.date(2020, 1, 1), 1)
    assert got[" 2021 - 6.tif"] == (2021, 6, dt.date(2021, 1, 1), 4)
    for n in ("P0000123.png", None, "harbor_2019_chip1.tif"):
        assert got[n] == (None, None, None, None)


def test_pending_ping_days(spark):
    from sitepulse.operators import catalog

    # Made-up object keys for the test: a complete day, an undersized day, a gap day, an impossible date and a
    # file of another kind.
    big, small = 11 * 1024 * 1024, 10 * 1024 * 1024
    routed = spark.createDataFrame(
        [
            ("raw/ais/AIS_2023_01_01.zip", big),
            ("raw/ais/AIS_2023_01_02.CSV", small),
            ("raw/ais/AIS_2023_01_02.csv", 5),
            ("raw/ais/AIS_2023_01_04.csv", big),
            ("raw/ais/AIS_2023_02_30.csv", big),
            ("features/ais/AIS_2023_01_09_features.csv", 1),
        ],
        "key string, size bigint",
    )
    got = [tuple(r) for r in catalog.pending_ping_days(routed).orderBy("date").collect()]
    assert got == [(dt.date(2023, 1, 2), 2, small, "undersized"), (dt.date(2023, 1, 3), 0, None, "missing")]


def test_threshold_alerts_with_several_statistics_and_windows(spark):
    from sitepulse.operators.catalog import AlertRule, threshold_alerts

    # Made-up metric readings for the test: three in one five-minute window, one the next day.
    t0 = dt.datetime(2024, 3, 1, 10, 0, 0)
    rows = [(t0, 5.0), (t0 + dt.timedelta(seconds=60), 7.0), (t0 + dt.timedelta(seconds=120), None),
            (t0 + dt.timedelta(days=1), 1.0)]
    df = spark.createDataFrame(rows, "t timestamp, v double")
    rules = [
        AlertRule("n", "count", None, "300 seconds", 3.0, True),
        AlertRule("peak", "max", "v", "300 seconds", 7.0, False),
        AlertRule("total", "sum", "v", "300 seconds", 12.0, True),
        AlertRule("daily_mean", "avg", "v", "1 day", 5.0, True),
    ]
    got = sorted((r["window_start"], r["metric"], r["value"]) for r in threshold_alerts(df, "t", rules).collect())
    day = dt.datetime(2024, 3, 1)
    assert got == [(day, "daily_mean", 6.0), (t0, "n", 3.0), (t0, "total", 12.0)]


def test_broadcast_only_within_the_checked_size(spark):
    from sitepulse.functions.joins import broadcast_if_small

    small = spark.createDataFrame([(i,) for i in range(3)], "k int")
    hinted = broadcast_if_small(small, max_rows=3)._jdf.queryExecution().analyzed().toString()
    plain = broadcast_if_small(small, max_rows=2)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in hinted.lower() and "broadcast" not in plain.lower()


def test_label_box_clipped_and_normalised(spark):
    # The oriented box has the upright envelope (1000, 100) - (1040, 140).
    lines = spark.createDataFrame(
        [("train", "img", 1, "1000 100 1040 100 1040 140 1000 140 ship 0")], "split string, image_id string, line_no int, line string"
    )
    images = spark.createDataFrame([("img", 1024, 1024)], "image_id string, width int, height int")
    out = labels.tile_labels(labels.parse_oriented_lines(lines), images).collect()
    assert len(out) == 1
    r = out[0]
    assert r["tile"] == "img_tile_0_0" and r["class_id"] == 0
    assert (r["xc"], r["yc"], r["w"], r["h"]) == (0.98828125, 0.1171875, 0.0234375, 0.0390625)


def test_malformed_label_lines_drop(spark):
    rows = [
        ("train", "img", 1, "imagesource:aerial"),
        ("train", "img", 2, ""),
        ("train", "img", 3, "1 2 3 4 5 6 7 8"),
        ("train", "img", 4, "1 2 3 4 5 6 7 8,5 ship"),
        ("train", "img", 5, "  1 2 3 4 5 6 7 8   SHIP  "),
        ("train", "img", 6, "1 2 3 4 5 6 7 8 plane 1"),
        ("train", "img", 7, "1 2 3 4 5 6 7 8 harbor 2"),
    ]
    out = labels.parse_oriented_lines(spark.createDataFrame(rows, "split string, image_id string, line_no int, line string"))
    got = {r["line_no"]: (r["class_name"], r["difficulty"]) for r in out.collect()}
    assert got == {5: ("ship", 0), 7: ("harbor", 2)}


def test_average_ranks_match_pandas_with_ties_and_nulls(spark):
    import pandas as pd

    rng = np.random.default_rng(3)
    rows = [(f"g{rng.integers(0, 4)}", None if rng.random() < 0.1 else int(rng.integers(0, 15))) for _ in range(400)]
    df = spark.createDataFrame(rows, "grp string, v bigint")
    got = {(r["grp"], r["v"]): r["rk"] for r in agreement.average_ranks(df, "v", "grp", "rk").collect()}
    pdf = pd.DataFrame(rows, columns=["grp", "v"])
    pdf["rk"] = pdf.groupby("grp")["v"].rank(method="average", na_option="top")
    for (grp, v), rk in pdf.groupby(["grp", "v"], dropna=False)["rk"].first().items():
        key = (grp, None if pd.isna(v) else int(v))
        assert abs(got[key] - rk) < 1e-9
    assert len(got) == pdf.groupby(["grp", "v"], dropna=False).ngroups


def test_agreement_statistics_and_paired_t(spark):
    a = [10, 12, 12, 15, 20]
    b = [9, 13, 11, 14, 16]
    pairs = spark.createDataFrame([("x", i, j) for i, j in zip(a, b)], "location string, a bigint, b bigint")
    s = agreement.statistics(pairs, pairs.select("location"), "location", "a", "b")
    r = s.where("location IS NULL").first()
    assert r["n"] == 5
    assert close(r["pearson"], 0.916103) and close(r["spearman"], 0.974679)
    assert close(r["mae"], 1.6) and close(r["rmse"], 2.0) and close(r["mean_diff"], 1.2) and close(r["median_diff"], 1.0)
    assert close(r["t"], 1.5) and close(r["p"], 0.208, 1e-3) and close(r["match_rate"], 100.0)


def test_nearest_day_match(spark):
    day0 = dt.date(2023, 1, 1)

    def day(d):
        return day0 + dt.timedelta(days=d)

    left = spark.createDataFrame([("x", day(d), d) for d in (10, 20, 30, 40)], "location string, image_date date, v int")
    right = spark.createDataFrame([("x", day(d), d) for d in (8, 12, 23, 34, 40)], "location string, ais_date date, w int")
    out = fusion.asof_nearest(left, right, "location", "image_date", "ais_date", 3).collect()
    got = sorted(((r["image_date"] - day0).days, (r["ais_date"] - day0).days) for r in out)
    assert got == [(10, 8), (20, 23), (40, 40)]


def test_sentiment_bins(spark):
    df = spark.createDataFrame([(-1.0,), (-0.3,), (0.3,), (1.0,)], "s double")
    assert [r[0] for r in df.select(sentiment.sentiment_label(F.col("s"))).collect()] == [None, "negative", "neutral", "positive"]


def test_lexicon_score(spark):
    # Made-up headline for the test.
    df = spark.createDataFrame([("Exports SURGE, delays ease; storm-weak",), ("",)], "t string")
    out = [r[0] for r in df.select(sentiment.lexicon_score(F.col("t"))).collect()]
    s = 2.0 - 1.0 - 1.0 - 1.5
    assert close(out[0], s / math.sqrt(s * s + 15)) and out[1] == 0.0


def test_regression_metrics_with_zero_actual(spark):
    preds = spark.createDataFrame([("x", 0.0, 1.0), ("x", 10.0, 8.0)], "location string, actual double, predicted double")
    r = forecast.metrics(preds, ["location"]).first()
    assert close(r["mae"], 1.5) and close(r["rmse"], 1.581139) and close(r["r2"], 0.9) and close(r["mape"], 60.0)


def test_gap_filling_forward_then_backward(spark):
    ind = spark.createDataFrame(
        [("s", dt.date(2020, 1, d), v) for d, v in zip([1, 2, 3, 4], [None, 3.0, None, 5.0])]
        + [("t", dt.date(2020, 1, 1), 1.0)],
        "series string, date date, value double",
    )
    names = indicators.series_names(ind)
    filled = indicators.fill_gaps(indicators.align(ind, names), names).where("series = 's'").orderBy("date").collect()
    assert [r["value"] for r in filled] == [3.0, 3.0, 3.0, 5.0]
    assert [r["filled"] for r in filled] == [True, False, True, False]


def test_drift_extrapolation(spark):
    f = spark.createDataFrame(
        [("x", 2017 + i, v, float(v), float(v)) for i, v in enumerate([1, 10, 14, 20])],
        "location string, year int, ship_count bigint, port_activity_index double, per_image double",
    )
    r = imagery.drift_extrapolation(f).first()
    assert r["year"] == 2021 and r["ship_count"] == 25.0


def test_yearly_fusion(spark):
    img = spark.createDataFrame(
        [("a", 2020, 10, 100.0), ("c", 2020, 10, 100.0)], "location string, year int, ship_count bigint, port_activity_index double"
    )
    ves = spark.createDataFrame(
        [("b", 2020, 5.0, 60.0), ("c", 2020, 5.0, 60.0)], "location string, year int, avg_daily_ships double, avg_activity_index double"
    )
    got = {r["location"]: (r["unified_activity_index"], r["sat_ais_ratio"]) for r in fusion.fuse_yearly(ves, img).collect()}
    assert got == {"a": (50.0, 1.0), "b": (30.0, 1.0), "c": (80.0, 2.0)}


def test_imagery_index_and_capacity(spark):
    summary = spark.createDataFrame(
        [("ds", "x", 2017, 4, 306, 155, 90, 58, 3)],
        "dataset string, location string, year int, total_images bigint, total_detections bigint, total_ship bigint, "
        "total_storage_tank bigint, total_harbor bigint, total_large_vehicle bigint",
    )
    for c in ("small_vehicle", "car", "equipment", "truck", "warehouse"):
        summary = summary.withColumn(f"total_{c}", F.lit(None).cast("bigint"))
    r = imagery.imagery_features(summary).first()
    assert close(r["port_activity_index"], 100.9) and close(r["capacity_utilization"], 2.672414) and r["per_image"] == 76.5


def test_yearly_summary_keeps_unseen_classes_missing(spark):
    rows = [
        ("2017-%d.jpg" % i, "ds", "x", 2017, "p%d" % i, dt.datetime(2025, 1, 1), t, {"ship": s, "harbor": 1}, {})
        for i, (t, s) in enumerate([(81, 42), (81, 43), (75, 41), (69, 29)])
    ]
    ann = spark.createDataFrame(
        rows,
        "image_name string, dataset string, location string, year int, annotated_path string, recorded_at timestamp, "
        "total_detections bigint, class_counts map<string,bigint>, metadata map<string,string>",
    )
    r = imagery.yearly_detection_summary(imagery.latest_annotations(ann)).first()
    assert r["total_detections"] == 306 and r["avg_detections_per_image"] == 76.5 and r["total_ship"] == 155
    assert r["total_small_vehicle"] is None


def test_latest_annotation_per_normalised_name(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [
        ("2017-1.jpg", "ds", "x", 2017, "b", base, 5, {"ship": 5}, {}),
        (" 2017-1.JPG", "ds", "x", 2017, "a", base + dt.timedelta(days=1), 7, {"ship": 7}, {}),
        ("2017-1.jpg", "ds", "x", 2017, "c", base + dt.timedelta(days=1), 9, {"ship": 3}, {}),
    ]
    ann = spark.createDataFrame(
        rows,
        "image_name string, dataset string, location string, year int, annotated_path string, recorded_at timestamp, "
        "total_detections bigint, class_counts map<string,bigint>, metadata map<string,string>",
    )
    out = imagery.latest_annotations(ann).collect()
    assert len(out) == 1 and out[0]["image"] == "2017-1.jpg" and out[0]["runs"] == 3
    assert out[0]["total_detections"] == 7


@pytest.mark.parametrize("values,expected", [([1.0, 1.0], [2, 0]), ([0.0, 10.0, 5.0], None)])
def test_histogram_bins(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "d double")
    h = agreement.histogram(df, "d", 20).orderBy("bin").collect()
    assert len(h) == 20 and sum(r["count"] for r in h) == len(values)
    if expected:
        assert h[0]["count"] == expected[0]
    else:
        assert h[19]["count"] == 1 and h[0]["count"] == 1 and h[10]["count"] == 1
