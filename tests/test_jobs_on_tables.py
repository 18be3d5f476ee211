"""Jobs without reference SQL, checked on the small tables against brute-force versions, closed forms,
batch twins of streams, restarts and stored outputs."""

import os
import shutil
from collections import deque

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_root
from sitepulse.operators import catalog as catalog_ops
from sitepulse.operators import forecast as forecast_ops
from sitepulse.plans import catalog, forecast, fusion, imagery, labels, streams, vessels
from sitepulse.sources.tables import SCHEMAS, TIME_COLUMNS, read_table, with_session_times
from sitepulse.streaming import jobs

SMALL = data_root("sf0.01")
ODD = data_root("odd")


def _components(mask: np.ndarray) -> list[int]:
    seen = np.zeros_like(mask, dtype=bool)
    sizes = []
    h, w = mask.shape
    for y, x in zip(*np.nonzero(mask)):
        if seen[y, x]:
            continue
        seen[y, x] = True
        q, n = deque([(y, x)]), 0
        while q:
            cy, cx = q.popleft()
            n += 1
            for dy in (-1, 0, 1):
                for dx in (-1, 0, 1):
                    ny, nx = cy + dy, cx + dx
                    if 0 <= ny < h and 0 <= nx < w and mask[ny, nx] and not seen[ny, nx]:
                        seen[ny, nx] = True
                        q.append((ny, nx))
        sizes.append(n)
    return sizes


def test_linear_holdout_matches_numpy(spark):
    features, _, _, scaled = forecast._prepared(spark, SMALL)
    pdf = scaled.toPandas()
    metrics = {r["location"]: r for r in forecast.regression_metrics(spark, SMALL).collect()}
    for loc, g in pdf.groupby("location"):
        tr, te = g[g.split == "train"], g[g.split == "test"]
        x = np.column_stack([np.ones(len(tr)), tr[features].to_numpy(float)])
        coef = np.linalg.lstsq(x, tr["unique_ships"].to_numpy(float), rcond=None)[0]
        pred = np.column_stack([np.ones(len(te)), te[features].to_numpy(float)]) @ coef
        mae = np.mean(np.abs(te["unique_ships"].to_numpy(float) - pred))
        assert metrics[loc]["n"] == len(te)
        assert abs(metrics[loc]["mae"] - mae) < 1e-6 * max(1.0, mae)


def test_split_is_chronological_and_scaling_uses_train_rows(spark):
    split = forecast.chronological_split(spark, SMALL).toPandas()
    for _, g in split.groupby("location"):
        g = g.sort_values("date")
        n_train = int(np.floor(0.8 * len(g)))
        assert list(g["split"]) == ["train"] * n_train + ["test"] * (len(g) - n_train)
    z = forecast.standardize_features(spark, SMALL).where("split = 'train'").groupBy("location", "feature").agg(
        F.avg("z").alias("m"), F.stddev_pop("z").alias("s")
    ).toPandas()
    assert (z["m"].abs() < 1e-9).all()
    assert ((z["s"] - 1).abs() < 1e-9).sum() + (z["s"].abs() < 1e-12).sum() == len(z)


def test_forest_bundle_round_trip_and_forecast_range(spark, scratch):
    path = os.path.join(scratch, "bundle")
    metrics = forecast.run_train_forecaster(spark, SMALL, path).toPandas()
    assert set(metrics.columns) == {"location", "rows_train", "rows_test", "mae", "rmse", "r2", "mape"}
    clean = vessels.clean_pings(spark, SMALL)
    hot = clean.groupBy("location").count().orderBy(F.desc("count")).first()["location"]
    assert metrics.set_index("location").loc[hot, "r2"] >= 0.5
    bundle = forecast_ops.Bundle(spark, path)
    assert bundle.model_type == "forest" and bundle.target == "unique_ships" and len(bundle.features) > 10
    nxt = forecast.forecast_next_period(spark, SMALL).toPandas()
    data = forecast.forecasting_rows(spark, SMALL).toPandas()
    for _, r in nxt.iterrows():
        assert 0 <= r["forecast"] <= data["unique_ships"].max()


def test_best_model_linear_rows_equal_regression_metrics(spark):
    best = forecast.select_best_model(spark, SMALL).toPandas()
    assert set(best["model"]) == {"linear", "ridge", "forest", "boosting"}
    assert best.groupby("location")["best"].sum().eq(1).all()
    lin = forecast.regression_metrics(spark, SMALL).toPandas().set_index("location")
    for _, r in best[best.model == "linear"].iterrows():
        assert abs(r["mae"] - lin.loc[r["location"], "mae"]) < 1e-9


def test_approximate_distinct_within_tolerance(spark):
    approx = vessels.vessel_dwell_approx_distinct(spark, SMALL).toPandas()
    exact = (
        vessels.clean_pings(spark, SMALL)
        .groupBy("location", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.countDistinct("mmsi").alias("exact"))
        .toPandas()
    )
    j = approx.merge(exact, on=["location", "year", "month"])
    err = (j["approx_vessels"] - j["exact"]).abs() / j["exact"]
    assert len(j) == len(approx) and (err <= 0.10).all() and (err <= 0.05).mean() >= 0.95


def test_country_pivot_against_pandas(spark):
    got = imagery.country_panel_pivot(spark, SMALL).toPandas().set_index("year").sort_index()
    t = pd.read_parquet(os.path.join(SMALL, "site_targets.parquet"))
    s = pd.read_parquet(os.path.join(SMALL, "sites.parquet"))
    j = t.merge(s[["location", "country"]], on="location")
    j["code"] = j["country"].str.lower()
    exp = j.pivot_table(index="year", columns="code", values="trade_volume", aggfunc="mean")
    for code in s["country"].str.lower().unique():
        for year in got.index:
            e = exp[code][year] if code in exp.columns and year in exp.index else np.nan
            a = got.loc[year, code]
            assert (pd.isna(a) and pd.isna(e)) or abs(a - e) < 1e-9


def test_yearly_target_model_against_numpy(spark):
    got = imagery.yearly_target_model(spark, SMALL).toPandas()
    feats = imagery.imagery_features(spark, SMALL).toPandas()
    t = pd.read_parquet(os.path.join(SMALL, "site_targets.parquet"))
    s = pd.read_parquet(os.path.join(SMALL, "sites.parquet"))[["location", "category"]]
    j = feats.merge(t, on=["location", "year"]).merge(s, on="location")
    j["target"] = np.where(j["category"].isin(["port", "industrial"]), j["trade_volume"], j["retail_sales"])
    j = j[j["target"].notna()]
    for cat, g in j.groupby("category"):
        latest = g["year"].max()
        tr, te = g[g.year < latest], g[g.year == latest]
        coef = np.linalg.lstsq(
            np.column_stack([np.ones(len(tr)), tr["port_activity_index"], tr["per_image"]]), tr["target"], rcond=None
        )[0]
        for _, r in te.iterrows():
            row = got[(got.category == cat) & (got.location == r["location"])].iloc[0]
            assert abs(row["predicted"] - (coef[0] + coef[1] * r["port_activity_index"] + coef[2] * r["per_image"])) < 1e-6


def test_agreement_overall_row_and_verdict(spark):
    stats = fusion.agreement_statistics(spark, data_root("sf0.1")).toPandas()
    overall = stats[stats["location"].isna()].iloc[0]
    pairs = fusion.asof_image_match(spark, data_root("sf0.1")).toPandas()
    d = pairs["diff"].astype(float)
    assert overall["n"] == len(pairs) and abs(overall["mean_diff"] - d.mean()) < 1e-9
    assert abs(overall["rmse"] - np.sqrt((d**2).mean())) < 1e-9
    v = fusion.agreement_verdict(spark, data_root("sf0.1")).first()
    assert v["n"] == len(pairs) and v["bias"] in {"low", "high", "insufficient"}


# ---------------------------------------------------------------------------------------------------------------
# Streams: equal to their batch twins, also after a restart on input arriving in several files


def _split_pings(spark, root, folder, n_parts):
    pings = read_table(spark, root, "vessel_pings")
    files = sorted(r["source_file"] for r in pings.select("source_file").distinct().collect())
    chunk = max(1, len(files) // n_parts)
    parts = [files[i : i + chunk] for i in range(0, len(files), chunk)]
    for i, part in enumerate(parts):
        pings.where(F.col("source_file").isin(part)).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{i:03d}")
        )
    return parts


def _stage(src_dir, dest, name):
    for f in os.listdir(src_dir):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(src_dir, f), os.path.join(dest, f"{name}-{f}"))


def test_stream_daily_counts_restart_equals_batch(spark, scratch):
    parts_dir, inbox, work = os.path.join(scratch, "parts"), os.path.join(scratch, "inbox"), os.path.join(scratch, "w")
    os.makedirs(inbox)
    parts = _split_pings(spark, SMALL, parts_dir, 4)
    sites = read_table(spark, SMALL, "sites")
    out = os.path.join(work, "daily")

    def run():
        stream = spark.readStream.schema(SCHEMAS["vessel_pings"]).option("maxFilesPerTrigger", 1).parquet(inbox)
        jobs.daily_counts(stream, sites, out, work)

    for i in range(len(parts)):
        _stage(os.path.join(parts_dir, f"part{i:03d}"), inbox, f"vessel_pings{i:03d}")
        run()
        if i == 1:
            emitted = spark.read.parquet(out).count()
            run()
            assert spark.read.parquet(out).count() == emitted
    jobs.close_days(spark, os.path.join(work, "staging"), out, None)
    got = spark.read.parquet(out)
    assert got.groupBy("location", "date").count().where("count > 1").count() == 0
    assert_same(got.select(*vessels.vessels.DAILY_COUNT_COLUMNS), vessels.daily_port_traffic_counts(spark, SMALL).toPandas())


def test_stream_ping_profiles_restart_equals_batch(spark, scratch):
    parts_dir, inbox = os.path.join(scratch, "parts"), os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    parts = _split_pings(spark, SMALL, parts_dir, 3)
    out, ck = os.path.join(scratch, "profiles"), os.path.join(scratch, "ck")
    for i in range(len(parts)):
        _stage(os.path.join(parts_dir, f"part{i:03d}"), inbox, f"vessel_pings{i:03d}")
        stream = spark.readStream.schema(SCHEMAS["vessel_pings"]).parquet(inbox)
        jobs.ping_profiles(stream, out, ck)
    got = spark.read.schema(streams.PROFILE_SCHEMA).json(out)
    assert_same(got, vessels.ping_file_profile(spark, SMALL).toPandas())


def test_stream_route_files_equals_batch_without_redeliveries(spark):
    got = streams.stream_route_files(spark, SMALL).toPandas()
    assert not got.duplicated(["bucket", "key", "event_time"]).any()
    inv = catalog.upload_inventory(spark, SMALL).toPandas()
    got["year"] = got["event_time"].str[:4].astype(int)
    agg = got.groupby(["file_type", "year"]).agg(files=("key", "size"), bytes=("size", "sum")).reset_index()
    m = inv.merge(agg, on=["file_type", "year"], suffixes=("", "_s"))
    assert len(m) == len(inv) and (m["files"] == m["files_s"]).all() and (m["bytes"] == m["bytes_s"]).all()


def test_redelivery_in_a_later_batch_counts_once_with_the_smallest_event_id(spark, scratch):
    # Made-up upload notices for the test: three objects, one with an unreadable event time; the second file
    # re-delivers two of them under new notice ids and adds one new object.
    schema = SCHEMAS["file_events"].replace("timestamp_ntz", "timestamp")
    import datetime as dt

    def notice(event_id, key, when):
        rec = [{"eventTime": when, "s3": {"bucket": {"name": "b"}, "object": {"key": key, "size": 10}}}]
        return (event_id, dt.datetime(2024, 5, 1, 12, 0, 0), rec)

    first = [notice(1, "raw/ais/AIS_2024_05_01.csv", "2024-05-01T10:00:00Z"),
             notice(2, "raw/satellite/east_quay/2024/2024-1.jpg", "2024-05-02T10:00:00Z"),
             notice(3, "raw/ais/AIS_2024_05_03.csv", "not a time")]
    second = [notice(11, "raw/ais/AIS_2024_05_01.csv", "2024-05-01T10:00:00Z"),
              notice(13, "raw/ais/AIS_2024_05_03.csv", "not a time"),
              notice(0, "raw/satellite/east_quay/2024/2024-1.jpg", "2024-05-02T10:00:00Z"),
              notice(14, "raw/ais/AIS_2024_05_04.csv", "2024-05-04T10:00:00Z")]
    inbox, out, ck = os.path.join(scratch, "inbox"), os.path.join(scratch, "routed"), os.path.join(scratch, "ck")
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(inbox, f"part{i}"))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(inbox)
        jobs.route_files(stream, out, ck)
    logged = jobs.routed_log(spark, out).select("event_id", "key").collect()
    assert sorted(r["event_id"] for r in logged) == [0, 1, 3, 14]


def test_detection_summary_over_several_batches_equals_batch(spark, scratch):
    raw = spark.read.parquet(os.path.join(SMALL, "annotations.parquet"))
    ordered = raw.orderBy("recorded_at").toPandas()
    inbox = os.path.join(scratch, "inbox")
    for i, rows in enumerate(np.array_split(np.arange(len(ordered)), 3)):
        spark.createDataFrame(ordered.iloc[rows], raw.schema).coalesce(1).write.parquet(os.path.join(inbox, f"part{i}"))
    stream = with_session_times(
        spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
        .parquet(inbox),
        TIME_COLUMNS["annotations"],
    )
    current, summary = os.path.join(scratch, "current"), os.path.join(scratch, "summary")
    query = jobs.detection_summary(stream, current, summary, os.path.join(scratch, "ck"))
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 3
    got = spark.read.parquet(summary).select(
        "dataset", "location", F.col("year").cast("int").alias("year"), "total_images", "total_detections",
        "avg_detections_per_image",
    )
    batch = imagery.yearly_detection_summary(spark, SMALL).select(*got.columns)
    assert_same(got, batch.toPandas())


def test_stream_detection_summary_and_predictions(spark):
    got = streams.stream_detection_summary(spark, SMALL)
    batch = imagery.yearly_detection_summary(spark, SMALL).select(*got.columns)
    assert_same(got, batch.toPandas())
    preds = streams.stream_predictions(spark, SMALL).toPandas()
    assert not preds.duplicated(["location", "date"]).any()
    assert len(preds) == forecast.forecasting_rows(spark, SMALL).count()


def test_upload_alerts_stream_closes_windows(spark, scratch):
    # Made-up upload notices for the test: twelve uploads in one five-minute window, then one an hour later.
    import datetime as dt

    inbox = os.path.join(scratch, "events")
    rows = []
    base = dt.datetime(2024, 5, 1, 10, 0, 0)
    for i in range(13):
        t = base + (dt.timedelta(seconds=10 * i) if i < 12 else dt.timedelta(hours=1))
        rec = [{"eventTime": t.isoformat() + "Z", "s3": {"bucket": {"name": "b"}, "object": {"key": f"raw/ais/f{i}.csv", "size": 10}}}]
        rows.append((i, t, rec))
    df = spark.createDataFrame(rows, SCHEMAS["file_events"].replace("timestamp_ntz", "timestamp"))
    df.write.parquet(os.path.join(inbox, "file_events"))
    stream = spark.readStream.schema(df.schema).parquet(os.path.join(inbox, "file_events"))
    q = (
        jobs.upload_alerts(stream).writeStream.format("memory").queryName("alerts_test")
        .option("checkpointLocation", os.path.join(scratch, "ck")).outputMode("append").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    got = spark.sql("SELECT * FROM alerts_test").collect()
    assert [(r["metric"], r["value"]) for r in got] == [("uploads", 12.0)]


def test_upload_alert_log_over_several_batches_equals_batch(spark, scratch):
    # Made-up upload notices for the test: one burst of twelve uploads per hour, one file per burst, and one
    # oversized upload in the third burst.
    import datetime as dt

    schema = SCHEMAS["file_events"].replace("timestamp_ntz", "timestamp")
    inbox = os.path.join(scratch, "inbox")
    base = dt.datetime(2024, 5, 1, 10, 0, 0)
    everything = None
    for burst in range(4):
        rows = []
        for i in range(12):
            t = base + dt.timedelta(hours=burst, seconds=10 * i)
            size = 6_000_000_000 if (burst, i) == (2, 0) else 10
            key = f"raw/ais/b{burst}_{i}.csv"
            rec = [{"eventTime": t.isoformat() + "Z", "s3": {"bucket": {"name": "b"}, "object": {"key": key, "size": size}}}]
            rows.append((burst * 100 + i, t, rec))
        part = spark.createDataFrame(rows, schema)
        part.coalesce(1).write.parquet(os.path.join(inbox, f"burst{burst}"))
        everything = part if everything is None else everything.unionByName(part)
    stream = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
        .option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").parquet(inbox)
    )
    out = os.path.join(scratch, "alerts")
    query = jobs.upload_alert_log(stream, out, os.path.join(scratch, "ck"))
    watermark = jobs.emitted_watermark(query)
    logged = spark.read.schema(streams.ALERT_SCHEMA).parquet(out)
    assert watermark is not None and 0 < logged.count() < 5
    jobs.close_alert_windows(everything, out, watermark)
    jobs.close_alert_windows(everything, out, watermark)
    got = spark.read.schema(streams.ALERT_SCHEMA).parquet(out)
    expected = catalog_ops.upload_rate_alerts(catalog_ops.route_records(everything))
    assert got.count() == 5
    assert_same(got, expected.toPandas())


def test_bundle_metadata_describes_the_stored_forecaster(spark):
    meta = forecast.forecast_bundle_metadata(spark, SMALL)
    bundle = forecast.trained_bundle(spark, SMALL)
    rows = meta.collect()
    assert rows and {r["model_type"] for r in rows} == {"forest"}
    assert all(r["features"] == bundle.features and r["target"] == forecast.TARGET for r in rows)
    assert all(r["saved_at"] is not None and r["run_time"] is not None for r in rows)
    stored = bundle.metrics.drop("run_time")
    assert_same(meta.select(*stored.columns), stored.toPandas())


def test_rank_correlation_equals_pandas_ranks(spark):
    stats = fusion.agreement_statistics(spark, data_root("sf0.1")).toPandas()
    pairs = fusion.asof_image_match(spark, data_root("sf0.1")).toPandas()
    a, b = pairs["image_ships"].astype(float), pairs["unique_ships"].astype(float)
    overall = stats[stats["location"].isna()].iloc[0]
    assert abs(overall["spearman"] - a.rank().corr(b.rank())) < 1e-9
    for loc, grp in pairs.groupby("location"):
        row = stats[stats["location"] == loc].iloc[0]
        expected = grp["image_ships"].astype(float).rank().corr(grp["unique_ships"].astype(float).rank())
        assert (np.isnan(expected) and pd.isna(row["spearman"])) or abs(row["spearman"] - expected) < 1e-9


# ---------------------------------------------------------------------------------------------------------------
# Stored outputs


def test_clean_ping_rerun_replaces_partitions(spark, scratch):
    path = os.path.join(scratch, "clean")
    clean = vessels.clean_pings(spark, SMALL)
    vessels.write_clean_pings(clean, path)
    vessels.write_clean_pings(clean.where(F.col("date") == F.lit("2023-03-01").cast("date")), path)
    assert spark.read.parquet(path).count() == clean.count()


def test_daily_job_writes_its_outputs(spark, scratch):
    paths = vessels.run_daily_port_traffic(spark, SMALL, os.path.join(scratch, "job"))
    assert spark.read.parquet(paths["quarantine"]).count() == vessels.ping_quarantine(spark, SMALL).count()
    assert sorted(os.listdir(paths["daily_counts"]))[0].startswith(("_", "location="))


def test_annotation_append_keeps_old_runs(spark, scratch):
    path = os.path.join(scratch, "ann")
    ann = read_table(spark, SMALL, "annotations")
    imagery.append_annotation_records(ann, path)
    before = set(os.listdir(path))
    imagery.append_annotation_records(ann.limit(1), path)
    assert spark.read.parquet(path).count() == ann.count() + 1 and before <= set(os.listdir(path))


def test_label_files_hold_six_decimal_lines(spark, scratch):
    paths = labels.run_tile_labels(spark, SMALL, os.path.join(scratch, "labels"))
    text = spark.read.text(paths["files"]).collect()
    assert len(text) == spark.read.parquet(paths["labels"]).count()
    for r in text[:50]:
        parts = r["value"].split()
        assert len(parts) == 5 and all(len(p.split(".")[1]) == 6 for p in parts[1:])


def test_registered_views_answer_sql(spark):
    listing = {r["table"]: r for r in catalog.register_tables(spark, SMALL).collect()}
    assert set(listing) == {"detections", "detection_summaries", "predictions"}
    cols = set(listing["detection_summaries"]["columns"])
    assert {"total_ship", "total_car", "dataset"} <= cols
    n = spark.sql("SELECT year, sum(total_ship) AS s FROM detection_summaries WHERE total_ship IS NOT NULL GROUP BY year").count()
    assert n == imagery.ship_counts_by_year(spark, SMALL).count()
