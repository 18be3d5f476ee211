"""Jobs over inputs that grow: late files in the daily stream, results after new rows, many locations."""

import os

import numpy as np
from pyspark.sql import functions as F

from sitepulse.functions.codes import vessel_category
from sitepulse.operators import agreement, forecast, frames, labels, vessels
from sitepulse.plans import streams
from sitepulse.plans import vessels as vessel_jobs
from sitepulse.sources.tables import SCHEMAS, read_table, stream_table
from sitepulse.streaming import jobs


def ping(site, mmsi, time, file_day, row):
    lat, lon = (site.fence_min_lat + site.fence_max_lat) / 2, (site.fence_min_lon + site.fence_max_lon) / 2
    return (mmsi, time, lat, lon, 1.0, 0.0, "70", "N", f"AIS_{file_day.replace('-', '_')}_x.csv", row)


def port(spark):
    sites = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "sites")
    one = sites.where(F.col("fence_min_lat").isNotNull()).orderBy("location").limit(1)
    return spark.createDataFrame(one.collect(), one.schema), one.first()


def counts(df):
    return sorted((r.location, str(r.date), r.unique_ships) for r in df.collect())


def test_daily_stream_takes_one_file_per_day_with_gaps_late_rows_and_wrong_clocks(spark, scratch):
    sites, site = port(spark)
    days = ["2024-01-01", "2024-01-05", "2024-01-06", "2024-01-20", "2024-01-21", "2024-02-02"]
    for n, day in enumerate(days):
        rows = [ping(site, 100 + n, f"{day}T10:00:00", day, 1), ping(site, 200, f"{day}T11:00:00", day, 2)]
        rows += [ping(site, 300 + n, f"{days[n - back]}T12:00:00", day, 2 + back) for back in (1, 2, 3) if n >= back]
        if n == 1:
            rows.append(ping(site, 999, "2099-01-01T00:00:00", day, 9))
        spark.createDataFrame(rows, SCHEMAS["vessel_pings"]).coalesce(1).write.parquet(f"{scratch}/new/{n}")
    everything = spark.read.schema(SCHEMAS["vessel_pings"]).parquet(*[f"{scratch}/new/{n}" for n in range(len(days))])
    arriving, out, work = f"{scratch}/in", f"{scratch}/out", f"{scratch}/work"
    os.makedirs(arriving)
    for n in range(len(days)):
        part = next(f for f in os.listdir(f"{scratch}/new/{n}") if f.startswith("part"))
        os.link(f"{scratch}/new/{n}/{part}", f"{arriving}/vessel_pings_{n}.parquet")
        jobs.daily_counts(stream_table(spark, arriving, "vessel_pings"), sites, out, work)
    jobs.close_days(spark, f"{work}/staging", out, None)
    emitted = counts(spark.read.parquet(out))
    assert emitted == counts(vessels.daily_counts_from_pings(everything, sites)) and len(emitted) == 7


def in_parts(rows, folder, name):
    """Store ``rows`` as a table of two part files."""
    rows.repartitionByRange(2, rows.columns[0]).write.parquet(f"{folder}/{name}.parquet")


def test_daily_stream_reads_a_table_of_part_files(spark, scratch):
    sites, site = port(spark)
    sites.write.parquet(f"{scratch}/sites.parquet")
    rows = [ping(site, n, f"2024-01-0{day}T10:00:00", f"2024-01-0{day}", n) for day in (1, 2) for n in (1, 2, 3)]
    in_parts(spark.createDataFrame(rows, SCHEMAS["vessel_pings"]), scratch, "vessel_pings")
    assert [n for _, _, n in counts(streams.stream_daily_counts(spark, scratch))] == [3, 3]


def test_detection_stream_reads_a_table_of_part_files(spark, scratch):
    rows = spark.range(1, 5).selectExpr(
        "concat('image', id, '.jpg') image_name", "'airport' dataset", "'Here' location", "2020 year", "'a' annotated_path",
        "timestamp_ntz'2024-01-01' recorded_at", "id total_detections", "map('ship', id) class_counts",
        "cast(map() as map<string,string>) metadata",
    )
    in_parts(rows, scratch, "annotations")
    row = streams.stream_detection_summary(spark, scratch).collect()
    assert [(r.year, r.total_images, r.total_detections) for r in row] == [(2020, 4, 10)]


def test_profile_stream_reads_a_table_of_part_files(spark, scratch):
    _, site = port(spark)
    rows = [ping(site, n, f"2024-01-0{day}T10:00:00", f"2024-01-0{day}", n) for day in (1, 2) for n in (1, 2, 3)]
    in_parts(spark.createDataFrame(rows, SCHEMAS["vessel_pings"]), scratch, "vessel_pings")
    assert [r.total_rows for r in streams.stream_ping_profiles(spark, scratch).collect()] == [3, 3]


def test_routing_stream_reads_a_table_of_part_files(spark, scratch):
    record = "named_struct('eventTime', string(id % 3), 's3', named_struct('bucket', named_struct('name', 'b'), 'object', named_struct('key', 'k', 'size', id)))"
    rows = spark.range(1, 7).selectExpr("id event_id", "timestamp_ntz'2024-01-01' received_at", f"array({record}) Records")
    in_parts(rows, scratch, "file_events")
    assert sorted(r.event_id for r in streams.stream_route_files(spark, scratch).collect()) == [1, 2, 3]


def test_new_pings_show_in_the_next_run(spark, scratch):
    sites, site = port(spark)
    sites.write.parquet(f"{scratch}/sites.parquet")
    spark.createDataFrame([], SCHEMAS["annotations"]).write.parquet(f"{scratch}/annotations.parquet")
    for n, day in enumerate(["2023-12-31", "2024-01-02"], 1):
        rows = spark.createDataFrame([ping(site, 5, f"{day}T10:00:00", day, 1)], SCHEMAS["vessel_pings"])
        rows.write.mode("append").parquet(f"{scratch}/vessel_pings.parquet")
        assert vessel_jobs.mean_relative_scores(spark, scratch).count() == n


def test_trees_train_with_many_locations(spark):
    rng = np.random.default_rng(0)
    rows = [(f"port{n % 200}", float(x), float(2 * x)) for n, x in enumerate(rng.normal(size=600))]
    data = spark.createDataFrame(rows, "location string, x double, y double")
    pipeline = forecast.tree_pipeline(["x"], "y", "forest")
    pipeline.getStages()[-1].setNumTrees(2)
    assert forecast.fit_trees(pipeline, data).transform(data).count() == 600


def test_codes_and_coordinates_must_be_decimal_numbers(spark):
    codes = spark.createDataFrame([("70",), (" 70.0 ",), ("70d",), ("NaN",), ("",), ("7e1",)], "code string")
    assert [r[0] for r in codes.select(vessel_category("code")).collect()] == [
        "cargo", "cargo", "unknown", "unknown", "unknown", "cargo",
    ]
    lines = [(1, "1 2 3 4 5 6 7 8 Car 1"), (2, "NaN 2 3 4 5 6 7 8 car"), (3, "1d 2 3 4 5 6 7 8 car"), (4, "1 2 3 4 5 6 7 8 ship")]
    table = spark.createDataFrame([("train", "i", n, line) for n, line in lines], SCHEMAS["label_lines"])
    kept = labels.remap(labels.parse_oriented_lines(table, ["car", "ship"])).collect()
    assert sorted((r.target, r.line_no, r.class_id) for r in kept) == [("city", 1, 0), ("retail", 1, 0)]


def test_verdict_without_pairs_is_one_insufficient_row(spark):
    stats = spark.createDataFrame([], "location string, n bigint, pearson double, mean_diff double, p double, mape double")
    row = agreement.verdict(stats).collect()
    assert len(row) == 1 and row[0].n == 0 and row[0].correlation == row[0].consistency == "insufficient"


def test_random_split_draws_the_exact_share(spark):
    rows = spark.range(1001).withColumnRenamed("id", "k")
    split = frames.random_split(rows, ["k"])
    assert split.where("split = 'test'").count() == 301
    assert frames.random_split(rows, ["k"], seed=7).join(split, ["k", "split"]).count() < 1001
