"""Known answers for archives, trade mix, published annotation runs and yearly image features."""

import os
import zipfile
from datetime import datetime

from pyspark.sql import functions as F

from sitepulse.operators import frames
from sitepulse.plans import archives, panels
from sitepulse.plans.imagery import append_annotation_records
from sitepulse.sources.tables import SCHEMAS, read_table


def test_bad_lines_cost_only_themselves(spark, scratch):
    # Made-up position reports with one broken line and a name that holds quotes, a comma and a line break.
    text = 'MMSI,BaseDateTime,LAT,LON,VesselName\n1,t,0,0,"A ""x"", \nb "\nbroken\n\n2,t,,0,\n2,t,5,x,""\n'
    os.makedirs(f"{scratch}/in")
    with zipfile.ZipFile(f"{scratch}/in/a b.zip", "w") as archive:
        archive.writestr("a.csv", text)
    with zipfile.ZipFile(f"{scratch}/in/none.zip", "w") as archive:
        archive.writestr("readme.txt", "no data")
    whole = open(f"{scratch}/in/a b.zip", "rb").read()
    with open(f"{scratch}/in/cut.zip", "wb") as cut:
        cut.write(whole[:80])
    sites = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "sites").limit(1).withColumns(
        {c: F.lit(v) for c, v in zip(["fence_min_lat", "fence_max_lat", "fence_min_lon", "fence_max_lon"], [-1.0, 0.0, 0.0, 1.0])}
    )
    report = archives.ingest_ping_archives(spark, f"{scratch}/in", sites, f"{scratch}/out").orderBy("archive").collect()
    assert [tuple(r) for r in report] == [
        ("a b.zip", "read", 3, 1, 1, 2, 1), ("cut.zip", "unreadable", 0, 0, 0, 0, 0), ("none.zip", "unreadable", 0, 0, 0, 0, 0),
    ]
    stored = spark.read.parquet(f"{scratch}/out")
    assert stored.where("record = 'bad_line'").first().line_no == 4
    names = [r.vessel_name for r in stored.where("record = 'row'").orderBy("row_no").collect()]
    assert names == ['A "x", \nb ', None, ""]


def test_trade_mix(spark):
    vessels = spark.createDataFrame(
        [("a", 2020, 8, 4, 2), ("b", 2020, 5, 0, 0)],
        "location string, year int, total_ship_days long, total_cargo_days long, total_tanker_days long",
    )
    images = spark.createDataFrame(
        [("a", 2020, 6, 2), ("a", 2020, None, 1)], "location string, year int, total_ship long, total_images long"
    )
    rows = frames.trade_mix(vessels, images).orderBy("location").collect()
    assert [tuple(r) for r in rows] == [("a", 2020, 50.0, 25.0, 6, 2.0, 20.0), ("b", 2020, 0.0, 0.0, 0, None, None)]


def test_published_run_replaces_current_records_and_keeps_the_store(spark, scratch):
    store, when = f"{scratch}/store", datetime(2020, 1, 1)
    old = [(" A.jpg", "d", "p", 2020, "x", when, 7, {"ship": 7}, {}), ("b.jpg", "d", "p", 2020, "x", when, 2, {"car": 2}, {})]
    schema = SCHEMAS["annotations"].replace("timestamp_ntz", "timestamp")
    append_annotation_records(spark.createDataFrame(old, schema), store)
    files = {f for _, _, names in os.walk(store) for f in names}
    counts = spark.createDataFrame(
        [("1", "a.jpg", "d", "p", 2020, 0, {}), ("2", "c.jpg", "d", "p", 2020, 3, {"ship": 3}), ("3", "d.jpg", "d", None, 2020, 9, {})],
        "image_id string, image_name string, dataset string, location string, year int, total long, class_counts map<string,long>",
    )
    panels.publish_run(counts, store, f"{scratch}/summary")
    row = panels.published_summaries(spark, f"{scratch}/summary").collect()
    assert [tuple(r) for r in row] == [("d", "p", 2020, 2, 2, 3, 5, {"ship": 3, "car": 2})]
    assert files <= {f for _, _, names in os.walk(store) for f in names}
    assert spark.read.parquet(store).where("metadata['tile_size'] IS NOT NULL").count() == 2


def test_image_feature_trends(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    trends = {(r.year, r.feature): r for r in panels.image_feature_trends(spark, root).collect()}
    assert len({feature for _, feature in trends}) == 15
    years = sorted({year for year, _ in trends})
    first, second = trends[years[0], "entropy"], trends[years[1], "entropy"]
    assert first.yoy_pct is None and abs(second.yoy_pct - 100 * (second.mean / first.mean - 1)) < 1e-9
