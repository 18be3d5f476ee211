"""Panels that join several sources: macro series with news, traffic or imagery, trade mix, and image features by year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.operators import frames, imagery, rasters, series
from sitepulse.plans import macro, vessels
from sitepulse.plans.detection import RUN_PARAMETERS, TILED_CTE, _tiled_images, tiled_counts
from sitepulse.plans.imagery import LATEST_CTE, SUMMARY_CTE, append_annotation_records
from sitepulse.plans.macro import MONTHLY_CTE, MONTHLY_INDICATORS_SQL
from sitepulse.plans.rasters import BRIGHT_FEATURES, TEXTURE_FEATURES
from sitepulse.plans.sqlparts import CLEAN_PINGS_CTE
from sitepulse.plans.vessels import YEARLY_VESSEL_FEATURES_CTE
from sitepulse.session import materialised, new_work_dir
from sitepulse.sources.sinks import write_partitioned
from sitepulse.sources.tables import SCHEMAS, read_table

# The macro series of the panels, in column order.
MACRO_SERIES = [
    "freight_rate_index", "crude_spot_price", "fx_trade_weighted", "bond_yield_10y", "equity_index_transport",
    "imports_goods", "exports_goods", "retail_sales_total", "industrial_production", "consumer_prices",
    "unemployment_rate", "container_throughput", "consumer_sentiment", "gdp_real", "trade_balance",
    "business_inventories", "port_labour_index",
]


def trade_mix(spark: SparkSession, root: str) -> DataFrame:
    """Yearly cargo and tanker shares and trade intensity per port, beside the ship rate seen in images."""
    latest = imagery.latest_annotations(read_table(spark, root, "annotations"))
    vessel_years = series.yearly_vessel_features(vessels.daily_port_traffic_counts(spark, root))
    return frames.trade_mix(vessel_years, imagery.yearly_detection_summary(latest))


def _macro_columns(spark: SparkSession, root: str, grain: str, keys: list[str]) -> DataFrame:
    rows = macro.monthly_indicators(spark, root).where(F.col("grain") == grain)
    return rows.groupBy(*keys).pivot("series", MACRO_SERIES).agg(F.first("value"))


def monthly_economic_panel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly macro indicators with news sentiment and port traffic; months that a source lacks stay NULL there."""
    news = macro.monthly_sentiment(spark, root).select("year", "month", "sentiment_score", "article_count")
    daily = vessels.daily_port_traffic_counts(spark, root)
    traffic = daily.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.avg("unique_ships").alias("avg_ships")
    )
    panel = _macro_columns(spark, root, "month", ["year", "month"])
    panel = frames.join_monthly(frames.join_monthly(panel, news), traffic)
    return materialised(panel, "monthly-panel")


def satellite_economic_features(spark: SparkSession, root: str) -> DataFrame:
    """Yearly imagery activity joined to yearly macro indicators, with lag and growth, as complete rows for a model."""
    return spark.read.parquet(run_satellite_economics(spark, root, new_work_dir(spark, "satellite-economics"))["features"])


def run_satellite_economics(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Store the yearly feature table, and the correlation of detections with each series over the joined years."""
    counts = tiled_counts(read_table(spark, root, "detections"), _tiled_images(spark, root)).where("year IS NOT NULL")
    activity = counts.groupBy("year").agg(
        F.sum("total").alias("satellite_detections"),
        F.sum("tiles").cast("bigint").alias("valid_tiles"),
        F.avg("total").alias("avg_detections_per_image"),
    )
    joined = materialised(activity.join(_macro_columns(spark, root, "year", ["year"]), "year"), "joined-years")
    paths = {"features": f"{out_dir}/features", "correlations": f"{out_dir}/correlations"}
    long = joined.unpivot(["year", "satellite_detections"], MACRO_SERIES, "series", "value")
    long.groupBy("series").agg(F.corr("satellite_detections", "value").alias("pearson")).write.parquet(paths["correlations"])
    # One row per year, so a single ordered window stays small.
    order = Window.orderBy("year")

    def change(column: str):
        before = F.lag(column).over(order)
        return F.try_divide((F.col(column) - before).cast("double"), before.cast("double"))

    features = joined.select(
        "*",
        F.lag("satellite_detections").over(order).alias("satellite_lag1"),
        change("satellite_detections").alias("satellite_yoy_change"),
        change("gdp_real").alias("gdp_yoy_change"),
    )
    frames.drop_incomplete(features).write.parquet(paths["features"])
    return paths


def image_feature_trends(spark: SparkSession, root: str) -> DataFrame:
    """All brightness, texture and edge features of the raster chips, summarised by year with the yearly change."""
    out = f"{new_work_dir(spark, 'image-features')}/features"
    gray = materialised(rasters.gray_pixels(read_table(spark, root, "raster_pixels")), "gray-pixels")
    parts = [
        (rasters.brightness_stats(gray), BRIGHT_FEATURES),
        (rasters.entropy(gray), ["entropy"]),
        (rasters.texture_stats(gray), TEXTURE_FEATURES),
        (rasters.edge_density(gray), ["edge_density"]),
        (rasters.bright_object_count(gray), ["objects"]),
    ]
    long = [
        part.select("image_id", *[F.col(c).cast("double").alias(c) for c in names]).unpivot(
            "image_id", names, "feature", "value"
        )
        for part, names in parts
    ]
    reduce(DataFrame.unionByName, long).write.parquet(out)
    return frames.yearly_trends(spark.read.parquet(out), read_table(spark, root, "images").select("image_id", "year"))


def publish_tiled_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Append the tiled detection run to a copy of the annotation store and return the refreshed yearly summaries."""
    work = new_work_dir(spark, "annotation-store")
    append_annotation_records(read_table(spark, root, "annotations"), f"{work}/records")
    images = _tiled_images(spark, root)
    counts = tiled_counts(read_table(spark, root, "detections"), images)
    publish_run(counts.join(images.select("image_id", "image_name"), "image_id"), f"{work}/records", f"{work}/summary")
    return published_summaries(spark, f"{work}/summary")


PUBLISHED_SUMMARY = (
    "dataset string, location string, year int, records_before bigint, records_added bigint, images bigint, "
    "total_detections bigint, class_counts map<string,bigint>"
)


def published_summaries(spark: SparkSession, path: str) -> DataFrame:
    columns = [field.split()[0] for field in PUBLISHED_SUMMARY.split(", ")]
    return spark.read.schema(PUBLISHED_SUMMARY).parquet(path).select(*columns)


def publish_run(counts: DataFrame, store: str, summary: str) -> None:
    """Append one record per image of ``counts`` to ``store``, then rewrite the summaries of its sites and years.

    All new records carry the run parameters and one run time, later than any stored one, so they become the current
    records of their images. Images without location or year are skipped. Stored records are never rewritten.
    """
    spark = counts.sparkSession
    records = spark.read.schema(SCHEMAS["annotations"].replace("timestamp_ntz", "timestamp")).parquet(store)
    last = F.max("recorded_at") + F.expr("INTERVAL 1 SECOND")
    newest = records.agg(F.unix_micros(F.greatest(last, F.current_timestamp())).alias("t")).first()["t"]
    run_time = F.timestamp_micros(F.lit(newest))
    parameters = F.create_map(*[F.lit(x) for pair in RUN_PARAMETERS.items() for x in pair])
    new = counts.where("location IS NOT NULL AND year IS NOT NULL").select(
        "image_name", "dataset", "location", "year",
        # Of two images with one name and equal counts, the smaller path is the current one.
        F.concat_ws("/", "dataset", "location", "year", "image_id").alias("annotated_path"),
        run_time.alias("recorded_at"),
        F.col("total").alias("total_detections"), "class_counts", parameters.alias("metadata"),
    )
    append_annotation_records(new, store)
    grown = spark.read.schema(records.schema).parquet(store)
    write_partitioned(imagery.published_summary(grown, run_time), summary, ["dataset", "location", "year"])


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL

TRADE_MIX_SQL = f"""
WITH {CLEAN_PINGS_CTE}, {YEARLY_VESSEL_FEATURES_CTE}, {SUMMARY_CTE},
seen AS (SELECT location, year, sum(coalesce(total_ship, 0)) / sum(total_images) AS rate FROM summary GROUP BY ALL)
SELECT v.location, v.year, 100.0 * total_cargo_days / total_ship_days AS cargo_ratio,
  100.0 * total_tanker_days / total_ship_days AS tanker_ratio,
  total_cargo_days + total_tanker_days AS trade_intensity, rate AS sat_ships_per_image, 10 * rate AS sat_daily_estimate
FROM yearly_vessels v LEFT JOIN seen s ON s.location = v.location AND s.year = v.year
"""

_MACRO_SQL = ", ".join(f"max(value) FILTER (WHERE series = '{s}') AS {s}" for s in MACRO_SERIES)

MONTHLY_ECONOMIC_PANEL_SQL = f"""
WITH {CLEAN_PINGS_CTE}, {MONTHLY_CTE}, long AS ({MONTHLY_INDICATORS_SQL}),
base AS (SELECT year, month, {_MACRO_SQL} FROM long WHERE grain = 'month' GROUP BY ALL),
traffic AS (SELECT year(date) AS year, month(date) AS month, avg(unique_ships) AS avg_ships FROM daily GROUP BY ALL)
SELECT b.*, n.sentiment_score, n.article_count, t.avg_ships
FROM base b LEFT JOIN monthly n USING (year, month) LEFT JOIN traffic t USING (year, month)
"""

SATELLITE_ECONOMIC_FEATURES_SQL = f"""
WITH {TILED_CTE}, long AS ({MONTHLY_INDICATORS_SQL}),
base AS (SELECT year, {_MACRO_SQL} FROM long WHERE grain = 'year' GROUP BY ALL),
act AS (
  SELECT year, sum(total)::BIGINT AS satellite_detections, sum(tiles)::BIGINT AS valid_tiles,
    avg(total) AS avg_detections_per_image
  FROM tiled WHERE year IS NOT NULL GROUP BY ALL
),
j AS (
  SELECT act.*, base.* EXCLUDE (year), lag(satellite_detections) OVER w AS satellite_lag1,
    (satellite_detections - lag(satellite_detections) OVER w) / nullif(lag(satellite_detections) OVER w, 0)
      AS satellite_yoy_change,
    (gdp_real - lag(gdp_real) OVER w) / nullif(lag(gdp_real) OVER w, 0) AS gdp_yoy_change
  FROM act JOIN base ON base.year = act.year WINDOW w AS (ORDER BY act.year)
)
SELECT * FROM j WHERE {" AND ".join(f"{c} IS NOT NULL" for c in [*MACRO_SERIES, "satellite_yoy_change", "gdp_yoy_change"])}
"""

PUBLISH_TILED_ANNOTATIONS_SQL = f"""
WITH {TILED_CTE}, {LATEST_CTE},
new AS (SELECT * FROM tiled WHERE location IS NOT NULL AND year IS NOT NULL),
fresh AS (
  SELECT * FROM new
  QUALIFY row_number() OVER (PARTITION BY dataset, location, year, image ORDER BY total DESC, image_id) = 1
),
cur AS (
  SELECT dataset, location, year, image, total, class_counts FROM fresh
  UNION ALL
  SELECT dataset, location, year, image, total_detections, class_counts
  FROM latest ANTI JOIN fresh USING (dataset, location, year, image)
),
cls AS (
  SELECT dataset, location, year, e.key AS k, sum(e.value)::BIGINT AS v
  FROM (SELECT dataset, location, year, unnest(map_entries(class_counts)) AS e FROM cur) GROUP BY ALL HAVING v <> 0
),
maps AS (SELECT dataset, location, year, map_from_entries(list({{'k': k, 'v': v}})) AS class_counts FROM cls GROUP BY ALL),
sums AS (
  SELECT dataset, location, year, count(*)::BIGINT AS images, sum(total)::BIGINT AS total_detections FROM cur GROUP BY ALL
),
before AS (SELECT dataset, location, year, count(*)::BIGINT AS n FROM annotations GROUP BY ALL),
added AS (SELECT dataset, location, year, count(*)::BIGINT AS n FROM new GROUP BY ALL)
SELECT dataset, location, year, coalesce(before.n, 0) AS records_before, coalesce(added.n, 0) AS records_added, images,
  total_detections, coalesce(maps.class_counts, MAP {{}}::MAP(VARCHAR, BIGINT)) AS class_counts
FROM sums LEFT JOIN before USING (dataset, location, year) LEFT JOIN added USING (dataset, location, year)
  LEFT JOIN maps USING (dataset, location, year)
"""
