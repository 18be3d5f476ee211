"""Imagery jobs over stored annotation records: current records, yearly summaries, features and reports."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions import names
from sitepulse.functions.joins import broadcast_if_small
from sitepulse.operators import imagery
from sitepulse.operators.imagery import CLASSES
from sitepulse.sources.sinks import append_partitioned, write_partitioned
from sitepulse.sources.tables import read_table


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return imagery.latest_annotations(read_table(spark, root, "annotations"))


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return imagery.yearly_detection_summary(_latest(spark, root))


def _features(spark: SparkSession, root: str) -> DataFrame:
    return imagery.imagery_features(_summary(spark, root))


def append_annotation_records(records: DataFrame, path: str) -> None:
    """Store new annotation runs under dataset / location / year; earlier runs are never rewritten."""
    append_partitioned(records, path, ["dataset", "location", "year"])


def annotation_latest(spark: SparkSession, root: str) -> DataFrame:
    """The current annotation record per image: the newest stored run per normalised image name."""
    return _latest(spark, root).select(*imagery.LATEST_COLUMNS)


def yearly_detection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per site and year: images, detections, mean per image and totals per class of the current records,
    stored with one summary folder per location and returned from the store."""
    from sitepulse.session import new_work_dir

    path = f"{new_work_dir(spark, 'yearly_summary')}/summary"
    summary = _summary(spark, root)
    write_yearly_summary(summary, path)
    return spark.read.parquet(path).select(*summary.columns)


def write_yearly_summary(summary: DataFrame, path: str) -> None:
    """One summary folder per location; re-running a location replaces only its folder."""
    write_partitioned(summary.repartition("location"), path, ["location"])


def annotation_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Images, detections, location count and year list per location, per dataset and overall."""
    return imagery.annotation_rollup(_latest(spark, root))


def class_rank(spark: SparkSession, root: str) -> DataFrame:
    """Detection classes ranked by total count per dataset."""
    return imagery.class_rank(_latest(spark, root))


def imagery_features(spark: SparkSession, root: str) -> DataFrame:
    """Yearly imagery features per site: class counts, activity index, growth, capacity use, rate per image."""
    return _features(spark, root)


def activity_indices(spark: SparkSession, root: str) -> DataFrame:
    """Category-specific activity indices per site and year, in long form."""
    return imagery.activity_indices(_summary(spark, root), read_table(spark, root, "sites"))


def top_locations(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest sites by mean yearly imagery activity."""
    return imagery.top_locations(_features(spark, root), 10)


def rebase_index(spark: SparkSession, root: str) -> DataFrame:
    """Yearly imagery activity rebased to 100 in the first year, with growth and direction."""
    return imagery.rebase_index(_features(spark, root))


def drift_extrapolation(spark: SparkSession, root: str) -> DataFrame:
    """Next-year imagery features by drift from the last and third-last years."""
    return imagery.drift_extrapolation(_features(spark, root))


def period_impact(spark: SparkSession, root: str) -> DataFrame:
    """Mean activity before, during and after the disruption years, with changes against before."""
    return imagery.period_impact(_features(spark, root))


def ship_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Ships and ships per image by year across sites."""
    return imagery.ship_counts_by_year(_summary(spark, root))


def heuristic_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Model-free trade and retail forecasts from mean yearly counts."""
    return imagery.heuristic_forecast(_summary(spark, root))


def _targets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_targets")


def yearly_model_features(spark: SparkSession, root: str) -> DataFrame:
    """Yearly per-image rates, growth and two-year means joined to site targets."""
    return imagery.yearly_model_features(_features(spark, root), _targets(spark, root))


YEARLY_TARGET_SCHEMA = "category string, location string, year int, actual double, predicted double"


def _fit_latest_year(pdf: pd.DataFrame) -> pd.DataFrame:
    """Least squares y = a + b * activity + c * per_image on earlier years; predicts the latest year's rows."""
    latest = pdf["year"].max()
    train = pdf[pdf["year"] < latest]
    test = pdf[pdf["year"] == latest]
    predicted = np.full(len(test), np.nan)
    if len(train) > 0:
        design = np.column_stack(
            [np.ones(len(train)), train["port_activity_index"].astype(float), train["per_image"].astype(float)]
        )
        coef, *_ = np.linalg.lstsq(design, train["target"].astype(float).to_numpy(), rcond=None)
        test_design = np.column_stack(
            [np.ones(len(test)), test["port_activity_index"].astype(float), test["per_image"].astype(float)]
        )
        predicted = test_design @ coef
    return pd.DataFrame(
        {
            "category": test["category"].to_numpy(),
            "location": test["location"].to_numpy(),
            "year": test["year"].astype("int32").to_numpy(),
            "actual": test["target"].astype(float).to_numpy(),
            "predicted": predicted,
        }
    )


def yearly_target_model(spark: SparkSession, root: str) -> DataFrame:
    """Per category, a least-squares model of the yearly target from imagery activity, holding out the latest year.

    Ports and industrial sites model trade volume, the others retail sales. Each category's rows (sites times
    years, bounded by the site table) form one group, solved with NumPy inside the task.
    """
    sites = read_table(spark, root, "sites").select("location", "category")
    j = (
        _features(spark, root)
        .join(_targets(spark, root), ["location", "year"])
        .join(broadcast_if_small(sites), "location")
        .withColumn("target", imagery.target_for_category(F.col("category")))
        .where(F.col("target").isNotNull())
        .select("category", "location", "year", "port_activity_index", "per_image", "target")
    )
    return j.groupBy("category").applyInPandas(_fit_latest_year, YEARLY_TARGET_SCHEMA)


def image_name_fields(spark: SparkSession, root: str) -> DataFrame:
    """Per image: the year, sequence number, date and quarter carried by its file name (site photos only)."""
    images = read_table(spark, root, "images")
    return images.select(
        "image_id", "dataset", "location", "year", "image_name", names.image_name_fields(F.col("image_name")).alias("f")
    ).select("image_id", "dataset", "location", "year", "image_name", "f.*")


IMAGE_NAME_FIELDS_SQL = r"""
WITH p AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(image_name, '^\s*(\d{4})', 1), '') AS INTEGER) AS name_year,
    regexp_extract(image_name, '^\s*\d{4}\s*-\s*(\d+)', 1) AS seq_text
  FROM images
), q AS (
  SELECT *, CASE WHEN name_year IS NULL THEN NULL WHEN seq_text = '' THEN 1 ELSE TRY_CAST(seq_text AS INTEGER) END AS sequence
  FROM p
)
SELECT image_id, dataset, location, year, image_name, name_year, sequence,
  make_date(name_year, 1, 1) AS image_date,
  CASE WHEN sequence IN (1, 2) THEN 1 WHEN sequence IN (3, 4) THEN 2 WHEN sequence = 5 THEN 3 WHEN sequence = 6 THEN 4 END
    AS quarter
FROM q
"""


def country_panel_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Year by country table of the mean non-null trade volume of each country's sites.

    The pivot columns are the country codes of the site table (a fixed, small table), in lower case and in the
    order the sites list them.
    """
    sites = read_table(spark, root, "sites").withColumn("_pos", F.monotonically_increasing_id())
    codes = [
        r["code"]
        for r in sites.groupBy(F.lower("country").alias("code")).agg(F.min("_pos").alias("p")).orderBy("p").collect()
    ]
    j = _targets(spark, root).join(broadcast_if_small(sites.select("location", F.lower("country").alias("code"))), "location")
    return j.groupBy("year").pivot("code", codes).agg(F.avg("trade_volume"))


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL


def _cc(cls: str) -> str:
    return (
        "list_sum(list_transform(list_filter(map_entries(class_counts), "
        f"lambda e: replace(e.key, '-', '_') = '{cls}'), lambda e: coalesce(e.value, 0)))"
    )


LATEST_CTE = """
latest AS (
  SELECT dataset, location, year, image, recorded_at, total_detections, class_counts, metadata, runs FROM (
    SELECT *, lower(trim(image_name)) AS image,
      row_number() OVER (PARTITION BY dataset, location, year, lower(trim(image_name))
        ORDER BY recorded_at DESC, coalesce(list_sum(map_values(class_counts)), 0) DESC, annotated_path) AS rn,
      count(*) OVER (PARTITION BY dataset, location, year, lower(trim(image_name)))::BIGINT AS runs
    FROM annotations
  ) WHERE rn = 1
)"""

SUMMARY_CTE = (
    LATEST_CTE
    + """,
summary AS (
  SELECT dataset, location, year, count(*)::BIGINT AS total_images, sum(total_detections)::BIGINT AS total_detections,
    sum(total_detections) / count(*) AS avg_detections_per_image, """
    + ", ".join(f"sum({_cc(c)})::BIGINT AS total_{c}" for c in CLASSES)
    + """
  FROM latest GROUP BY ALL
)"""
)

FEATURES_CTE = (
    SUMMARY_CTE
    + """,
sy AS (
  SELECT location, year, sum(total_images) AS images, sum(total_detections) AS detections, """
    + ", ".join(f"coalesce(sum(total_{c}), 0) AS {c}" for c in CLASSES)
    + """
  FROM summary GROUP BY ALL
),
sy2 AS (SELECT *, 0.4 * ship + 0.3 * storage_tank + 0.2 * harbor + 0.1 * large_vehicle AS pai FROM sy),
features AS (
  SELECT location, year, ship::BIGINT AS ship_count, storage_tank::BIGINT AS storage_tank_count,
    harbor::BIGINT AS harbor_count, pai AS port_activity_index,
    100.0 * (ship - lag(ship) OVER w) / nullif(lag(ship) OVER w, 0) AS yoy_ship_growth,
    100.0 * (pai - lag(pai) OVER w) / nullif(lag(pai) OVER w, 0) AS yoy_activity_growth,
    coalesce(ship / nullif(harbor, 0), 0) AS capacity_utilization,
    detections / greatest(images, 1) AS per_image
  FROM sy2 WINDOW w AS (PARTITION BY location ORDER BY year)
)"""
)

ANNOTATION_LATEST_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"

YEARLY_DETECTION_SUMMARY_SQL = f"WITH {SUMMARY_CTE} SELECT * FROM summary"

ANNOTATION_ROLLUP_SQL = f"""
WITH {LATEST_CTE}
SELECT dataset, location,
  CASE grouping(dataset, location) WHEN 0 THEN 'location' WHEN 1 THEN 'dataset' ELSE 'all' END AS level,
  count(*)::BIGINT AS images, sum(total_detections)::BIGINT AS detections,
  count(DISTINCT location)::BIGINT AS locations, list_sort(list_distinct(list(year))) AS years
FROM latest GROUP BY ROLLUP (dataset, location)
"""

CLASS_RANK_SQL = f"""
WITH {LATEST_CTE},
e AS (SELECT dataset, unnest(map_keys(class_counts)) AS class_name, unnest(map_values(class_counts)) AS n FROM latest),
t AS (SELECT dataset, class_name, coalesce(sum(n), 0)::BIGINT AS total FROM e GROUP BY ALL)
SELECT dataset, class_name, total,
  row_number() OVER (PARTITION BY dataset ORDER BY total DESC, class_name)::INT AS rank FROM t
"""

IMAGERY_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"

ACTIVITY_INDICES_SQL = (
    f"WITH {FEATURES_CTE},"
    + """
j AS (SELECT sy.*, s.category FROM sy JOIN sites s USING (location)),
l AS (
  SELECT location, year, category, 'car_density' AS index, car AS value FROM j WHERE category = 'retail'
  UNION ALL SELECT location, year, category, 'parking_activity_index', car + 0.5 * equipment FROM j
    WHERE category = 'retail'
  UNION ALL SELECT location, year, category, 'congestion_index', 2 * ship + large_vehicle + 0.5 * small_vehicle
    FROM j WHERE category = 'port'
  UNION ALL SELECT location, year, category, 'port_activity_index',
    ship + large_vehicle + small_vehicle + storage_tank FROM j WHERE category = 'port'
  UNION ALL SELECT location, year, category, 'vehicle_density', car + truck FROM j
    WHERE category IN ('city', 'industrial')
  UNION ALL SELECT location, year, category, 'traffic_index', car + 1.5 * truck FROM j
    WHERE category IN ('city', 'industrial')
  UNION ALL SELECT location, year, category, 'logistics_activity', truck + warehouse FROM j
    WHERE category IN ('city', 'industrial')
  UNION ALL SELECT location, year, category, 'industrial_activity_index', 2 * truck + warehouse FROM j
    WHERE category IN ('city', 'industrial')
)
SELECT location, year, category, index, value::DOUBLE AS value FROM l
"""
)

TOP_LOCATIONS_SQL = f"""
WITH {FEATURES_CTE},
m AS (SELECT location, avg(port_activity_index) AS mean_activity FROM features GROUP BY location)
SELECT row_number() OVER (ORDER BY mean_activity DESC, location)::INT AS rank, location, mean_activity FROM m
QUALIFY rank <= 10
"""

REBASE_INDEX_SQL = f"""
WITH {FEATURES_CTE},
e AS (SELECT location, arg_min(port_activity_index, year) AS f, arg_max(port_activity_index, year) AS l
      FROM features GROUP BY location)
SELECT location, year, 100.0 * port_activity_index / nullif(f, 0) AS rebased,
  100.0 * (l - f) / nullif(f, 0) AS growth_pct, CASE WHEN l > f THEN 'Increasing' ELSE 'Decreasing' END AS trend
FROM features JOIN e USING (location)
"""

DRIFT_EXTRAPOLATION_SQL = f"""
WITH {FEATURES_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY year DESC) AS rn FROM features),
g AS (
  SELECT location, max(year) AS y,
    max(CASE WHEN rn = 1 THEN ship_count END) AS ls, max(CASE WHEN rn = 3 THEN ship_count END) AS ts,
    max(CASE WHEN rn = 1 THEN port_activity_index END) AS la, max(CASE WHEN rn = 3 THEN port_activity_index END) AS ta,
    max(CASE WHEN rn = 1 THEN per_image END) AS lp, max(CASE WHEN rn = 3 THEN per_image END) AS tp
  FROM r WHERE rn IN (1, 3) GROUP BY location HAVING count(*) = 2
)
SELECT location, (y + 1)::INT AS year, (ls + (ls - ts) / 2)::DOUBLE AS ship_count,
  la + (la - ta) / 2 AS port_activity_index, lp + (lp - tp) / 2 AS per_image
FROM g
"""

PERIOD_IMPACT_SQL = f"""
WITH {FEATURES_CTE},
m AS (
  SELECT location, CASE WHEN year <= 2019 THEN 'before' WHEN year <= 2021 THEN 'during' ELSE 'after' END AS period,
    avg(port_activity_index) AS mean_activity
  FROM features GROUP BY ALL
),
b AS (SELECT location, mean_activity AS b FROM m WHERE period = 'before')
SELECT m.location, m.period, m.mean_activity, m.mean_activity - b.b AS change,
  100.0 * (m.mean_activity - b.b) / nullif(b.b, 0) AS change_pct
FROM m LEFT JOIN b USING (location)
"""

SHIP_COUNTS_BY_YEAR_SQL = f"""
WITH {SUMMARY_CTE}
SELECT year, sum(total_ship)::BIGINT AS ship_count, avg(total_ship / total_images) AS ships_per_image
FROM summary WHERE total_ship IS NOT NULL GROUP BY year
"""

HEURISTIC_FORECAST_SQL = f"""
WITH {SUMMARY_CTE},
g AS (SELECT avg(total_ship) AS s, avg(total_car) AS c FROM summary)
SELECT 'trade' AS kind, round_even(coalesce(0.05 * s, 9.5) * 100, 0) / 100 AS value FROM g
UNION ALL SELECT 'retail', round_even(coalesce(0.1 * c, 100) * 100, 0) / 100 FROM g
"""

YEARLY_MODEL_FEATURES_SQL = f"""
WITH {FEATURES_CTE},
j AS (SELECT f.*, t.trade_volume, t.retail_sales FROM features f JOIN site_targets t USING (location, year))
SELECT location, year, per_image,
  CASE WHEN lag(per_image) OVER w IS NULL THEN 0.0
       ELSE (per_image - lag(per_image) OVER w) / nullif(lag(per_image) OVER w, 0) END AS growth,
  avg(per_image) OVER (w ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS mean2,
  lag(per_image) OVER w AS lag1, trade_volume, retail_sales
FROM j WINDOW w AS (PARTITION BY location ORDER BY year)
"""

COUNTRY_PANEL_PIVOT_SQL = """
PIVOT (SELECT t.year, lower(s.country) AS code, t.trade_volume FROM site_targets t JOIN sites s USING (location))
ON code USING avg(trade_volume) GROUP BY year
"""
