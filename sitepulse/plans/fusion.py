"""Fusion and validation jobs: yearly and daily fusion, nearest-day matching and agreement statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import agreement, fusion, imagery, series, vessels
from sitepulse.plans.detection import TILED_CTE, _tiled_images, tiled_counts
from sitepulse.plans.imagery import FEATURES_CTE as IMAGERY_FEATURES_CTE
from sitepulse.plans.imagery import SUMMARY_CTE
from sitepulse.plans.sqlparts import CLEAN_PINGS_CTE
from sitepulse.plans.vessels import YEARLY_VESSEL_FEATURES_CTE
from sitepulse.session import new_work_dir
from sitepulse.sources.tables import read_table

MATCH_TOLERANCE_DAYS = 3
FUSED_NUMERIC_COLUMNS = ["ship_count", "avg_daily_ships", "unified_ship_count", "unified_activity_index", "sat_ais_ratio"]


def _daily(spark: SparkSession, root: str) -> DataFrame:
    pings = read_table(spark, root, "vessel_pings")
    return vessels.daily_counts_from_pings(pings, read_table(spark, root, "sites"))


def _fused_yearly(spark: SparkSession, root: str) -> DataFrame:
    vessel_years = series.yearly_vessel_features(_daily(spark, root))
    imagery_years = imagery.imagery_features(
        imagery.yearly_detection_summary(imagery.latest_annotations(read_table(spark, root, "annotations")))
    )
    return fusion.fuse_yearly(vessel_years, imagery_years)


def fuse_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Full outer fusion of yearly vessel and imagery features into unified ship counts and activity."""
    return _fused_yearly(spark, root)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r for every ordered pair of the fused yearly numeric columns."""
    return agreement.correlation_matrix(_fused_yearly(spark, root), FUSED_NUMERIC_COLUMNS)


def fuse_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily vessel counts flagged with days that have a captured image of the site."""
    return fusion.fuse_daily(_daily(spark, root), read_table(spark, root, "images"))


def _left_right(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    images = _tiled_images(spark, root)
    tiled = tiled_counts(read_table(spark, root, "detections"), images)
    left = fusion.image_day_ships(tiled, images)
    right = _daily(spark, root).select("location", "date", "unique_ships")
    return left, right


def _matched(left: DataFrame, right: DataFrame) -> DataFrame:
    m = fusion.asof_nearest(
        left, right.withColumnRenamed("date", "ais_date"), "location", "image_date", "ais_date", MATCH_TOLERANCE_DAYS
    )
    return m.select(
        "location", "image_date", "ais_date", "image_ships", "unique_ships",
        (F.col("image_ships") - F.col("unique_ships")).alias("diff"),
    )


def asof_image_match(spark: SparkSession, root: str) -> DataFrame:
    """Each imaged day paired with the nearest daily vessel count within three days."""
    return _matched(*_left_right(spark, root))


def _statistics(spark: SparkSession, root: str) -> DataFrame:
    left, right = _left_right(spark, root)
    pairs = _matched(left, right)
    return agreement.statistics(pairs, left, "location", "image_ships", "unique_ships")


def agreement_statistics(spark: SparkSession, root: str) -> DataFrame:
    """The validation job: agreement statistics per location and overall, stored as a table."""
    path = f"{new_work_dir(spark, 'agreement')}/statistics"
    _statistics(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def agreement_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Verbal verdicts on correlation, bias, significance and consistency of the two sources."""
    return agreement.verdict(_statistics(spark, root))


def bland_altman(spark: SparkSession, root: str) -> DataFrame:
    """Per matched pair: mean and difference, with per-location limits of agreement."""
    m = asof_image_match(spark, root)
    return agreement.bland_altman(m, "location", "image_ships", "unique_ships", "diff").select(
        "location", "image_date", "pair_mean", "diff", "mean_diff", "lower", "upper"
    )


def error_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Twenty equal-width bins of the imagery minus vessel difference over all matched pairs."""
    return agreement.histogram(asof_image_match(spark, root), "diff", 20)


FUSE_YEARLY_CTE = f"""{CLEAN_PINGS_CTE}, {YEARLY_VESSEL_FEATURES_CTE}, {IMAGERY_FEATURES_CTE},
fused AS (
  SELECT coalesce(f.location, v.location) AS location, coalesce(f.year, v.year) AS year,
    f.location IS NOT NULL AS has_satellite, v.location IS NOT NULL AS has_ais, f.ship_count, v.avg_daily_ships,
    coalesce(f.ship_count::DOUBLE, v.avg_daily_ships) AS unified_ship_count,
    0.5 * coalesce(f.port_activity_index, 0) + 0.5 * coalesce(v.avg_activity_index, 0) AS unified_activity_index,
    coalesce(CASE WHEN f.ship_count IS NOT NULL AND v.avg_daily_ships IS NOT NULL
                  THEN f.ship_count / nullif(v.avg_daily_ships, 0) END, 1.0) AS sat_ais_ratio
  FROM features f FULL OUTER JOIN yearly_vessels v ON f.location = v.location AND f.year = v.year
)"""

FUSE_YEARLY_SQL = f"WITH {FUSE_YEARLY_CTE} SELECT * FROM fused"


def _corr_rows() -> str:
    parts = []
    for x in FUSED_NUMERIC_COLUMNS:
        for y in FUSED_NUMERIC_COLUMNS:
            both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
            parts.append(
                f"SELECT '{x}' AS a, '{y}' AS b, count(*) FILTER (WHERE {both})::BIGINT AS n, "
                f"covar_samp({x}, {y}) / nullif(stddev_samp(CASE WHEN {both} THEN {x} END) * "
                f"stddev_samp(CASE WHEN {both} THEN {y} END), 0) AS r FROM fused"
            )
    return "\nUNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = f"WITH {FUSE_YEARLY_CTE}\n{_corr_rows()}"

FUSE_DAILY_SQL = f"""
WITH {CLEAN_PINGS_CTE},
days AS (SELECT DISTINCT location, CAST(captured_at AS DATE) AS date FROM images WHERE captured_at IS NOT NULL)
SELECT d.location, d.date, d.unique_ships, days.date IS NOT NULL AS has_image,
  CASE WHEN days.date IS NOT NULL THEN 1.0 ELSE 0.7 END AS data_quality
FROM daily d LEFT JOIN days USING (location, date)
"""

MATCH_CTE = f"""{CLEAN_PINGS_CTE}, {TILED_CTE},
lft AS (
  SELECT i.location, CAST(i.captured_at AS DATE) AS image_date, sum(coalesce(t.class_counts['ship'], 0))::BIGINT AS image_ships
  FROM images i JOIN tiled t USING (image_id) WHERE i.captured_at IS NOT NULL GROUP BY ALL
),
matched AS (
  SELECT l.location, l.image_date, d.date AS ais_date, l.image_ships, d.unique_ships, l.image_ships - d.unique_ships AS diff
  FROM lft l JOIN daily d ON d.location = l.location AND abs(d.date - l.image_date) <= {MATCH_TOLERANCE_DAYS}
  QUALIFY row_number() OVER (PARTITION BY l.location, l.image_date ORDER BY abs(d.date - l.image_date), d.date) = 1
)"""

ASOF_IMAGE_MATCH_SQL = f"WITH {MATCH_CTE} SELECT * FROM matched"

BLAND_ALTMAN_SQL = f"""
WITH {MATCH_CTE},
lim AS (SELECT location, avg(diff) AS mean_diff, stddev_samp(diff) AS sd FROM matched GROUP BY ALL)
SELECT m.location, m.image_date, (m.image_ships + m.unique_ships) / 2.0 AS pair_mean, m.diff, lim.mean_diff,
  lim.mean_diff - 1.96 * lim.sd AS lower, lim.mean_diff + 1.96 * lim.sd AS upper
FROM matched m JOIN lim USING (location)
"""

ERROR_HISTOGRAM_SQL = f"""
WITH {MATCH_CTE},
rg AS (SELECT min(diff)::DOUBLE AS lo, max(diff)::DOUBLE AS hi FROM matched),
bins AS (SELECT unnest(range(1, 21))::INT AS bin, lo, hi FROM rg),
c AS (
  SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor(20 * (diff - lo) / (hi - lo)) + 1, 20) END::INT AS bin, count(*) AS n
  FROM matched, rg GROUP BY ALL
)
SELECT bins.bin, lo + (bins.bin - 1) * (hi - lo) / 20 AS lo, lo + bins.bin * (hi - lo) / 20 AS hi,
  coalesce(c.n, 0)::BIGINT AS count
FROM bins LEFT JOIN c USING (bin)
"""


def port_retail_fusion(spark: SparkSession, root: str) -> DataFrame:
    """Yearly panel of port ships and retail cars seen in imagery, with per-image rates, the mean daily vessel count
    and year-over-year changes."""
    summary = imagery.yearly_detection_summary(imagery.latest_annotations(read_table(spark, root, "annotations")))
    return fusion.port_retail_years(summary, read_table(spark, root, "sites"), _daily(spark, root))


PORT_RETAIL_FUSION_SQL = f"""
WITH {CLEAN_PINGS_CTE}, {SUMMARY_CTE},
site_cats AS (SELECT DISTINCT location, category FROM sites),
summary_cats AS (SELECT summary.*, site_cats.category FROM summary JOIN site_cats USING (location)),
port_years AS (
  SELECT year, sum(coalesce(total_ship, 0))::BIGINT AS satellite_ships, sum(total_images)::BIGINT AS port_images
  FROM summary_cats WHERE category = 'port' GROUP BY year
),
retail_years AS (
  SELECT year, sum(coalesce(total_car, 0))::BIGINT AS satellite_cars, sum(total_images)::BIGINT AS retail_images
  FROM summary_cats WHERE category = 'retail' GROUP BY year
),
vmean AS (SELECT coalesce(avg(unique_ships), 0.0) AS vessel_avg_daily_ships FROM daily),
panel AS (
  SELECT port_years.year, satellite_ships, coalesce(satellite_cars, 0)::BIGINT AS satellite_cars, port_images,
    coalesce(retail_images, 0)::BIGINT AS retail_images
  FROM port_years LEFT JOIN retail_years ON port_years.year IS NOT DISTINCT FROM retail_years.year
)
SELECT year, satellite_ships, satellite_cars, port_images, retail_images,
  satellite_ships / greatest(port_images, 1) AS ships_per_image,
  satellite_cars / greatest(retail_images, 1) AS cars_per_image,
  vessel_avg_daily_ships,
  100.0 * (satellite_ships - lag(satellite_ships) OVER w) / nullif(lag(satellite_ships) OVER w, 0) AS ships_yoy_change,
  100.0 * (satellite_cars - lag(satellite_cars) OVER w) / nullif(lag(satellite_cars) OVER w, 0) AS cars_yoy_change
FROM panel, vmean
WINDOW w AS (ORDER BY year)
"""

