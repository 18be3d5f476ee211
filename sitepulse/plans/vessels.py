"""Vessel jobs: raw ping files to cleaned pings, daily distinct-vessel counts and daily feature tables.

Each public function takes a session and the folder holding the input tables and returns a DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over the raw tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import imagery, series, vessels
from sitepulse.operators.frames import describe_columns
from sitepulse.plans.imagery import SUMMARY_CTE
from sitepulse.plans.sqlparts import CLEAN_PINGS_CTE, PING_TIME, category_case, exact_half_even
from sitepulse.session import materialised, new_work_dir
from sitepulse.sources.sinks import write_partitioned
from sitepulse.sources.tables import read_table


def _pings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vessel_pings")


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return vessels.clean_pings(_pings(spark, root), read_table(spark, root, "sites"))


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return vessels.daily_counts_from_pings(_pings(spark, root), read_table(spark, root, "sites"))


# ---------------------------------------------------------------------------------------------------------------
# Cleaning and daily counts


def clean_pings(spark: SparkSession, root: str) -> DataFrame:
    """Validated, fenced, de-duplicated pings with location, parsed time, minute, date and vessel category,
    stored partitioned by date (a re-run replaces the dates it covers) and returned from the store."""
    path = f"{new_work_dir(spark, 'clean_pings')}/clean_pings"
    write_clean_pings(_clean(spark, root), path)
    return spark.read.parquet(path).select(*vessels.CLEAN_PING_COLUMNS)


CLEAN_PINGS_SQL = f"""
WITH {CLEAN_PINGS_CTE}
SELECT location, mmsi, ts, minute, date, lat, lon, sog, cog, category, source_file, row_no FROM clean
"""


def write_clean_pings(clean: DataFrame, path: str) -> None:
    """Store cleaned pings partitioned by date; a re-run replaces the dates it covers.

    Rows are range-partitioned on (date, mmsi) before the write: sampled boundaries give tasks of similar
    size, so a busy day is split across several writers while quiet days share one, and the file count
    follows the data volume rather than the number of days.
    """
    write_partitioned(clean.repartitionByRange("date", "mmsi"), path, ["date"])


def ping_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Input rows failing validation with the first failing check, kept for inspection."""
    return vessels.quarantine_pings(_pings(spark, root))


PING_QUARANTINE_SQL = f"""
WITH p AS (SELECT *, {PING_TIME} AS ts FROM vessel_pings)
SELECT source_file, row_no, mmsi, base_date_time AS raw_time,
  CASE WHEN ts IS NULL THEN 'bad_time'
       WHEN mmsi IS NULL THEN 'missing_id'
       WHEN lat IS NULL OR lon IS NULL THEN 'missing_position'
       WHEN NOT (lat BETWEEN -90 AND 90) OR NOT (lon BETWEEN -180 AND 180) THEN 'unavailable_position'
  END AS reason
FROM p
WHERE ts IS NULL OR mmsi IS NULL OR lat IS NULL OR lon IS NULL
   OR NOT (lat BETWEEN -90 AND 90) OR NOT (lon BETWEEN -180 AND 180)
"""


def daily_port_traffic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily distinct vessels per port fence and category, computed without storing anything."""
    return _daily(spark, root).select(*vessels.DAILY_COUNT_COLUMNS)


def run_daily_port_traffic(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """The whole vessel job, writing its three outputs under ``out_dir``.

    * ``clean_pings``: cleaned pings partitioned by date (re-runs replace a date's partition);
    * ``quarantine``: rows with unparseable times or missing ids or positions, with the reason;
    * ``daily_counts``: daily distinct-vessel counts partitioned by location.
    The daily counts are computed from the stored clean pings, which also cuts the lineage.
    """
    paths = {
        "clean_pings": f"{out_dir}/clean_pings",
        "quarantine": f"{out_dir}/quarantine",
        "daily_counts": f"{out_dir}/daily_counts",
    }
    pings = _pings(spark, root)
    write_clean_pings(vessels.clean_pings(pings, read_table(spark, root, "sites")), paths["clean_pings"])
    vessels.quarantine_pings(pings).write.mode("overwrite").parquet(paths["quarantine"])
    stored = spark.read.parquet(paths["clean_pings"])
    daily = vessels.daily_vessel_counts(stored)
    write_partitioned(daily.repartition("location"), paths["daily_counts"], ["location"])
    return paths


def daily_port_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole vessel job into a fresh work folder and return the stored daily counts."""
    paths = run_daily_port_traffic(spark, root, new_work_dir(spark, "daily_port_traffic"))
    return spark.read.parquet(paths["daily_counts"]).select(*vessels.DAILY_COUNT_COLUMNS)


DAILY_PORT_TRAFFIC_SQL = f"""
WITH {CLEAN_PINGS_CTE}
SELECT * FROM daily
"""


# ---------------------------------------------------------------------------------------------------------------
# Per-file profile and code tables


def ping_file_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per incoming ping file: vessels by broad category, speed profile, time range and row count."""
    return vessels.ping_file_profile(_pings(spark, root))


def _broad_count(cat: str) -> str:
    return f"count(DISTINCT CASE WHEN cat = '{cat}' THEN mmsi END)::BIGINT AS {cat}_vessels"


PING_FILE_PROFILE_SQL = f"""
WITH p AS (SELECT *, {PING_TIME} AS ts, {category_case('vessel_type', 'broad')} AS cat FROM vessel_pings)
SELECT source_file, count(*)::BIGINT AS total_rows, count(DISTINCT mmsi)::BIGINT AS unique_vessels,
  {_broad_count('cargo')}, {_broad_count('tanker')}, {_broad_count('passenger')}, {_broad_count('fishing')},
  {_broad_count('tug')},
  {exact_half_even("sum(sog::DECIMAL(24,6)) * 1000000", "count(sog) * 1000000", 2)} AS avg_speed,
  round_even(max(sog) * 100, 0) / 100 AS max_speed,
  {exact_half_even("count(*) FILTER (WHERE sog < 0.5) * 100", "count(*)", 2)} AS stationary_pct,
  min(ts) AS first_time, max(ts) AS last_time
FROM p GROUP BY source_file
"""


def classify_vessel_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw type code with its standard and broad category and its row count."""
    return vessels.classify_codes(_pings(spark, root))


CLASSIFY_VESSEL_CODES_SQL = f"""
SELECT vessel_type, {category_case('vessel_type', 'standard')} AS standard,
  {category_case('vessel_type', 'broad')} AS broad, count(*)::BIGINT AS rows
FROM vessel_pings GROUP BY vessel_type
"""


# ---------------------------------------------------------------------------------------------------------------
# Daily series features


def vessel_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Daily feature table per location (moving averages, growth, volatility, ratios, trend, calendar), stored
    with one folder per location and returned from the store."""
    path = f"{new_work_dir(spark, 'vessel_features')}/features"
    write_feature_table(series.vessel_features(_daily(spark, root)), path)
    return spark.read.parquet(path).select(*series.VESSEL_FEATURE_COLUMNS)


def write_feature_table(features: DataFrame, path: str) -> None:
    """Store the feature table with one partition folder per location."""
    write_partitioned(features.repartition("location"), path, ["location"])


def _w(n: int) -> str:
    return f"OVER (PARTITION BY location ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


_ORDER = "OVER (PARTITION BY location ORDER BY date)"


def _growth(col: str, k: int) -> str:
    return f"100.0 * (({col} - lag({col}, {k}) {_ORDER}) / nullif(lag({col}, {k}) {_ORDER}, 0))"


def _full_std(col: str, n: int) -> str:
    return f"CASE WHEN count({col}) {_w(n)} = {n} THEN stddev_samp({col}) {_w(n)} END"


def _full_mean(col: str, n: int) -> str:
    return f"CASE WHEN count({col}) {_w(n)} = {n} THEN avg({col}) {_w(n)} END"


_ACTIVITY = "(0.4 * cargo_ships + 0.3 * tanker_ships + 0.2 * unique_ships + 0.1 * tug_ships)"

FEATURES_CTE = f"""
feat0 AS (SELECT *, {_ACTIVITY} AS activity_index FROM daily),
feat1 AS (
  SELECT location, date, unique_ships, cargo_ships, activity_index,
    avg(unique_ships) {_w(7)} AS ships_ma7, avg(unique_ships) {_w(14)} AS ships_ma14,
    avg(unique_ships) {_w(30)} AS ships_ma30,
    avg(cargo_ships) {_w(7)} AS cargo_ma7, avg(cargo_ships) {_w(14)} AS cargo_ma14,
    avg(cargo_ships) {_w(30)} AS cargo_ma30,
    avg(activity_index) {_w(7)} AS activity_ma7, avg(activity_index) {_w(14)} AS activity_ma14,
    avg(activity_index) {_w(30)} AS activity_ma30,
    {_growth('unique_ships', 7)} AS ships_wow_growth, {_growth('unique_ships', 30)} AS ships_mom_growth,
    {_growth('cargo_ships', 7)} AS cargo_wow_growth,
    {_full_std('unique_ships', 7)} AS ships_volatility_7d, {_full_std('unique_ships', 30)} AS ships_volatility_30d,
    coalesce(cargo_ships / nullif(unique_ships, 0), 0) AS cargo_ratio
  FROM feat0
),
features AS (
  SELECT *, coalesce(unique_ships / nullif(ships_ma30, 0), 1) AS activity_level,
    CASE WHEN ships_ma7 > ships_ma30 THEN 1 ELSE -1 END AS trend_7d,
    year(date)::INT AS year, month(date)::INT AS month, (isodow(date) - 1)::INT AS weekday
  FROM feat1
)"""

VESSEL_FEATURE_TABLE_SQL = f"""
WITH {CLEAN_PINGS_CTE}, {FEATURES_CTE}
SELECT * FROM features
"""


def forecasting_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready daily table (features plus target lags and full-frame rolling statistics, complete rows only),
    stored as the training table and returned from the store."""
    table = series.forecasting_table(series.vessel_features(_daily(spark, root)))
    path = f"{new_work_dir(spark, 'training_table')}/training"
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


FORECASTING_CTE = f"""
fc0 AS (
  SELECT *,
    lag(unique_ships, 1) {_ORDER} AS target_lag1, lag(unique_ships, 7) {_ORDER} AS target_lag7,
    lag(unique_ships, 14) {_ORDER} AS target_lag14, lag(unique_ships, 30) {_ORDER} AS target_lag30,
    {_full_mean('unique_ships', 7)} AS target_roll_mean7, {_full_mean('unique_ships', 14)} AS target_roll_mean14,
    {_full_mean('unique_ships', 30)} AS target_roll_mean30,
    {_full_std('unique_ships', 7)} AS target_roll_std7, {_full_std('unique_ships', 14)} AS target_roll_std14,
    {_full_std('unique_ships', 30)} AS target_roll_std30,
    quarter(date)::INT AS quarter, CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend
  FROM features
),
forecasting AS (
  SELECT * FROM fc0 WHERE COLUMNS(*) IS NOT NULL
)"""

FORECASTING_DATASET_SQL = f"""
WITH {CLEAN_PINGS_CTE}, {FEATURES_CTE}, {FORECASTING_CTE}
SELECT * FROM forecasting
"""


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """Trailing partial-frame means of daily unique vessels for 2, 3, 6, 7, 14 and 30 rows."""
    return series.moving_averages(_daily(spark, root))


MOVING_AVERAGES_SQL = f"""
WITH {CLEAN_PINGS_CTE}
SELECT location, date, avg(unique_ships) {_w(2)} AS ma2, avg(unique_ships) {_w(3)} AS ma3,
  avg(unique_ships) {_w(6)} AS ma6, avg(unique_ships) {_w(7)} AS ma7, avg(unique_ships) {_w(14)} AS ma14,
  avg(unique_ships) {_w(30)} AS ma30
FROM daily
"""


def percent_change_features(spark: SparkSession, root: str) -> DataFrame:
    """Row-over-row growth in percent of daily unique vessels over 1, 7 and 30 rows."""
    return series.percent_changes(_daily(spark, root))


PERCENT_CHANGE_FEATURES_SQL = f"""
WITH {CLEAN_PINGS_CTE}
SELECT location, date, {_growth('unique_ships', 1)} AS pct_1, {_growth('unique_ships', 7)} AS pct_7,
  {_growth('unique_ships', 30)} AS pct_30
FROM daily
"""


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Rolling sample deviation of daily unique vessels over 7 and 30 rows, full and partial frames."""
    return series.rolling_volatility(_daily(spark, root))


ROLLING_VOLATILITY_SQL = f"""
WITH {CLEAN_PINGS_CTE}
SELECT location, date, {_full_std('unique_ships', 7)} AS vol7_full, {_full_std('unique_ships', 30)} AS vol30_full,
  stddev_samp(unique_ships) {_w(7)} AS vol7_partial, stddev_samp(unique_ships) {_w(30)} AS vol30_partial
FROM daily
"""


def monthly_vessel_features(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means of daily counts and derived daily features per location."""
    return series.monthly_vessel_features(_daily(spark, root))


MONTHLY_VESSEL_FEATURES_SQL = f"""
WITH {CLEAN_PINGS_CTE},
m AS (
  SELECT *, {_ACTIVITY} AS activity_index, coalesce(cargo_ships / nullif(unique_ships, 0), 0) AS cargo_ratio,
    stddev_samp(unique_ships) {_w(7)} AS volatility, avg(unique_ships) {_w(30)} AS ma30
  FROM daily
)
SELECT location, year(date)::INT AS year, month(date)::INT AS month, avg(unique_ships) AS avg_ships,
  avg(cargo_ships) AS avg_cargo_ships, avg(tanker_ships) AS avg_tanker_ships,
  avg(activity_index) AS avg_activity_index, avg(cargo_ratio) AS avg_cargo_ratio, avg(volatility) AS avg_volatility,
  avg(coalesce(unique_ships / nullif(ma30, 0), 1)) AS avg_activity_level
FROM m GROUP BY ALL
"""


def yearly_vessel_features(spark: SparkSession, root: str) -> DataFrame:
    """Yearly traffic statistics per location from daily counts."""
    return series.yearly_vessel_features(_daily(spark, root))


YEARLY_VESSEL_FEATURES_CTE = f"""
yearly_vessels AS (
  SELECT location, year(date)::INT AS year, count(*)::BIGINT AS days, avg(unique_ships) AS avg_daily_ships,
    sum(unique_ships)::BIGINT AS total_ship_days, stddev_samp(unique_ships) AS ships_std,
    avg(cargo_ships) AS avg_daily_cargo, sum(cargo_ships)::BIGINT AS total_cargo_days,
    avg(tanker_ships) AS avg_daily_tanker, sum(tanker_ships)::BIGINT AS total_tanker_days,
    avg({_ACTIVITY}) AS avg_activity_index, avg(coalesce(cargo_ships / nullif(unique_ships, 0), 0)) AS avg_cargo_ratio
  FROM daily GROUP BY ALL
)"""

YEARLY_VESSEL_FEATURES_SQL = f"""
WITH {CLEAN_PINGS_CTE}, {YEARLY_VESSEL_FEATURES_CTE}
SELECT * FROM yearly_vessels
"""


def traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline traffic figures per location over all observed days."""
    return series.traffic_summary(_daily(spark, root))


TRAFFIC_SUMMARY_SQL = f"""
WITH {CLEAN_PINGS_CTE}
SELECT location, count(*)::BIGINT AS days, min(date) AS first_date, max(date) AS last_date,
  round_even(avg(unique_ships) * 10, 0) / 10 AS avg_daily_ships, max(unique_ships) AS max_daily_ships,
  sum(cargo_ships)::BIGINT AS total_cargo, sum(tanker_ships)::BIGINT AS total_tanker,
  avg(100.0 * (cargo_ships + tanker_ships) / nullif(unique_ships, 0)) AS trade_share_pct
FROM daily GROUP BY location
"""


def recent_traffic_days(spark: SparkSession, root: str) -> DataFrame:
    """The newest 30 observed days of traffic per location."""
    return series.recent_days(_daily(spark, root), 30)


RECENT_TRAFFIC_DAYS_SQL = f"""
WITH {CLEAN_PINGS_CTE}
SELECT location, date, unique_ships, cargo_ships, tanker_ships FROM daily
QUALIFY row_number() OVER (PARTITION BY location ORDER BY date DESC) <= 30
"""


def linear_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares slope, intercept and R squared of daily unique vessels against day number."""
    return series.linear_trend(_daily(spark, root))


LINEAR_TREND_SQL = f"""
WITH {CLEAN_PINGS_CTE},
x AS (SELECT location, (date - DATE '2023-01-01')::DOUBLE AS x, unique_ships::DOUBLE AS y FROM daily)
SELECT location, count(*)::BIGINT AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
  CASE WHEN var_pop(x) > 0 THEN regr_r2(y, x) END AS r2
FROM x GROUP BY location
"""


# ---------------------------------------------------------------------------------------------------------------
# Reports over cleaned pings


def vessel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows, time range and distinct vessels of cleaned pings, with daily-count total, mean and median."""
    clean = _clean(spark, root)
    return vessels.coverage(clean, vessels.daily_vessel_counts(clean))


VESSEL_COVERAGE_SQL = f"""
WITH {CLEAN_PINGS_CTE},
a AS (SELECT location, count(*)::BIGINT AS pings, min(ts) AS first_ts, max(ts) AS last_ts,
        count(DISTINCT mmsi)::BIGINT AS vessels FROM clean GROUP BY location),
b AS (SELECT location, sum(unique_ships)::BIGINT AS total_vessel_days, avg(unique_ships) AS mean_daily,
        median(unique_ships)::DOUBLE AS median_daily FROM daily GROUP BY location)
SELECT a.*, b.total_vessel_days, b.mean_daily, b.median_daily FROM a LEFT JOIN b USING (location)
"""


def vessel_category_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of each location's distinct vessels seen in each category."""
    return vessels.category_shares(_clean(spark, root))


VESSEL_CATEGORY_SHARES_SQL = f"""
WITH {CLEAN_PINGS_CTE},
a AS (SELECT location, category, count(DISTINCT mmsi)::BIGINT AS vessels FROM clean GROUP BY ALL),
b AS (SELECT location, count(DISTINCT mmsi) AS n FROM clean GROUP BY ALL)
SELECT a.location, a.category, a.vessels, 100.0 * a.vessels / b.n AS pct FROM a JOIN b USING (location)
"""


def vessel_dwell_approx_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct vessels (HyperLogLog++, 1% relative deviation) and exact pings per location-month."""
    return vessels.monthly_approx_vessels(_clean(spark, root))


def hot_vessel_share(spark: SparkSession, root: str) -> DataFrame:
    """The ten vessels with the largest share of each location's cleaned pings, with their usual name."""
    return vessels.hot_vessels(_clean(spark, root), _pings(spark, root), 10)


HOT_VESSEL_SHARE_SQL = f"""
WITH {CLEAN_PINGS_CTE},
c AS (SELECT location, mmsi, count(*)::BIGINT AS pings FROM clean GROUP BY ALL),
t AS (SELECT location, sum(pings) AS total FROM c GROUP BY ALL),
top AS (
  SELECT c.*, 100.0 * c.pings / t.total AS share_pct,
    row_number() OVER (PARTITION BY c.location ORDER BY c.pings DESC, c.mmsi) AS rank
  FROM c JOIN t USING (location) QUALIFY rank <= 10
),
names AS (
  SELECT mmsi, vessel_name FROM (
    SELECT mmsi, vessel_name, row_number() OVER (PARTITION BY mmsi ORDER BY count(*) DESC, vessel_name) AS rn
    FROM vessel_pings WHERE vessel_name IS NOT NULL GROUP BY mmsi, vessel_name
  ) WHERE rn = 1
)
SELECT top.location, top.rank::INT AS rank, top.mmsi, top.pings, top.share_pct, names.vessel_name
FROM top LEFT JOIN names USING (mmsi)
"""


def vessel_visits(spark: SparkSession, root: str) -> DataFrame:
    """One row per vessel visit at a fenced location, from the cleaned pings.

    A visit is a run of a vessel's reports at one location whose consecutive reports are at most six hours apart;
    its dwell is end minus start in hours. These rows feed the arrival and dwell statistics.
    """
    return vessels.visits(_clean(spark, root))


VESSEL_VISITS_SQL = f"""
WITH {CLEAN_PINGS_CTE},
o AS (
  SELECT location, mmsi, ts,
    CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > {vessels.VISIT_GAP_HOURS * 3600}
         THEN 1 ELSE 0 END AS nv
  FROM clean WINDOW w AS (PARTITION BY location, mmsi ORDER BY ts)
),
s AS (SELECT *, sum(nv) OVER (PARTITION BY location, mmsi ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM o)
SELECT location, mmsi, min(ts) AS start, max(ts) AS "end", (epoch(max(ts)) - epoch(min(ts))) / 3600.0 AS dwell_hours,
  count(*)::BIGINT AS reports
FROM s GROUP BY location, mmsi, visit
"""


def mean_relative_scores(spark: SparkSession, root: str) -> DataFrame:
    """Yearly congestion (dwell) and activity (images, vessels, arrivals) of each port relative to its mean year."""
    clean = materialised(_clean(spark, root), "clean-pings")
    years = series.yearly_vessel_features(vessels.daily_vessel_counts(clean))
    summary = imagery.yearly_detection_summary(imagery.latest_annotations(read_table(spark, root, "annotations")))
    return vessels.mean_relative_scores(years, vessels.visits(clean), summary)


_MEAN = "OVER (PARTITION BY location)"

MEAN_RELATIVE_SCORES_SQL = f"""
WITH {CLEAN_PINGS_CTE}, {YEARLY_VESSEL_FEATURES_CTE}, {SUMMARY_CTE},
reports AS (
  SELECT location, mmsi, ts,
    CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > {vessels.VISIT_GAP_HOURS * 3600}
         THEN 1 ELSE 0 END AS nv
  FROM clean WINDOW w AS (PARTITION BY location, mmsi ORDER BY ts)
),
marked AS (SELECT *, sum(nv) OVER (PARTITION BY location, mmsi ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM reports),
stays AS (SELECT location, min(ts) AS t0, (epoch(max(ts)) - epoch(min(ts))) / 3600.0 AS dwell FROM marked GROUP BY location, mmsi, visit),
arrived AS (SELECT location, year(t0) AS year, count(*) AS visits, avg(dwell) AS dwell FROM stays GROUP BY ALL),
seen AS (SELECT location, year, sum(coalesce(total_ship, 0)) AS ships FROM summary GROUP BY ALL),
port_years AS (
  SELECT location, year, total_ship_days AS vessels, dwell, ships,
    coalesce(visits, 0) / dayofyear(make_date(year, 12, 31)) AS arrivals
  FROM yearly_vessels LEFT JOIN arrived USING (location, year) LEFT JOIN seen USING (location, year)
)
SELECT location, year, 100 * dwell / nullif(avg(dwell) {_MEAN}, 0) AS congestion_index,
  100 * (0.3 * ships / nullif(avg(ships) {_MEAN}, 0) + 0.4 * vessels / nullif(avg(vessels) {_MEAN}, 0)
         + 0.3 * arrivals / nullif(avg(arrivals) {_MEAN}, 0)) AS activity_score
FROM port_years
"""


def describe_pings(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of position, speed and course over all reports as received, markers for missing values included."""
    return describe_columns(_pings(spark, root), ["lat", "lon", "sog", "cog"]).withColumnRenamed("column", "measure")


DESCRIBE_PINGS_SQL = """
WITH v AS (
  SELECT measure, nullif(x, 'NaN'::DOUBLE) AS x FROM (
    SELECT unnest(['lat', 'lon', 'sog', 'cog']) AS measure, unnest([lat, lon, sog, cog]) AS x FROM vessel_pings
  )
)
SELECT measure, count(x)::BIGINT AS count, count(*) - count(x) AS missing, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v GROUP BY measure
"""
