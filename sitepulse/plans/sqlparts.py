"""SQL fragments shared by the reference SQL of several jobs (DuckDB dialect).

They are built from the same code tables as the Spark expressions so that both sides state one rule.
"""

from sitepulse.functions.codes import CODE_TABLES


def category_case(code_expr: str, table: str = "standard") -> str:
    d = f"try_cast(trim({code_expr}) AS DOUBLE)"
    parts = [f"WHEN {d} IS NULL THEN 'unknown'"]
    for name, lo, hi in CODE_TABLES[table]:
        parts.append(f"WHEN {d} >= {lo} AND {d} < {hi + 1} THEN '{name}'")
    return "CASE " + " ".join(parts) + " ELSE 'other' END"


PING_TIME = (
    "CASE WHEN regexp_full_match(trim(base_date_time), '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(trim(base_date_time), '%Y-%m-%dT%H:%M:%S') END"
)

CLEAN_PINGS_CTE = f"""
p AS (SELECT *, {PING_TIME} AS ts FROM vessel_pings),
v AS (SELECT * FROM p WHERE ts IS NOT NULL AND mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
f AS (
  SELECT v.*, s.location FROM v JOIN sites s
    ON v.lat BETWEEN s.fence_min_lat AND s.fence_max_lat AND v.lon BETWEEN s.fence_min_lon AND s.fence_max_lon
),
r AS (
  SELECT *, date_trunc('minute', ts) AS minute,
    row_number() OVER (PARTITION BY location, mmsi, date_trunc('minute', ts) ORDER BY source_file, row_no) AS rn
  FROM f
),
clean AS (
  SELECT location, mmsi, ts, minute, CAST(ts AS DATE) AS date, lat, lon, sog, cog,
    {category_case('vessel_type')} AS category, source_file, row_no
  FROM r WHERE rn = 1
),
daily AS (
  SELECT location, date, count(DISTINCT mmsi)::BIGINT AS unique_ships,
    count(DISTINCT CASE WHEN category = 'cargo' THEN mmsi END)::BIGINT AS cargo_ships,
    count(DISTINCT CASE WHEN category = 'tanker' THEN mmsi END)::BIGINT AS tanker_ships,
    count(DISTINCT CASE WHEN category = 'passenger' THEN mmsi END)::BIGINT AS passenger_ships,
    count(DISTINCT CASE WHEN category = 'fishing' THEN mmsi END)::BIGINT AS fishing_ships,
    count(DISTINCT CASE WHEN category = 'tug' THEN mmsi END)::BIGINT AS tug_ships
  FROM clean GROUP BY location, date
)"""


def exact_half_even(numerator: str, denominator: str, places: int) -> str:
    """numerator / denominator (exact integers) rounded half to even at ``places`` decimals, in integer arithmetic."""
    p = f"(abs({numerator})::HUGEINT * {10 ** places})"
    q = f"({denominator})::HUGEINT"
    d = f"({p} // {q})"
    r = f"({p} - {d} * {q})"
    up = f"(CASE WHEN 2 * {r} > {q} THEN 1 WHEN 2 * {r} = {q} AND {d} % 2 = 1 THEN 1 ELSE 0 END)"
    mag = f"(({d} + {up})::DOUBLE / {10.0 ** places})"
    return f"(CASE WHEN {q} = 0 THEN NULL WHEN {numerator} < 0 THEN -{mag} ELSE {mag} END)"
