"""Vessel position reports: validation, geofencing, de-duplication and distinct-vessel counts.

The pings table is the largest input. Every step here is either a narrow projection, an aggregate with
map-side combining, or an equi-join against the (small, size-checked) fence table, so the plan has one wide
shuffle for de-duplication and one much smaller one for the per-day counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.codes import CATEGORIES, vessel_category
from sitepulse.functions.joins import broadcast_if_small
from sitepulse.functions.numeric import exact_ratio_half_even, round_half_even
from sitepulse.session import materialised

PING_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Fence cells: fences are indexed on a grid of this many degrees so the fence test is an equi-join.
FENCE_CELL_DEGREES = 1.0
# Largest fence-cell table that is broadcast; beyond it the join shuffles both sides on the cell.
FENCE_BROADCAST_ROWS = 200_000


def parse_ping_time(raw: str = "base_date_time"):
    """Report time written exactly yyyy-MM-ddTHH:mm:ss after trimming, else NULL (impossible dates included)."""
    return F.try_to_timestamp(F.trim(F.col(raw)), F.lit(PING_TIME_FORMAT))


def with_ping_time(pings: DataFrame) -> DataFrame:
    return pings.withColumn("ts", parse_ping_time())


def quarantine_reason() -> F.Column:
    """First failing validation check of a ping row (expects a parsed ``ts``), NULL when the row passes."""
    return (
        F.when(F.col("ts").isNull(), F.lit("bad_time"))
        .when(F.col("mmsi").isNull(), F.lit("missing_id"))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("missing_position"))
        .when(
            ~F.col("lat").between(-90.0, 90.0) | ~F.col("lon").between(-180.0, 180.0),
            F.lit("unavailable_position"),
        )
    )


def quarantine_pings(pings: DataFrame) -> DataFrame:
    """Rows failing validation, with the first failing check as ``reason``; passing rows are absent."""
    return (
        with_ping_time(pings)
        .withColumn("reason", quarantine_reason())
        .where(F.col("reason").isNotNull())
        .select("source_file", "row_no", "mmsi", F.col("base_date_time").alias("raw_time"), "reason")
    )


def valid_pings(pings: DataFrame) -> DataFrame:
    """Pings with a parsed time, an id and a position (the fence test removes out-of-range markers)."""
    return with_ping_time(pings).where(
        F.col("ts").isNotNull() & F.col("mmsi").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )


def port_fences(sites: DataFrame) -> DataFrame:
    """Fence rectangles of the sites that have one."""
    return sites.where(
        F.col("fence_min_lat").isNotNull()
        & F.col("fence_max_lat").isNotNull()
        & F.col("fence_min_lon").isNotNull()
        & F.col("fence_max_lon").isNotNull()
    ).select(
        "location",
        F.col("fence_min_lat").alias("min_lat"),
        F.col("fence_max_lat").alias("max_lat"),
        F.col("fence_min_lon").alias("min_lon"),
        F.col("fence_max_lon").alias("max_lon"),
    )


def _cell(c: F.Column, size: float) -> F.Column:
    return F.floor(c / F.lit(size)).cast("bigint")


def fence_cells(fences: DataFrame, cell_degrees: float = FENCE_CELL_DEGREES) -> DataFrame:
    """One row per (grid cell, fence) for every cell a fence rectangle touches."""
    return (
        fences.withColumn(
            "cell_lat", F.explode(F.sequence(_cell(F.col("min_lat"), cell_degrees), _cell(F.col("max_lat"), cell_degrees)))
        )
        .withColumn(
            "cell_lon", F.explode(F.sequence(_cell(F.col("min_lon"), cell_degrees), _cell(F.col("max_lon"), cell_degrees)))
        )
    )


def assign_fences(pings: DataFrame, fences: DataFrame, cell_degrees: float = FENCE_CELL_DEGREES) -> DataFrame:
    """Tag each ping with every fence that holds it, all four edges inclusive; pings in no fence drop out.

    A ping falls in exactly one grid cell, so joining on the cell and then testing the rectangle yields each
    (ping, fence) pair once. The fence-cell table is broadcast only after its row count is checked. Pings are
    first limited to the envelope of all fences, a plain range predicate that reaches the Parquet scan, so row
    groups far from every fence are skipped by their statistics instead of being read and joined.
    """
    cells = materialised(fence_cells(fences, cell_degrees), "fence-cells")
    n_cells = cells.count()
    right = F.broadcast(cells) if n_cells <= FENCE_BROADCAST_ROWS else cells
    lo_lat, hi_lat, lo_lon, hi_lon = cells.agg(
        F.min("min_lat"), F.max("max_lat"), F.min("min_lon"), F.max("max_lon")
    ).first()
    if lo_lat is None:
        pings = pings.where(F.lit(False))
    else:
        pings = pings.where(F.col("lat").between(lo_lat, hi_lat) & F.col("lon").between(lo_lon, hi_lon))
    p = pings.withColumn("cell_lat", _cell(F.col("lat"), cell_degrees)).withColumn(
        "cell_lon", _cell(F.col("lon"), cell_degrees)
    )
    f = right.select(
        "cell_lat",
        "cell_lon",
        "location",
        F.col("min_lat").alias("_f_min_lat"),
        F.col("max_lat").alias("_f_max_lat"),
        F.col("min_lon").alias("_f_min_lon"),
        F.col("max_lon").alias("_f_max_lon"),
    )
    joined = p.join(f, ["cell_lat", "cell_lon"], "inner").where(
        F.col("lat").between(F.col("_f_min_lat"), F.col("_f_max_lat"))
        & F.col("lon").between(F.col("_f_min_lon"), F.col("_f_max_lon"))
    )
    return joined.drop("cell_lat", "cell_lon", "_f_min_lat", "_f_max_lat", "_f_min_lon", "_f_max_lon")


def in_any_fence(pings: DataFrame, fences: DataFrame, cell_degrees: float = FENCE_CELL_DEGREES) -> DataFrame:
    """The pings that at least one fence holds, each once, edges inclusive."""
    held = (
        (_cell(F.col("lat"), cell_degrees) == F.col("cell_lat"))
        & (_cell(F.col("lon"), cell_degrees) == F.col("cell_lon"))
        & F.col("lat").between(F.col("min_lat"), F.col("max_lat"))
        & F.col("lon").between(F.col("min_lon"), F.col("max_lon"))
    )
    return pings.join(fence_cells(fences, cell_degrees), held, "left_semi")


CLEAN_PING_COLUMNS = [
    "location",
    "mmsi",
    "ts",
    "minute",
    "date",
    "lat",
    "lon",
    "sog",
    "cog",
    "category",
    "source_file",
    "row_no",
]


def clean_pings(
    pings: DataFrame, sites: DataFrame, code_table: str = "standard", columns: list[str] | None = None
) -> DataFrame:
    """Validated, fenced pings, one per (location, mmsi, minute): the first by source_file, then row_no.

    The first row is chosen with ``min`` over a struct led by the order keys, an aggregate that combines
    map-side, so repeated reports of one minute shrink before the shuffle. ``columns`` limits the output (and so
    the struct carried through the shuffle) to what the caller needs; location, mmsi, minute, date and
    category are always present.
    """
    wanted = CLEAN_PING_COLUMNS if columns is None else columns
    carried = [c for c in ("lat", "lon", "sog", "cog") if c in wanted]
    fenced = assign_fences(valid_pings(pings), port_fences(sites))
    fenced = fenced.withColumn("minute", F.date_trunc("minute", F.col("ts")))
    first = fenced.groupBy("location", "mmsi", "minute").agg(
        F.min(F.struct("source_file", "row_no", "ts", F.col("vessel_type"), *carried)).alias("first")
    )
    out = {
        "location": F.col("location"),
        "mmsi": F.col("mmsi"),
        "ts": F.col("first.ts"),
        "minute": F.col("minute"),
        "date": F.to_date(F.col("first.ts")),
        **{c: F.col(f"first.{c}") for c in carried},
        "category": vessel_category(F.col("first.vessel_type"), code_table),
        "source_file": F.col("first.source_file"),
        "row_no": F.col("first.row_no"),
    }
    keep = [c for c in CLEAN_PING_COLUMNS if c in out and (c in wanted or c in {"location", "mmsi", "minute", "date", "category"})]
    return first.select(*[out[c].alias(c) for c in keep])


def daily_counts_from_pings(pings: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily distinct-vessel counts straight from raw pings, carrying only what the counts need."""
    return daily_vessel_counts(clean_pings(pings, sites, columns=["ts"]))


DAILY_COUNT_COLUMNS = [
    "location",
    "date",
    "unique_ships",
    "cargo_ships",
    "tanker_ships",
    "passenger_ships",
    "fishing_ships",
    "tug_ships",
]


def daily_vessel_counts(clean: DataFrame) -> DataFrame:
    """Distinct vessels per (location, date), overall and per category (0 when none).

    Two-level aggregate: first one row per vessel-day with a flag per category, then sums per day. This avoids
    the row expansion Spark uses for several distinct counts in one aggregate.
    """
    per_vessel = clean.groupBy("location", "date", "mmsi").agg(
        *[F.max(F.when(F.col("category") == c, 1).otherwise(0)).alias(c) for c in CATEGORIES]
    )
    return per_vessel.groupBy("location", "date").agg(
        F.count(F.lit(1)).alias("unique_ships"),
        *[F.sum(c).cast("bigint").alias(f"{c}_ships") for c in CATEGORIES],
    )


def ping_file_profile(pings: DataFrame) -> DataFrame:
    """Per source file: row count, distinct vessels overall and per broad category, speed profile, time range.

    No fence and no de-duplication: this is what an upload of one provider file looks like. Distinct counts use
    a vessel-level aggregate first, so the file-level aggregate only sums.
    """
    p = pings.withColumn("ts", parse_ping_time()).withColumn("category", vessel_category("vessel_type", "broad"))
    per_vessel = p.groupBy("source_file", "mmsi").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("sog").try_cast("decimal(24,6)")).alias("sog_sum"),
        F.count("sog").alias("sog_n"),
        F.max("sog").alias("sog_max"),
        F.count_if(F.col("sog") < 0.5).alias("still"),
        F.min("ts").alias("t0"),
        F.max("ts").alias("t1"),
        *[F.max(F.when(F.col("category") == c, 1).otherwise(0)).alias(c) for c in CATEGORIES],
    )
    has_id = F.col("mmsi").isNotNull()
    agg = per_vessel.groupBy("source_file").agg(
        F.sum("n").alias("total_rows"),
        F.count("mmsi").alias("unique_vessels"),
        *[F.coalesce(F.sum(F.when(has_id, F.col(c))), F.lit(0)).cast("bigint").alias(f"{c}_vessels") for c in CATEGORIES],
        exact_ratio_half_even(F.sum("sog_sum") * F.lit(10**6), F.sum("sog_n") * F.lit(10**6), 2).alias("avg_speed"),
        F.max("sog_max").alias("max_speed"),
        exact_ratio_half_even(F.sum("still") * F.lit(100), F.sum("n"), 2).alias("stationary_pct"),
        F.min("t0").alias("first_time"),
        F.max("t1").alias("last_time"),
    )
    return agg.select(
        "source_file",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        "unique_vessels",
        *[f"{c}_vessels" for c in CATEGORIES],
        "avg_speed",
        round_half_even("max_speed", 2).alias("max_speed"),
        "stationary_pct",
        "first_time",
        "last_time",
    )


def classify_codes(pings: DataFrame) -> DataFrame:
    """Every distinct raw type code with its category under both code tables and its row count."""
    return (
        pings.groupBy("vessel_type")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "vessel_type",
            vessel_category("vessel_type", "standard").alias("standard"),
            vessel_category("vessel_type", "broad").alias("broad"),
            "rows",
        )
    )


def category_shares(clean: DataFrame) -> DataFrame:
    """Share of a location's distinct vessels seen in each category (a vessel may count in several)."""
    per_cat = (
        clean.select("location", "category", "mmsi")
        .distinct()
        .groupBy("location", "category")
        .agg(F.count(F.lit(1)).alias("vessels"))
    )
    per_loc = (
        clean.select("location", "mmsi").distinct().groupBy("location").agg(F.count(F.lit(1)).alias("_all"))
    )
    return per_cat.join(per_loc, "location").select(
        "location", "category", "vessels", (F.lit(100.0) * F.col("vessels") / F.col("_all")).alias("pct")
    )


def monthly_approx_vessels(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vessels (HyperLogLog++) and exact ping count per location and month."""
    return clean.groupBy(
        "location", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(
        F.approx_count_distinct("mmsi", rsd).cast("bigint").alias("approx_vessels"),
        F.count(F.lit(1)).alias("pings"),
    )


def hot_vessels(clean: DataFrame, raw_pings: DataFrame, k: int = 10) -> DataFrame:
    """Per location the ``k`` vessels with most cleaned pings, their share, and their most used name.

    The per-vessel counts are a two-level aggregate; only the top-k ids are looked up in the raw table, through a
    broadcast semi-join whose size is bounded by k times the number of locations.
    """
    from pyspark.sql import Window

    counts = clean.groupBy("location", "mmsi").agg(F.count(F.lit(1)).alias("pings"))
    w = Window.partitionBy("location").orderBy(F.desc("pings"), F.asc("mmsi"))
    totals = counts.groupBy("location").agg(F.sum("pings").alias("_rows"))
    top = materialised(
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .join(broadcast_if_small(totals), "location")
        .withColumn("share_pct", F.lit(100.0) * F.col("pings") / F.col("_rows")),
        "top-vessels",
    )
    ids = top.select("mmsi").distinct()
    names = (
        raw_pings.where(F.col("vessel_name").isNotNull())
        .join(broadcast_if_small(ids), "mmsi", "left_semi")
        .groupBy("mmsi", "vessel_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("mmsi")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("vessel_name").alias("name"))).alias("best"))
        .select("mmsi", F.col("best.name").alias("vessel_name"))
    )
    return top.join(names, "mmsi", "left").select(
        "location", F.col("rank").cast("int").alias("rank"), "mmsi", "pings", "share_pct", "vessel_name"
    )


def coverage(clean: DataFrame, daily: DataFrame) -> DataFrame:
    """Rows, time range and distinct vessels of cleaned pings, with daily-count total, mean and median."""
    pings_part = (
        clean.groupBy("location", "mmsi")
        .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("t0"), F.max("ts").alias("t1"))
        .groupBy("location")
        .agg(
            F.sum("n").cast("bigint").alias("pings"),
            F.min("t0").alias("first_ts"),
            F.max("t1").alias("last_ts"),
            F.count(F.lit(1)).alias("vessels"),
        )
    )
    daily_part = daily.groupBy("location").agg(
        F.sum("unique_ships").cast("bigint").alias("total_vessel_days"),
        F.avg("unique_ships").alias("mean_daily"),
        F.median("unique_ships").cast("double").alias("median_daily"),
    )
    return pings_part.join(daily_part, "location", "left")


# A vessel's reports at one location belong to the same visit while consecutive reports are at most this far apart.
VISIT_GAP_HOURS = 6


def visits(clean: DataFrame, gap_hours: int = VISIT_GAP_HOURS) -> DataFrame:
    """Visits of each vessel at each location: runs of reports with gaps of at most ``gap_hours``.

    One row per visit: location, mmsi, start, end, dwell_hours and the number of cleaned reports in it.

    Reports are first reduced to one row per vessel and hour (first and last report of the hour), which is exact
    for gaps longer than an hour and bounds every vessel's window partition by the hours it was seen, however many
    reports a hot vessel sends.
    """
    from pyspark.sql import Window

    hours = clean.groupBy("location", "mmsi", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.min("ts").alias("t0"), F.max("ts").alias("t1"), F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("location", "mmsi").orderBy("hour")
    gap = F.col("t0").cast("long") - F.lag("t1").over(w).cast("long")
    new_visit = F.when(gap.isNull() | (gap > gap_hours * 3600), 1).otherwise(0)
    v = hours.withColumn("_new", new_visit).withColumn(
        "visit", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    per_visit = v.groupBy("location", "mmsi", "visit").agg(
        F.min("t0").alias("start"), F.max("t1").alias("end"), F.sum("n").cast("bigint").alias("reports")
    )
    return per_visit.select(
        "location", "mmsi", "start", "end",
        ((F.col("end").cast("long") - F.col("start").cast("long")) / 3600.0).alias("dwell_hours"),
        "reports",
    )


def mean_relative_scores(years: DataFrame, visit_rows: DataFrame, image_years: DataFrame) -> DataFrame:
    """Yearly congestion and activity of each port relative to its own mean year, 100 being the mean.

    Congestion is the mean dwell of the visits that start in the year. Activity weighs the ships seen in images (0.3), the
    vessels reported (0.4) and the arrivals per day (0.3), and is NULL when one of them is missing. ``image_years`` may hold
    several data sets per site and year, which are summed.
    """
    from pyspark.sql import Window

    arrived = visit_rows.groupBy("location", F.year("start").alias("year")).agg(
        F.count(F.lit(1)).alias("visits"), F.avg("dwell_hours").alias("dwell")
    )
    images = image_years.groupBy("location", "year").agg(F.sum(F.coalesce("total_ship", F.lit(0))).alias("ships"))
    rows = years.join(arrived, ["location", "year"], "left").join(images, ["location", "year"], "left")
    days = F.dayofyear(F.make_date("year", F.lit(12), F.lit(31)))
    rows = rows.withColumn("arrivals", F.coalesce("visits", F.lit(0)) / days)
    port = Window.partitionBy("location")
    rel = lambda c: F.try_divide(F.col(c).cast("double"), F.avg(c).over(port))
    return rows.select(
        "location", "year",
        (100 * rel("dwell")).alias("congestion_index"),
        (100 * (0.3 * rel("ships") + 0.4 * rel("total_ship_days") + 0.3 * rel("arrivals"))).alias("activity_score"),
    )
