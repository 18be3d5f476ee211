"""Imagery catalogue selection and object-store upload notices.

Upload notices carry a list of records; every record is one uploaded object, routed by its key. Scenes are
matched to site search boxes with a cell-based overlap join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.geometry import overlap_join

# Half-size in degrees of the search box around a site point.
SEARCH_BUFFER = 0.03
# Scenes of this collection need cloud cover below the limit and the clearest wins; the other takes the newest.
CLOUDY_COLLECTION = "sentinel-2-l2a"
AERIAL_COLLECTION = "naip"
CLOUD_LIMIT = 20.0
# Asset to download per collection.
COLLECTION_ASSET = {AERIAL_COLLECTION: "image", CLOUDY_COLLECTION: "visual"}

IMAGE_SUFFIXES = [".jpg", ".jpeg", ".png", ".tif", ".tiff"]

# Routing rules in order: (file type, action, triggers the pipeline, predicate on the lower-cased key).
def _routes(k: Column) -> list[tuple[str, str, bool, Column]]:
    image = None
    for s in IMAGE_SUFFIXES:
        image = k.endswith(s) if image is None else image | k.endswith(s)
    return [
        ("satellite_image", "detect", True, k.contains("satellite") & image),
        ("ais_data", "process_ais", True, k.contains("ais") & k.endswith(".csv")),
        ("model", "register_model", False, k.endswith(".pt")),
        ("features", "update_catalog", False, k.contains("features") & k.endswith(".csv")),
        ("results", "update_catalog", False, k.contains("detection") | k.contains("annotation")),
    ]


def search_boxes(sites: DataFrame) -> DataFrame:
    """Search rectangle and collection per site: aerial imagery for US retail sites, satellite otherwise."""
    collection = F.when(
        (F.upper("country") == "US") & (F.col("category") == "retail"), F.lit(AERIAL_COLLECTION)
    ).otherwise(F.lit(CLOUDY_COLLECTION))
    return sites.select(
        "location",
        (F.col("lon") - SEARCH_BUFFER).alias("min_lon"),
        (F.col("lat") - SEARCH_BUFFER).alias("min_lat"),
        (F.col("lon") + SEARCH_BUFFER).alias("max_lon"),
        (F.col("lat") + SEARCH_BUFFER).alias("max_lat"),
        collection.alias("collection"),
    )


def scenes_meeting_sites(scenes: DataFrame, boxes: DataFrame) -> DataFrame:
    """(site, scene) pairs whose footprint meets the site box, with the scene year."""
    b = boxes.select(
        "location", F.col("collection").alias("site_collection"),
        *[F.col(c).alias(f"b_{c}") for c in ("min_lon", "min_lat", "max_lon", "max_lat")],
    )
    s = scenes.select(
        "scene_id", "collection", "acquired_at", "cloud_cover", "assets",
        *[F.col(c).alias(f"s_{c}") for c in ("min_lon", "min_lat", "max_lon", "max_lat")],
    )
    return overlap_join(s, b, "s_", "b_").select(
        "location", "site_collection", "scene_id", "collection", "acquired_at", "cloud_cover", "assets",
        F.year("acquired_at").alias("year"),
    )


def best_scenes(pairs: DataFrame) -> DataFrame:
    """Per site and year, the scene to download, with its asset URL; no row when that scene lacks the asset."""
    ok = pairs.where(
        (F.col("collection") == F.col("site_collection"))
        & ((F.col("collection") != CLOUDY_COLLECTION) | (F.col("cloud_cover") < CLOUD_LIMIT))
    )
    rank = F.when(F.col("collection") == CLOUDY_COLLECTION, F.col("cloud_cover")).otherwise(
        -F.unix_micros("acquired_at").cast("double")
    )
    g = ok.groupBy("location", "year").agg(
        F.min_by(
            F.struct("scene_id", "collection", "cloud_cover", "assets"), F.struct(rank.alias("r"), F.col("scene_id"))
        ).alias("best")
    )
    asset_name = F.when(F.col("best.collection") == AERIAL_COLLECTION, F.lit(COLLECTION_ASSET[AERIAL_COLLECTION])).otherwise(
        F.lit(COLLECTION_ASSET[CLOUDY_COLLECTION])
    )
    out = g.select(
        "location", "year", "best.scene_id", "best.collection", "best.cloud_cover",
        F.try_element_at(F.col("best.assets"), asset_name).alias("asset_url"),
    )
    return out.where(F.col("asset_url").isNotNull())


def coverage(pairs: DataFrame) -> DataFrame:
    """Scenes meeting each site per year and collection, with cloud statistics."""
    return pairs.groupBy("location", "year", "collection").agg(
        F.count(F.lit(1)).alias("scenes"),
        F.min("cloud_cover").alias("min_cloud"),
        F.avg("cloud_cover").alias("mean_cloud"),
        F.count_if(F.col("cloud_cover") < CLOUD_LIMIT).alias("clear"),
    )


ROUTED_COLUMNS = [
    "event_id", "record_no", "bucket", "key", "size", "event_time", "file_type", "action", "trigger", "location",
]


def route_records(events: DataFrame) -> DataFrame:
    """One row per uploaded object of every notice, with decoded key and its routing."""
    e = events.select("event_id", "received_at", F.posexplode("Records").alias("record_no", "r"))
    raw_key = F.col("r.s3.object.key")
    key = F.coalesce(F.try_url_decode(raw_key), raw_key)
    e = e.select(
        "event_id",
        "received_at",
        F.col("record_no").cast("int").alias("record_no"),
        F.col("r.s3.bucket.name").alias("bucket"),
        key.alias("key"),
        F.coalesce(F.col("r.s3.object.size"), F.lit(0)).cast("bigint").alias("size"),
        F.col("r.eventTime").alias("event_time"),
    )
    k = F.lower(F.col("key"))
    file_type, action, trigger = F.lit("unknown"), F.lit("logged"), F.lit(False)
    for name, act, trig, pred in reversed(_routes(k)):
        file_type = F.when(pred, F.lit(name)).otherwise(file_type)
        action = F.when(pred, F.lit(act)).otherwise(action)
        trigger = F.when(pred, F.lit(trig)).otherwise(trigger)
    segments = F.split(F.col("key"), "/")
    at = F.array_position(F.split(k, "/"), "satellite")
    location = F.when((file_type == "satellite_image") & (at > 0), F.try_element_at(segments, (at + 1).cast("int")))
    year_segment = F.when(
        (file_type == "satellite_image") & (at > 0), F.try_element_at(segments, (at + 2).cast("int"))
    )
    return e.withColumns(
        {"file_type": file_type, "action": action, "trigger": trigger, "location": location, "_year_segment": year_segment}
    )


def first_deliveries(routed: DataFrame) -> DataFrame:
    """Routed objects with re-deliveries removed: one row per (bucket, key, event_time), smallest event_id."""
    payload = F.struct(*[c for c in routed.columns if c not in ("bucket", "key", "event_time")])
    return routed.groupBy("bucket", "key", "event_time").agg(
        F.min_by(payload, F.col("event_id")).alias("p")
    ).select("bucket", "key", "event_time", "p.*")


def upload_inventory(routed: DataFrame) -> DataFrame:
    d = first_deliveries(routed)
    return d.groupBy("file_type", F.substring("event_time", 1, 4).try_cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").cast("bigint").alias("bytes")
    )


def pending_images(routed: DataFrame, sites: DataFrame, first_year: int = 2017, last_year: int = 2024) -> DataFrame:
    """Expected site-years without an image upload of positive size."""
    expected = sites.select("location", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    present = routed.where(
        (F.col("file_type") == "satellite_image") & (F.col("size") > 0) & F.col("location").isNotNull()
    ).select("location", F.col("_year_segment").try_cast("int").alias("year"))
    return expected.join(present, ["location", "year"], "left_anti")


# Daily ping files are named AIS_<year>_<month>_<day> with a .csv or .zip suffix (any case); a day's file counts as
# complete only when it is larger than 10 MiB.
DAILY_PING_FILE = r"(?i)(^|/)AIS_(\d{4}_\d{2}_\d{2})\.(csv|zip)$"
DAILY_PING_MIN_BYTES = 10 * 1024 * 1024


def pending_ping_days(routed: DataFrame) -> DataFrame:
    """Days between the first and the last daily ping file named in the notices whose file is missing or undersized.

    Notices are reduced to one row per named day (files, largest size) with a map-side combined aggregate; the
    calendar is generated from that day range, so its size follows the span of days, not the notice count.
    """
    day = F.try_to_timestamp(F.regexp_extract("key", DAILY_PING_FILE, 2), F.lit("yyyy_MM_dd")).cast("date")
    named = (
        routed.select(day.alias("date"), "size")
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("files"), F.max("size").alias("largest_bytes"))
    )
    span = named.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    j = calendar.join(named, "date", "left")
    status = (
        F.when(F.col("files").isNull(), F.lit("missing"))
        .when(F.coalesce(F.col("largest_bytes"), F.lit(0)) <= DAILY_PING_MIN_BYTES, F.lit("undersized"))
    )
    return j.select(
        "date",
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        F.col("largest_bytes").cast("bigint").alias("largest_bytes"),
        status.alias("status"),
    ).where(F.col("status").isNotNull())


@dataclass(frozen=True)
class AlertRule:
    """One threshold rule over tumbling windows of ``window``: ``stat`` (count, sum, avg or max) of ``column``
    (unused by count) alerts when it exceeds ``threshold``, or also when it equals it if ``inclusive``."""

    metric: str
    stat: str
    column: str | None
    window: str
    threshold: float
    inclusive: bool


# Alert rules over the upload stream: more than 10 uploads (10 included) or more than 5e9 bytes in 300 seconds.
UPLOAD_ALERT_RULES = [
    AlertRule("uploads", "count", None, "300 seconds", 10.0, True),
    AlertRule("bytes", "sum", "size", "300 seconds", 5e9, False),
]

_STATS = {"count": lambda c: F.count(F.lit(1)), "sum": F.sum, "avg": F.avg, "max": F.max}


def threshold_alerts(events: DataFrame, time_col: str, rules: list[AlertRule], ended_after=None) -> DataFrame:
    """Alert rows (window_start, metric, value) of every window that passes a rule; a window without rows never
    alerts. Rules sharing a window length are evaluated by one aggregation and one explode, so on a stream with a
    watermark each window emits its alerts once, when it closes. ``ended_after`` keeps only windows ending later."""
    by_window: dict[str, list[AlertRule]] = {}
    for rule in rules:
        by_window.setdefault(rule.window, []).append(rule)
    out = None
    for window, group in by_window.items():
        agg = events.groupBy(F.window(time_col, window)).agg(
            *[_STATS[r.stat](F.col(r.column) if r.column else None).alias(f"_v{i}") for i, r in enumerate(group)]
        )
        if ended_after is not None:
            agg = agg.where(F.col("window.end") > ended_after)
        checks = []
        for i, r in enumerate(group):
            value = F.col(f"_v{i}").cast("double")
            passed = value >= r.threshold if r.inclusive else value > r.threshold
            checks.append(F.struct(F.lit(r.metric).alias("metric"), value.alias("value"), passed.alias("passed")))
        part = (
            agg.select(F.col("window.start").alias("window_start"), F.explode(F.array(*checks)).alias("c"))
            .where(F.col("c.passed"))
            .select("window_start", "c.metric", "c.value")
        )
        out = part if out is None else out.unionByName(part)
    return out


def upload_rate_alerts(routed: DataFrame) -> DataFrame:
    """Upload alerts over routed notices by arrival time."""
    return threshold_alerts(routed, "received_at", UPLOAD_ALERT_RULES)
