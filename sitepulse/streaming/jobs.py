"""Structured Streaming forms of the file-arrival jobs.

Every job reads a file stream, keeps its progress in a checkpoint folder, and writes through ``foreachBatch``
sinks that are idempotent: a replayed micro-batch either finds its rows already present (anti-join on the
output key) or rewrites exactly the partitions it owns (dynamic partition overwrite). A restart therefore
neither loses nor repeats output.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.numeric import round_half_even
from sitepulse.operators import catalog, imagery, vessels
from sitepulse.session import materialised
from sitepulse.sources.sinks import write_partitioned


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def _append_new(
    batch: DataFrame,
    path: str,
    keys: list[str],
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    range_by: str | None = None,
    rank: str | None = None,
) -> None:
    """Append rows whose key is not yet stored; a replayed batch adds nothing twice.

    With ``rank``, a stored row holds back only rows of the same or a larger rank; readers take the smallest per key.

    With ``range_by`` (a key column), the stored rows are first limited to the batch's [min, max] of that column:
    any stored row with a matching key lies in that range, and the range filter is pushed into the Parquet scan,
    whose file and row-group statistics skip data from other periods.
    """
    spark = batch.sparkSession
    if _exists(spark, path):
        # The batch's own schema: a folder may hold no file yet.
        stored = spark.read.schema(batch.schema).format(fmt).load(path)
        if range_by:
            lo, hi = batch.agg(F.min(range_by), F.max(range_by)).first()
            if lo is None:
                stored = stored.where(F.lit(False))
            else:
                stored = stored.where(F.col(range_by).between(F.lit(lo), F.lit(hi)))
        seen = stored.select(*[F.col(k).alias(f"_seen_{k}") for k in [*keys, *([rank] if rank else [])]])
        held = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_seen_{k}")) for k in keys])
        batch = batch.join(seen, held & (F.col(f"_seen_{rank}") <= F.col(rank)) if rank else held, "left_anti")
    if range_by:
        batch = batch.sortWithinPartitions(range_by)
    writer = batch.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def run_stream(stream: DataFrame, batch_fn, checkpoint: str, available_now: bool = True):
    """Start a foreachBatch query; with ``available_now`` it processes what has arrived and stops."""
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------------------------------------------
# Upload routing


def route_files(events: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Route every arriving upload notice and log each object once, partitioned by file type.

    Re-deliveries (same bucket, key and event time) are dropped, and the smallest event_id counts: a later notice is
    logged only if its event_id is smaller than the logged one, and ``routed_log`` reads one row per object. The log is partitioned by file type and sorted by event time
    within its files, so each batch's check reads only the files overlapping the batch's event-time range.
    """
    routed = catalog.route_records(events)

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        first = catalog.first_deliveries(batch).select(
            "event_id", "bucket", "key", "size", "event_time", "file_type", "action", "trigger", "location",
        ).persist()
        try:
            _append_new(first, out, ["bucket", "key", "event_time"], ["file_type"], range_by="event_time", rank="event_id")
        finally:
            first.unpersist()

    return run_stream(routed, batch_fn, checkpoint, available_now)


def routed_log(spark: SparkSession, path: str) -> DataFrame:
    """The stored log with one row per object, that of the smallest event_id."""
    return catalog.first_deliveries(spark.read.parquet(path))


def upload_alerts(events: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Streaming threshold alerts: each five-minute window alerts once, when the watermark closes it."""
    routed = catalog.route_records(events).withWatermark("received_at", delay)
    return catalog.threshold_alerts(routed, "received_at", catalog.UPLOAD_ALERT_RULES)


def upload_alert_log(events: DataFrame, out: str, checkpoint: str, delay: str = "10 minutes", available_now: bool = True):
    """Log the alerts of every window the watermark closes, once per (window_start, metric)."""

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        _append_new(batch, out, ["window_start", "metric"])

    return run_stream(upload_alerts(events, delay), batch_fn, checkpoint, available_now)


def emitted_watermark(query) -> str | None:
    """The highest event-time watermark a finished query applied; windows ending at or before it were emitted."""
    marks = [p.get("eventTime", {}).get("watermark") for p in (query.recentProgress or [])]
    marks = [m for m in marks if m]
    return max(marks) if marks else None


def close_alert_windows(events: DataFrame, out: str, watermark: str | None) -> None:
    """At the end of input, log the alerts of windows still open under ``watermark`` (all windows when None).

    Rows of an open window are never dropped as late, so its counts over the whole input equal what the stream
    would have emitted when the watermark passed it.
    """
    after = F.to_timestamp(F.lit(watermark)) if watermark is not None else None
    alerts = catalog.threshold_alerts(catalog.route_records(events), "received_at", catalog.UPLOAD_ALERT_RULES, after)
    _append_new(alerts, out, ["window_start", "metric"])


# ---------------------------------------------------------------------------------------------------------------
# Ping files


def ping_profiles(pings: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """One profile row per newly arrived ping file, stored as JSON; a file already profiled is skipped."""

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        _append_new(vessels.ping_file_profile(batch), out, ["source_file"], fmt="json")

    return run_stream(pings, batch_fn, checkpoint, available_now)


# A day's reports may arrive in its own file or in any of the files of this many later days.
LATE_FILES = 3


def _closing_date(file_days: DataFrame):
    """The day before which all days are complete: the third newest day that has a file; None with fewer files.

    Files are counted, not time: gaps between files and reports with a wrong clock close nothing early.
    """
    newest = file_days.select("file_day").distinct().orderBy(F.desc("file_day")).limit(LATE_FILES).collect()
    return newest[-1][0] if len(newest) == LATE_FILES else None


def daily_counts(pings: DataFrame, sites: DataFrame, out: str, work: str, available_now: bool = True):
    """Incremental daily distinct-vessel counts; a day is appended once, after it closes.

    Each batch's fenced, valid pings are stored in a staging table partitioned by month and batch, with the days of
    its files, read from their names, in a progress table. Days after which ``LATE_FILES`` days have sent files
    are closed: their counts are computed from all staged rows of the day (so the first report per vessel and
    minute is chosen across files) and appended to ``out`` (partitioned by month) unless already there.

    The closing point never moves back, so every staged day before the previous batch's closing point was closed
    then; a batch therefore reads only the staged and emitted months from that point on, plus the days it brought.
    """
    staging, progress, checkpoint = f"{work}/staging", f"{work}/progress", f"{work}/checkpoint"
    fences = materialised(vessels.port_fences(sites), "fences")

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fenced = vessels.assign_fences(vessels.valid_pings(batch), fences).withColumn("date", F.to_date("ts"))
        fenced = fenced.withColumns({"batch_id": F.lit(batch_id), "month": F.date_format("date", "yyyy-MM")})
        write_partitioned(fenced.repartitionByRange("date", "mmsi"), staging, ["month", "batch_id"])
        name = F.regexp_extract("source_file", r"([0-9]{4}_[0-9]{2}_[0-9]{2})", 1)
        file_days = batch.select(F.try_to_timestamp(name, F.lit("yyyy_MM_dd")).cast("date").alias("file_day")).distinct()
        file_days = file_days.where(F.col("file_day").isNotNull()).withColumn("batch_id", F.lit(batch_id))
        write_partitioned(file_days, progress, ["batch_id"])
        marks = spark.read.schema("file_day date, batch_id bigint").parquet(progress)
        cut = _closing_date(marks)
        earlier = _closing_date(marks.where(F.col("batch_id") < batch_id))
        if cut is None:
            return
        since = None
        if earlier is not None:
            days = [r[0] for r in spark.read.schema(fenced.schema).parquet(staging).where(F.col("batch_id") == batch_id).select("date").distinct().collect()]
            since = (F.lit(earlier), [d for d in days if d is not None])
        close_days(spark, staging, out, F.lit(cut), since)

    return run_stream(pings, batch_fn, checkpoint, available_now)


# What closing a day reads of the staged pings.
STAGED_PINGS = (
    "location string, mmsi bigint, ts timestamp, vessel_type string, source_file string, row_no bigint, date date, "
    "month string, batch_id bigint"
)


def close_days(spark: SparkSession, staging: str, out: str, before, since=None) -> None:
    """Compute and append the counts of staged days before ``before`` (all days when None) not yet emitted.

    ``since`` = (date, extra_days) limits the days looked at to those from ``date`` on plus ``extra_days``; both
    the staging table and the emitted table are read only for the months these days fall in.
    """
    if not _exists(spark, staging):
        return
    staged = spark.read.schema(STAGED_PINGS).parquet(staging)
    emitted = "location string, date date, month string"
    done = spark.read.schema(emitted).parquet(out) if _exists(spark, out) else None
    if since is not None:
        start, extra = since
        months = sorted({d.strftime("%Y-%m") for d in extra})
        in_days = (F.col("date") >= start) | F.col("date").isin(extra)
        in_months = (F.col("month") >= F.date_format(start, "yyyy-MM")) | F.col("month").isin(months)
        staged = staged.where(in_months & in_days)
        done = done.where(in_months & in_days) if done is not None else None
    if before is not None:
        staged = staged.where(F.col("date") < before)
    if done is not None:
        staged = staged.join(done.select("location", "date").distinct(), ["location", "date"], "left_anti")
    raw = staged.drop("batch_id", "date", "month").withColumn("minute", F.date_trunc("minute", F.col("ts")))
    first = raw.groupBy("location", "mmsi", "minute").agg(
        F.min(F.struct("source_file", "row_no", "ts", "vessel_type")).alias("f")
    ).select(
        "location", "mmsi", F.to_date("f.ts").alias("date"),
        vessels.vessel_category(F.col("f.vessel_type")).alias("category"),
    )
    counts = vessels.daily_vessel_counts(first).select(*vessels.DAILY_COUNT_COLUMNS)
    _append_new(counts.withColumn("month", F.date_format("date", "yyyy-MM")), out, ["location", "date"], ["month"])


# ---------------------------------------------------------------------------------------------------------------
# Annotation records


STORED_RECORDS = (
    "image_name string, recorded_at timestamp, total_detections bigint, class_counts map<string,bigint>, "
    "metadata map<string,string>, annotated_path string, dataset string, location string, year int, batch_id bigint"
)


def detection_summary(records: DataFrame, store: str, summary: str, checkpoint: str, available_now: bool = True):
    """Running per site-year totals over arriving annotation records, the newest record per image winning.

    Each batch adds its records to ``store`` under its own number and rewrites the summaries of the site-years it
    touches from all their stored records. A batch never replaces what it reads, so one that was cut short and runs again
    writes the same result. The batch's site-years (at most sites x years) filter the partition columns of the store.
    """
    keys = ["dataset", "location", "year"]

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        columns = [field.split()[0] for field in STORED_RECORDS.split(", ")]
        write_partitioned(batch.withColumn("batch_id", F.lit(batch_id)).select(*columns), store, [*keys, "batch_id"])
        stored = spark.read.schema(STORED_RECORDS).parquet(store)
        touched = [tuple(r) for r in stored.where(F.col("batch_id") == batch_id).select(*keys).distinct().collect()]
        if not touched:
            return
        in_site_year = [reduce(and_, [F.col(k).eqNullSafe(F.lit(v)) for k, v in zip(keys, t)]) for t in touched]
        latest = imagery.latest_annotations(stored.where(reduce(or_, in_site_year)))
        sums = imagery.yearly_detection_summary(latest).select(
            *keys, "total_images", "total_detections", "avg_detections_per_image"
        )
        write_partitioned(sums, summary, keys)

    return run_stream(records, batch_fn, checkpoint, available_now)


# ---------------------------------------------------------------------------------------------------------------
# Scoring


def predictions(rows: DataFrame, bundle, run_id: str, out: str, checkpoint: str, available_now: bool = True):
    """Score arriving forecasting rows with a stored bundle (missing features as 0, 4 decimals); JSON by model and run."""
    scored = bundle.score(rows, fill_missing=True).select(
        "location", "date", F.lit(bundle.model_type).alias("model_type"), F.lit(run_id).alias("run_id"),
        round_half_even("prediction", 4).alias("prediction"),
    )
    query = (
        scored.writeStream.format("json")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .partitionBy("model_type", "run_id")
        .outputMode("append")
    )
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="30 seconds")
    q = query.start()
    if available_now:
        q.awaitTermination()
    return q
