"""Batch reports over the camera message log (``camera_records``).

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.  Good
records, the row key, lag and reasons are defined in
:mod:`cellar.operators.camera`; "once per position" means one row per
(topic, partition, offset), since the log may redeliver a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions.events import NO_CAMERA, json_shape, shape_fields
from cellar.functions.hashing import md5_upper
from cellar.functions.sizes import format_size
from cellar.functions.timefmt import format_duration, second_floor_millis, utc_date_text, utc_datetime_text
from cellar.operators import traffic
from cellar.operators.camera import good_events, once_per_position, parse_records, rejected_records
from cellar.session import last_repeated_field, new_run_dir
from cellar.sources.tables import POSITION, read_table, write_table

LATE_AFTER_MS = 60_000
VERY_LATE_AFTER_MS = 3_600_000
TOP_CAMERAS = 10
PERCENTILE_ACCURACY = 10_000

# Columns of the validated events table (besides the log position).
EVENT_COLUMNS = ["key", "camera", "plate", "event_time", "broker_ms", "lag_ms", "row_key", "value"]


# SQL over a view named camera_records, for the jobs that need no JSON parsing.
PARTITION_OFFSET_GAPS_SQL = """
SELECT topic, "partition", count(*)::BIGINT AS rows, min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset")::BIGINT AS distinct_offsets,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing,
       (count(*) - count(DISTINCT "offset"))::BIGINT AS redelivered
FROM camera_records GROUP BY topic, "partition"
"""

FORMAT_DATE_SQL = """
SELECT DISTINCT topic, "partition", "offset", strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') AS day
FROM camera_records
"""

FORMAT_DATETIME_SQL = """
SELECT DISTINCT topic, "partition", "offset", strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S') AS at
FROM camera_records
"""

PAYLOAD_SIZE_REPORT_SQL = """
SELECT key, records, b AS total_bytes, CASE
  WHEN b < 1024 THEN b::VARCHAR || 'B'
  WHEN b < 1048576 THEN (b // 1024)::VARCHAR || 'KB'
  WHEN b < 1073741824 THEN (b // 1048576)::VARCHAR || '.0MB'
  ELSE ((b // 1048576) * 100 // 1024 // 100)::VARCHAR || '.' || ((b // 1048576) * 100 // 1024 % 100)::VARCHAR || 'GB'
END AS size_text
FROM (
  SELECT key, count(*)::BIGINT AS records, sum(octet_length(encode(value)))::BIGINT AS b
  FROM (SELECT DISTINCT topic, "partition", "offset", key, value FROM camera_records WHERE value IS NOT NULL)
  GROUP BY key
)
"""

PAYLOAD_FINGERPRINT_DUPLICATES_SQL = """
SELECT upper(md5(value)) AS fingerprint, count(*)::BIGINT AS copies
FROM (SELECT DISTINCT topic, "partition", "offset", value FROM camera_records WHERE value IS NOT NULL)
GROUP BY 1 HAVING count(*) >= 2
"""

def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "camera_records")


def camera_event_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the camera ingest rejects, once per position, with the reason."""
    return rejected_records(records(spark, tables_dir)).select(*POSITION, "reason")


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per producer key, reason, topic and partition, with their offset range.

    Shows which producers send null, malformed or badly timed events, and
    where in the log to look: offsets count within one partition of one topic.
    """
    bad = rejected_records(records(spark, tables_dir), ["key"])
    return bad.groupBy("key", "reason", "topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def collisions(events: DataFrame) -> DataFrame:
    """Row keys shared by several good events, and the one the ingest keeps:
    greatest broker ms, then offset, then value."""
    return (
        events.groupBy("row_key")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.max(F.struct("broker_ms", "offset", "value", "partition")).alias("_kept"),
        )
        .where(F.col("records") >= 2)
        .select(
            "row_key",
            "records",
            F.col("_kept.partition").alias("kept_partition"),
            F.col("_kept.offset").alias("kept_offset"),
        )
    )


def events_per_camera_day(events: DataFrame) -> DataFrame:
    """Good events per camera and UTC event day."""
    return events.groupBy("camera", utc_date_text("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events")
    )


def lag_per_camera(events: DataFrame) -> DataFrame:
    """Per camera: events and lag from event time to broker time (ms)."""
    return events.groupBy("camera").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("lag_ms").alias("min_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.avg("lag_ms").cast("double").alias("avg_lag_ms"),
        F.count(F.when(F.col("lag_ms") > LATE_AFTER_MS, 1)).alias("late_events"),
    )


def late_events(events: DataFrame, after_ms: int = VERY_LATE_AFTER_MS) -> DataFrame:
    """Good events that reached the log more than ``after_ms`` after their own time."""
    return events.where(F.col("lag_ms") > after_ms).select(
        *POSITION,
        "camera",
        "event_time",
        "lag_ms",
        format_duration("lag_ms").alias("lag_text"),
    )


def activity_spans(events: DataFrame) -> DataFrame:
    """Per camera: first and last event time and the span as duration text."""
    spans = events.groupBy("camera").agg(
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")
    )
    span_ms = F.unix_millis("last_event") - F.unix_millis("first_event")
    return spans.withColumn("span_ms", span_ms).withColumn("span_text", format_duration("span_ms"))


def busiest_cameras(events: DataFrame, n: int = TOP_CAMERAS) -> DataFrame:
    """The ``n`` busiest cameras by good events; ties by camera text ascending.

    The ranking is a top-k: each task keeps ``n`` candidates before the merge.
    """
    counts = events.groupBy("camera").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col("camera").asc()).limit(n)
    ranking = Window.orderBy(F.col("events").desc(), F.col("camera").asc())
    return top.select(F.row_number().over(ranking).cast("int").alias("rank"), "camera", "events")


def plates_per_camera_day(events: DataFrame) -> DataFrame:
    """Per camera and day: events and the number of distinct plates.

    The count is exact: a first aggregate keeps one row per (camera, day,
    plate) -- partially in every task, so repeated plates collapse before the
    shuffle -- and a second counts them.  A sketch (HLL++) would be smaller,
    but on groups of a few plates one register collision is already an
    error of 25%, so it cannot bound the error of every row.
    """
    per_plate = events.groupBy("camera", utc_date_text("event_time").alias("day"), "plate").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_plate.groupBy("camera", "day").agg(
        F.sum("_n").cast("bigint").alias("events"),
        F.count("plate").alias("plates"),
    )


def lag_percentiles(events: DataFrame) -> DataFrame:
    """Per producer key: events and approximate p50/p95/p99 lag (ms).

    ``percentile_approx`` keeps a mergeable quantile sketch per key with rank
    error at most ``events / 10000``.
    """
    pct = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return events.groupBy("key").agg(F.count(F.lit(1)).alias("events"), pct.alias("_p")).select(
        "key",
        "events",
        F.col("_p")[0].cast("bigint").alias("p50_ms"),
        F.col("_p")[1].cast("bigint").alias("p95_ms"),
        F.col("_p")[2].cast("bigint").alias("p99_ms"),
    )


def validated_events(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Parse the raw log once into a columnar table of good events, by event day.

    Every report above runs on this table as well as on the raw log, so a
    large log is parsed once instead of once per report.  Rows are range-
    partitioned on (day, camera, offset) before the write: each task writes
    one or two day folders of camera-sorted files (Parquet statistics then
    skip other cameras), and the offset key splits even the busiest camera's
    day across tasks.
    """
    path = out_path or new_run_dir(spark, "validated_events") + "/events"
    good = good_events(records(spark, tables_dir), EVENT_COLUMNS).withColumn("day", utc_date_text("event_time"))
    ordered = good.repartitionByRange("day", "camera", "offset").sortWithinPartitions("day", "camera", "offset")
    ordered.write.partitionBy("day").parquet(path)
    # Read with the written schema so the day folders stay text, not dates.
    return spark.read.schema(good.schema).parquet(path)


def ingest_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row keys (camera and second) shared by several good records, and which
    record the ingest keeps."""
    return collisions(good_events(records(spark, tables_dir), ["row_key", "broker_ms", "value"]))


def dedup_redeliveries(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The log with redelivered copies removed, written as a table and read back."""
    path = out_path or new_run_dir(spark, "dedup_redeliveries") + "/camera_records"
    cols = ["key", "value", "topic", "partition", "offset", "timestamp"]
    write_table(once_per_position(records(spark, tables_dir)).select(*cols), path)
    return spark.read.parquet(path)


def partition_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and partition: rows, offset range, distinct and missing offsets,
    and redelivered rows.  Distinct offsets are counted in two partial
    aggregates, never by collecting offsets."""
    per_offset = records(spark, tables_dir).groupBy(*POSITION).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.sum("_copies").cast("bigint").alias("rows"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count(F.lit(1)).alias("distinct_offsets"),
        )
        .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets"))
        .withColumn("redelivered", F.col("rows") - F.col("distinct_offsets"))
    )


def camera_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good events per camera and UTC event day."""
    return events_per_camera_day(good_events(records(spark, tables_dir), ["camera", "event_time"]))


def camera_ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera: events and lag from event time to broker time (ms)."""
    return lag_per_camera(good_events(records(spark, tables_dir), ["camera", "lag_ms"]))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good events that reached the log more than an hour after their own time."""
    return late_events(good_events(records(spark, tables_dir), ["camera", "event_time", "lag_ms"]))


def camera_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera: first and last event time and the span as duration text."""
    return activity_spans(good_events(records(spark, tables_dir), ["camera", "event_time"]))


def top_cameras(spark: SparkSession, tables_dir: str, n: int = TOP_CAMERAS) -> DataFrame:
    """The ``n`` busiest cameras by good events."""
    return busiest_cameras(good_events(records(spark, tables_dir), ["camera"]), n)


def distinct_plates_per_camera_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera and day: events and the exact number of distinct plates."""
    return plates_per_camera_day(good_events(records(spark, tables_dir), ["camera", "event_time", "plate"]))


def lag_percentiles_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer key: events and approximate p50/p95/p99 lag (ms)."""
    return lag_percentiles(good_events(records(spark, tables_dir), ["key", "lag_ms"]))


def vehicle_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip of every vehicle: where and when it began and ended, and how many cameras saw it."""
    return traffic.vehicle_trips(good_events(records(spark, tables_dir), ["plate", "camera", "event_ms"]))


def travel_times(log: DataFrame) -> DataFrame:
    """How long vehicles took from each camera to the next, by hour, so that slow roads show.

    ``log`` has the columns of ``camera_records``.  Events without a camera name no place and are left out.
    """
    events = good_events(log, ["plate", "camera", "event_ms"])
    return traffic.travel_times(traffic.camera_moves(events.where(F.col("camera") != NO_CAMERA)))


def camera_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`travel_times` of the stored camera log."""
    return travel_times(records(spark, tables_dir))


def camera_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of more than a day in which a camera sent nothing, up to the end of the log."""
    log = records(spark, tables_dir)
    end_ms = log.agg(F.unix_millis(F.max("timestamp"))).first()[0]
    return traffic.camera_outages(good_events(log, ["camera", "event_ms"]), end_ms)


def camera_peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each camera's busiest hour of every day, and how evenly traffic flowed in it."""
    return traffic.peak_hours(good_events(records(spark, tables_dir), ["camera", "event_ms"]))


def payload_size_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer key: records and total payload bytes, also as size text."""
    rows = records(spark, tables_dir).where(F.col("value").isNotNull())
    sized = once_per_position(rows.select(*POSITION, "key", F.octet_length("value").alias("_bytes")))
    return (
        sized.groupBy("key")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("_bytes").cast("bigint").alias("total_bytes"))
        .withColumn("size_text", format_size("total_bytes"))
    )


def payload_fingerprint_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MD5 fingerprints shared by payloads at two or more distinct positions."""
    rows = records(spark, tables_dir).where(F.col("value").isNotNull())
    prints = once_per_position(rows.select(*POSITION, md5_upper("value").alias("fingerprint")))
    return (
        prints.groupBy("fingerprint")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def _distinct_parsed(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    parsed = parse_records(records(spark, tables_dir))
    return once_per_position(parsed.select(*POSITION, *columns))


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's event time, strictly parsed as UTC (null when invalid)."""
    return _distinct_parsed(spark, tables_dir, ["event_time"])


def format_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's broker time as a UTC ``yyyy-MM-dd`` date."""
    rows = once_per_position(records(spark, tables_dir).select(*POSITION, "timestamp"))
    return rows.select(*POSITION, utc_date_text("timestamp").alias("day"))


def format_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's broker time as UTC ``yyyy-MM-dd HH:mm:ss``."""
    rows = once_per_position(records(spark, tables_dir).select(*POSITION, "timestamp"))
    return rows.select(*POSITION, utc_datetime_text("timestamp").alias("at"))


def _second_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _distinct_parsed(spark, tables_dir, ["event_ms", "timestamp"])
    return rows.select(*POSITION, (second_floor_millis("timestamp") - F.col("event_ms")).alias("lag_ms"))


def interval_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed ms from each event's time to its broker time, both to the second."""
    return _second_lag(spark, tables_dir)


def format_duration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's second-resolution lag, also as duration text."""
    return _second_lag(spark, tables_dir).withColumn("lag_text", format_duration("lag_ms"))


def event_field_inventory(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Which fields the camera events carry, with which JSON types, in how many records and since when.

    Records are first counted by shape -- all their fields and types -- of which
    there are few; only shapes are taken apart.  Objects nested hundreds of
    levels deep are beyond what Spark can describe and fail the job.
    """
    path = (run_dir or new_run_dir(spark, "event_field_inventory")) + "/shapes"
    shaped = records(spark, tables_dir).select(*POSITION, "timestamp", json_shape("value").alias("shape"))
    seen = once_per_position(shaped.where(F.col("shape").isNotNull()))
    with last_repeated_field(spark):
        counted = seen.groupBy("shape").agg(
            F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
        )
        write_table(counted, path)
    fields = F.udf(shape_fields, "array<struct<field string, type string>>", useArrow=True)
    found = spark.read.parquet(path).select("records", "first_seen", "last_seen", F.inline(fields("shape")))
    return found.groupBy("field", "type").agg(
        F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
