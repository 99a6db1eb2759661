"""Restartable running counts over the message log.

* Per producer key: every delivered record counts (redeliveries included,
  payload never parsed, null key its own group).  The full table of counts
  is emitted after every batch (complete mode) and the first rows are shown
  on the console.
* Per producer key, hour and vehicle type: vehicles and average speed, from
  good records, each log position once.
* Per camera: good records only, each log position once however late its
  copy arrives (de-duplication state on topic, partition and offset), with
  updated counts emitted after every batch (update mode).

None of them uses a watermark, so late rows are never dropped; state lives
in the checkpoint and carries on across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellar.functions.events import json_number
from cellar.functions.timefmt import MS_PER_HOUR
from cellar.operators.camera import parse_records
from cellar.session import new_run_dir
from cellar.sources.sinks import preview
from cellar.sources.streams import replay_table
from cellar.sources.tables import POSITION
from cellar.streaming.runner import (
    Snapshots,
    batch_folder,
    current_totals,
    latest_snapshot,
    start_running_table,
    start_with_disk_state,
    with_trigger,
)

BATCH_INTERVAL = "10 seconds"
PREVIEW_ROWS = 10


def record_keys(records: DataFrame) -> DataFrame:
    """Each record as ``(key, n = 1)``; the payload is never looked at."""
    return records.select("key", F.lit(1).cast("bigint").alias("n"))


def key_counts(records: DataFrame) -> DataFrame:
    """Running total of ``n`` per key (a streaming aggregate; ``n`` is 1 per record)."""
    return record_keys(records).groupBy("key").agg(F.sum("n").cast("bigint").alias("count"))


def camera_counts(records: DataFrame, dedupe_positions: bool = True) -> DataFrame:
    """Running count of good records per camera, each log position once.

    De-duplication keeps every seen position in the state.  A checkpointed
    Kafka source never delivers one offset twice, so on such a source
    ``dedupe_positions=False`` gives the same counts without that state;
    keep it on for sources that can repeat a position (replayed files).
    """
    good = parse_records(records).where(F.col("reason").isNull()).select(*POSITION, "camera")
    if dedupe_positions:
        good = good.dropDuplicates(POSITION)
    return good.groupBy("camera").agg(F.count(F.lit(1)).alias("count"))


def start_key_counts(
    records: DataFrame,
    out_dir: str,
    checkpoint: str,
    interval: str | None = BATCH_INTERVAL,
    preview_rows: int = PREVIEW_ROWS,
) -> StreamingQuery:
    """Emit every key's count after each batch as a committed snapshot."""
    spark = records.sparkSession

    snapshots = Snapshots(spark, out_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        snapshots.publish(batch, batch_id)
        if preview_rows:
            preview(spark.read.parquet(batch_folder(out_dir, batch_id)), batch_id, preview_rows)

    writer = (
        key_counts(records)
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return start_with_disk_state(spark, with_trigger(writer, interval))


def start_camera_counts(
    records: DataFrame,
    out_dir: str,
    checkpoint: str,
    interval: str | None = BATCH_INTERVAL,
    dedupe_positions: bool = True,
) -> StreamingQuery:
    """Emit the cameras whose count changed after each batch, and keep a table of all counts."""
    return start_running_table(camera_counts(records, dedupe_positions), ["camera"], out_dir, checkpoint, interval)


def current_camera_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each camera's latest count."""
    return current_totals(spark, out_dir, "camera string, count long").select("camera", "count")


def hourly_traffic(records: DataFrame, dedupe_positions: bool = True) -> DataFrame:
    """Running figures per producer key, UTC hour of the event and vehicle type.

    ``speeds`` counts the records whose speed is a JSON number and
    ``speed_sum`` adds those up: both can be carried on, an average can't.
    """
    parsed = parse_records(records, more=("type",), variants=("speed",)).where(F.col("reason").isNull())
    good = parsed.select(*POSITION, "key", F.floor(F.col("event_ms") / MS_PER_HOUR).alias("hour"), "type", json_number(F.col("speed")).alias("speed"))
    if dedupe_positions:
        good = good.dropDuplicates(POSITION)
    return good.groupBy("key", "hour", "type").agg(
        F.count(F.lit(1)).alias("vehicles"), F.count("speed").alias("speeds"), F.sum("speed").alias("speed_sum")
    )


def start_hourly_traffic(
    records: DataFrame, out_dir: str, checkpoint: str, interval: str | None = BATCH_INTERVAL, dedupe_positions: bool = True
) -> StreamingQuery:
    """Emit the hours whose figures changed after each batch, and keep a table of all hours."""
    return start_running_table(hourly_traffic(records, dedupe_positions), ["key", "hour", "type"], out_dir, checkpoint, interval)


def current_hourly_traffic(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest figures: ``key, hour, type, vehicles, avg_speed``."""
    totals = current_totals(spark, out_dir, "key string, hour long, type string, vehicles long, speeds long, speed_sum double")
    average = F.when(F.col("speeds") > 0, F.col("speed_sum") / F.col("speeds"))
    return totals.select("key", F.timestamp_millis(F.col("hour") * MS_PER_HOUR).alias("hour"), "type", "vehicles", average.alias("avg_speed"))


def traffic_by_hour(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Replay ``camera_records`` through the hourly figures and read the final ones."""
    root = run_dir or new_run_dir(spark, "traffic_by_hour")
    query = start_hourly_traffic(
        replay_table(spark, tables_dir, "camera_records"), f"{root}/traffic", f"{root}/checkpoint", interval=None
    )
    query.awaitTermination()
    return current_hourly_traffic(spark, f"{root}/traffic")


def record_key_running_count(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Replay ``camera_records`` through the key count and read the final counts."""
    root = run_dir or new_run_dir(spark, "record_key_running_count")
    query = start_key_counts(
        replay_table(spark, tables_dir, "camera_records"), f"{root}/counts", f"{root}/checkpoint", interval=None
    )
    query.awaitTermination()
    return latest_snapshot(spark, f"{root}/counts", "key string, count long").select("key", "count")


def running_count_by_camera(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Replay ``camera_records`` through the camera count and read the final counts."""
    root = run_dir or new_run_dir(spark, "running_count_by_camera")
    query = start_camera_counts(
        replay_table(spark, tables_dir, "camera_records"), f"{root}/counts", f"{root}/checkpoint", interval=None
    )
    query.awaitTermination()
    return current_camera_counts(spark, f"{root}/counts")
