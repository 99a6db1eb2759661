"""Shared plumbing for the streaming jobs: triggers and committed snapshots.

Streaming jobs write each micro-batch with ``foreachBatch`` into a folder
named after the batch id, overwriting an earlier attempt of the same batch.
After a restart from the checkpoint, Spark replays at most the last
unfinished batch with the same data, so outputs never double.  Jobs that
publish a whole state per batch also append the batch id to a small
``committed`` table once the snapshot is written; readers pick the newest
committed snapshot.  A running stream removes the snapshots it made before the
last two, which readers may still be reading.

Counts and averages keep their state in RocksDB, on the executors' disks with
its changes in the checkpoint: state that grows with the log then needs no
more memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellar.session import path_exists, remove_folder

KEPT_SNAPSHOTS = 2
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """``interval`` like ``"10 seconds"`` runs micro-batches on that clock;
    ``None`` processes everything available now and stops."""
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def batch_name(batch: DataFrame, batch_id: int) -> str:
    """A name for what a batch writes: its stream's id, which the checkpoint keeps over restarts, and its number."""
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"s{stream}-{batch_id:012d}"


def batch_folder(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id:012d}"


def commit_batch(spark: SparkSession, base: str, batch_id: int) -> None:
    spark.createDataFrame([(int(batch_id),)], "batch_id bigint").write.mode("append").parquet(
        f"{base}/_committed"
    )


def committed_before(spark: SparkSession, base: str, batch_id: int | None = None) -> int | None:
    """The newest committed batch id under ``base`` (below ``batch_id`` when given)."""
    if not path_exists(spark, f"{base}/_committed"):
        return None
    ids = spark.read.parquet(f"{base}/_committed")
    if batch_id is not None:
        ids = ids.where(F.col("batch_id") < batch_id)
    latest = ids.agg(F.max("batch_id")).first()[0]
    return None if latest is None else int(latest)


def previous_snapshot(spark: SparkSession, base: str, batch_id: int) -> int | None:
    """The committed snapshot a batch builds on: normally the batch just before
    it (found by its success marker, without reading the commit table)."""
    if batch_id > 0 and path_exists(spark, f"{batch_folder(base, batch_id - 1)}/_SUCCESS"):
        return batch_id - 1
    return committed_before(spark, base, batch_id)


def latest_snapshot(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """The newest committed snapshot under ``base``; no rows of ``schema`` before the first."""
    latest = committed_before(spark, base)
    return spark.createDataFrame([], schema) if latest is None else spark.read.parquet(batch_folder(base, latest))


def written_batches(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """Everything that the batches under ``base`` wrote; no rows of ``schema`` if none ran."""
    return spark.read.parquet(base) if path_exists(spark, base) else spark.createDataFrame([], schema)


class Snapshots:
    """The committed snapshots of one running stream; older ones that it made itself are removed."""

    def __init__(self, spark: SparkSession, base: str) -> None:
        self._spark, self._base, self._made = spark, base, []

    def publish(self, table: DataFrame, batch_id: int) -> None:
        """Write ``table`` as the snapshot of a batch and make it the newest."""
        folder = batch_folder(self._base, batch_id)
        table.write.mode("overwrite").parquet(folder)
        commit_batch(self._spark, self._base, batch_id)
        self._made.append(folder)
        while len(self._made) > KEPT_SNAPSHOTS:
            remove_folder(self._spark, self._made.pop(0))


def start_with_disk_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stateful stream with its state in RocksDB.

    A stream takes the setting over when it starts, and a restarted one goes on
    with what its checkpoint names; the session is left as it was.
    """
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_STATE_STORE) if before is None else spark.conf.set(_STATE_STORE, before)


def start_running_table(totals: DataFrame, key: list[str], out_dir: str, checkpoint: str, interval: str | None) -> StreamingQuery:
    """Keep a table of running totals: a streaming aggregate with one row per ``key``.

    Each batch's changed rows land in ``updates/``.  They are also merged into
    a snapshot of all rows in ``snapshots/`` (the previous committed one, with
    changed rows replaced), so readers never scan the history of updates.
    Updates carry totals, not differences, so merging a replayed batch again
    gives the same snapshot.
    """
    spark = totals.sparkSession
    updates_dir, snapshots_dir = f"{out_dir}/updates", f"{out_dir}/snapshots"
    snapshots = Snapshots(spark, snapshots_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(updates_dir, batch_id))
        merged = updates = spark.read.parquet(batch_folder(updates_dir, batch_id))
        previous = previous_snapshot(spark, snapshots_dir, batch_id)
        if previous is not None:
            changed = updates.select(*(F.col(c).alias(f"_{c}") for c in key))
            same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
            merged = spark.read.parquet(batch_folder(snapshots_dir, previous)).join(changed, same, "left_anti").unionByName(updates)
        snapshots.publish(merged, batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start_with_disk_state(spark, with_trigger(writer, interval))


def current_totals(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The latest rows of a running table."""
    return latest_snapshot(spark, f"{out_dir}/snapshots", schema)
