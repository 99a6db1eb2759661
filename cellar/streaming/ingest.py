"""Camera ingest: stream log records into the versioned ``camera_events`` table.

Each good record becomes cell ``info:origin`` under row key
``camera_<epoch ms of its time>`` holding the raw JSON text.  The cell's
version is the broker time in ms and its sequence the log offset, so the
store's newest-wins read keeps, per row key, the record with the greatest
broker time, then offset, then value.  Late records are stored under their
own time (no watermark: nothing is dropped for lateness).  Bad records go to
a quarantine folder with their reason.

Every micro-batch is written as one store commit named after its stream and
batch id, so a batch replayed after a restart rewrites its own commit and
redelivered records write identical cells: neither changes what reads return.
Any number of streams can fill one store.

Records rejected only for the form of their time can be taken in later, by
looser rules, with :func:`recover_events`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellar.functions.events import camera_time_range
from cellar.operators.camera import CAMERA_FAMILY, CAMERA_QUALIFIER, CAMERA_TABLE, ingest_cells, parse_records, recovered_events
from cellar.operators.cells import newest_cells
from cellar.session import new_run_dir
from cellar.sources import store
from cellar.sources.sinks import preview
from cellar.sources.streams import replay_table
from cellar.sources.tables import POSITION, read_table
from cellar.streaming.runner import batch_name, with_trigger

BATCH_INTERVAL = "10 seconds"


def camera_table_definition(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(CAMERA_TABLE, [CAMERA_FAMILY], 1)], "table_name string, families array<string>, max_versions int"
    )


def start_camera_ingest(
    records: DataFrame,
    store_root: str,
    checkpoint: str,
    interval: str | None = BATCH_INTERVAL,
    preview_rows: int = 0,
) -> StreamingQuery:
    """Start the ingest of a record stream into the store at ``store_root``."""
    spark = records.sparkSession
    quarantine = f"{store_root}/quarantine/{CAMERA_TABLE}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Parsed anew for each output: kept in memory, a batch takes several times the space of its files.
        parsed, name = parse_records(batch), batch_name(batch, batch_id)
        store.write_commit(spark, ingest_cells(parsed.where(F.col("reason").isNull())), store_root, name)
        rejected = parsed.where(F.col("reason").isNotNull()).select(*POSITION, "key", "value", "reason")
        rejected.write.mode("overwrite").parquet(f"{quarantine}/commit={name}")
        if preview_rows:
            preview(parsed.select("row_key", "reason", *POSITION), batch_id, preview_rows)

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


def read_camera_table(spark: SparkSession, store_root: str) -> DataFrame:
    """The ingested table as ``row_key, value`` (newest cell per row key)."""
    cells = newest_cells(store.read_mutations(spark, store_root), store.read_catalog(spark, store_root))
    return cells.where(
        (F.col("table_name") == CAMERA_TABLE) & (F.col("family") == CAMERA_FAMILY) & (F.col("qualifier") == "origin")
    ).select("row_key", "value")


def camera_event_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Replay ``camera_records`` through the ingest stream and read the table."""
    root = run_dir or new_run_dir(spark, "camera_event_ingest")
    store_root = f"{root}/store"
    store.write_catalog(camera_table_definition(spark), store_root)
    query = start_camera_ingest(
        replay_table(spark, tables_dir, "camera_records"), store_root, f"{root}/checkpoint", interval=None
    )
    query.awaitTermination()
    return read_camera_table(spark, store_root)


def ingested_camera_range_scan(
    spark: SparkSession,
    tables_dir: str,
    prefix: str = "CX00417_",
    start_ms: int = 1_709_856_000_000,
    end_ms: int = 1_709_942_400_000,
    run_dir: str | None = None,
) -> DataFrame:
    """Ingest ``camera_records`` as a stream, then read one camera's events in
    [start, end) from the ingested table through its camera_time row keys.

    The key prefix reaches the Parquet scan of the store, whose files are
    sorted by row key, so other cameras' row groups are skipped.
    """
    root = run_dir or new_run_dir(spark, "ingested_camera_range_scan")
    store_root = f"{root}/store"
    store.write_catalog(camera_table_definition(spark), store_root)
    query = start_camera_ingest(
        replay_table(spark, tables_dir, "camera_records"), store_root, f"{root}/checkpoint", interval=None
    )
    query.awaitTermination()
    rows = camera_time_range(prefix, start_ms, end_ms)
    cells = newest_cells(
        store.read_mutations(spark, store_root), store.read_catalog(spark, store_root), rows=rows, tables=[CAMERA_TABLE]
    )
    return cells.where((F.col("family") == CAMERA_FAMILY) & (F.col("qualifier") == CAMERA_QUALIFIER)).select(
        "row_key", "value"
    )


def recover_events(records: DataFrame, store_root: str, review_dir: str) -> DataFrame:
    """Append the events of ``records`` whose time is readable by looser rules to the store's camera table.

    Every record that the ingest rejects for its time is reviewed once; the
    outcome is kept in ``review_dir``, those still rejected in its part
    ``recovered=false``.  Returns the recovered ones' position, time and row key.
    """
    spark = records.sparkSession
    reviewed = recovered_events(records).withColumn("recovered", F.col("event_time").isNotNull())
    reviewed.write.partitionBy("recovered").parquet(review_dir)
    found = spark.read.schema(reviewed.schema).parquet(review_dir).where("recovered")
    store.append_mutations(spark, ingest_cells(found), store_root)
    return found.select(*POSITION, "event_time", "row_key")


def recover_rejected_events(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Recover the events of ``camera_records`` that were rejected for the form of their time."""
    root = run_dir or new_run_dir(spark, "recover_rejected_events")
    store.ensure_catalog(spark, camera_table_definition(spark), f"{root}/store")
    return recover_events(read_table(spark, tables_dir, "camera_records"), f"{root}/store", f"{root}/reviewed")
