"""Landing ingest: load the key/value lines of files into the cell store as the files arrive.

Each micro-batch is one write of the store, named after its stream and number,
so a batch replayed after a restart replaces its own write.  Which file wins a
key is settled when the table is read (see :mod:`cellar.operators.landed`), so
late files need no look at what is stored.  Bad lines go to a quarantine
folder with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellar.operators import pairs
from cellar.operators.cells import newest_cells
from cellar.operators.landed import LANDED_FAMILY, LANDED_TABLE, ORIGIN, current_pairs, landed_cells, landed_lines
from cellar.session import new_run_dir
from cellar.sources import store
from cellar.sources.files import FILE_SCHEMA
from cellar.sources.streams import replay_table
from cellar.streaming.runner import batch_name, with_trigger

BATCH_INTERVAL = "1 minute"


def start_landing_ingest(
    files: DataFrame,
    store_root: str,
    checkpoint: str,
    interval: str | None = BATCH_INTERVAL,
    charsets: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start loading a stream of files into the store at ``store_root``, which other streams may fill too."""
    store.declare_table(files.sparkSession, store_root, LANDED_TABLE, [LANDED_FAMILY])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = batch_name(batch, batch_id)
        lines = landed_lines(spark, batch, charsets).persist()
        try:
            store.write_commit(spark, landed_cells(pairs.good(lines)), store_root, name)
            rejected = pairs.bad(lines).select("path", "modification_time", "piece", "value", "bad_reason")
            rejected.write.mode("overwrite").parquet(f"{store_root}/quarantine/{LANDED_TABLE}/commit={name}")
        finally:
            lines.unpersist()

    writer = files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


def read_landed_pairs(spark: SparkSession, store_root: str) -> DataFrame:
    """Each key's current value: ``row_key, value, version`` (the file's time in ms) and ``path``."""
    log, catalog = store.read_mutations(spark, store_root), store.read_catalog(spark, store_root)
    needed = (F.col("op") == "delete") | (F.col("qualifier") == ORIGIN)
    return current_pairs(newest_cells(log, catalog, rows=needed, tables=[LANDED_TABLE]))


def landed_file_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Replay ``raw_files`` through the landing ingest and read the table."""
    root = run_dir or new_run_dir(spark, "landed_file_ingest")
    files = replay_table(spark, tables_dir, "raw_files", schema=FILE_SCHEMA)
    start_landing_ingest(files, f"{root}/store", f"{root}/checkpoint", interval=None).awaitTermination()
    return read_landed_pairs(spark, f"{root}/store")
