"""Line echo and batch previews.

The echo passes a stream of text lines through unchanged, batch by batch
(5-second batches on a socket), writing each batch to an output folder and
showing its first lines on the console.  The preview job shows the first
records of each micro-batch of the message log and keeps what it showed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cellar.session import new_run_dir
from cellar.sources.sinks import preview
from cellar.sources.streams import replay_table, socket_lines
from cellar.sources.tables import RECORD_SCHEMA
from cellar.streaming.runner import batch_folder, with_trigger, written_batches

ECHO_INTERVAL = "5 seconds"
PREVIEW_ROWS = 10

TEXT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def start_line_echo(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    interval: str | None = ECHO_INTERVAL,
    preview_rows: int = PREVIEW_ROWS,
) -> StreamingQuery:
    """Write every line of every batch unchanged; show the first lines."""
    spark = lines.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(out_dir, batch_id))
        if preview_rows:
            preview(spark.read.parquet(batch_folder(out_dir, batch_id)), batch_id, preview_rows)

    writer = lines.select("value").writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


def start_socket_echo(spark: SparkSession, host: str, port: int, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Echo the lines arriving on ``host:port`` in 5-second batches."""
    return start_line_echo(socket_lines(spark, host, port), out_dir, checkpoint)


def socket_line_echo(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Replay ``text_lines`` values as the line stream and read the echoed lines."""
    root = run_dir or new_run_dir(spark, "socket_line_echo")
    lines = replay_table(spark, tables_dir, "text_lines", schema=TEXT_LINE_SCHEMA)
    query = start_line_echo(lines, f"{root}/lines", f"{root}/checkpoint", interval=None)
    query.awaitTermination()
    return written_batches(spark, f"{root}/lines", "value string").select("value")


def start_preview(records: DataFrame, out_dir: str, checkpoint: str, interval: str | None, rows: int = PREVIEW_ROWS) -> StreamingQuery:
    """Show the first ``rows`` records of each micro-batch and keep them."""
    spark = records.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        shown = preview(batch, batch_id, rows)
        kept = spark.createDataFrame(shown, batch.schema) if shown else spark.createDataFrame([], batch.schema)
        kept.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            batch_folder(out_dir, batch_id)
        )

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


def start_console_preview(
    stream: DataFrame, checkpoint: str, interval: str | None, rows: int = PREVIEW_ROWS, mode: str = "append"
) -> StreamingQuery:
    """Spark's own console sink: prints the first ``rows`` rows of every batch."""
    writer = (
        stream.writeStream.format("console")
        .option("numRows", str(rows))
        .option("truncate", "false")
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, interval).start()


def preview_sink(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Preview each micro-batch of ``camera_records``; returns the rows shown."""
    root = run_dir or new_run_dir(spark, "preview_sink")
    records = replay_table(spark, tables_dir, "camera_records", schema=RECORD_SCHEMA)
    query = start_preview(records, f"{root}/shown", f"{root}/checkpoint", interval=None)
    query.awaitTermination()
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD_SCHEMA)
    return written_batches(spark, f"{root}/shown", f"{columns}, batch_id long").drop("batch")
