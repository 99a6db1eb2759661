"""Streaming sources with the message-log record schema or plain lines.

In production the log is a Kafka topic.  Offline, a folder of Parquet files
holding the same record schema is replayed through the file source, which
gives the same micro-batch behaviour and the same checkpointed offsets.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.session import is_folder
from cellar.sources.tables import RECORD_SCHEMA, table_path


def kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str = "latest",
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to Kafka ``topics``; key and value become text.

    Needs the Kafka connector on the classpath.  ``starting_offsets`` applies
    to the first start only; later starts resume from the checkpoint.
    ``min_partitions`` splits large topic partitions over more tasks, so a
    hot partition does not parse its whole batch in one task;
    ``max_offsets_per_trigger`` bounds each micro-batch, so a start from the
    earliest offset works through a large backlog in steady batches.
    ``options`` are passed on to the connector as they are, such as the
    ``kafka.security.protocol`` and ``kafka.sasl.*`` of a secured cluster.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.options(**(options or {})).load()
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def replay_files(
    spark: SparkSession,
    folder: str,
    schema=RECORD_SCHEMA,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def replay_table(
    spark: SparkSession, tables_dir: str, name: str, schema=RECORD_SCHEMA, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream one table of a tables folder, as if it were arriving now.

    A table is a folder of files or a single file.  A file stream reads
    folders only, so a single file is picked from the tables folder by name.
    """
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return replay_files(spark, path, schema=schema, max_files_per_trigger=max_files_per_trigger)
    return replay_files(spark, tables_dir, schema=schema, file_glob=f"{name}.parquet")


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines arriving on a TCP ``host:port`` as a stream of ``value``."""
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", str(port))
        .load()
    )
