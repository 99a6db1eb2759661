"""Reading the input tables and writing job tables.

Input tables are Parquet, one folder (or file) per table under a tables
folder: ``<tables_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The message-log record schema: what a Kafka topic subscription yields once
# key and value are cast to text.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The write log of the keyed, versioned cell store.
MUTATION_SCHEMA = T.StructType(
    [
        T.StructField("mutation_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

POSITION = ["topic", "partition", "offset"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a job table as Parquet (one distributed write, no driver hop)."""
    df.write.mode(mode).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table; readers see them once the job commits."""
    df.write.mode("append").parquet(path)
