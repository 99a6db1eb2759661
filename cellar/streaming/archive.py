"""Archive of a topic: raw records as they arrive, unchanged, in one folder per day.

The day is that of the record's own broker time, so a late record goes to its
own day however many later ones exist.  Every delivered record is kept, null,
malformed and redelivered ones included.  Spark's file sink lists the files of
each finished batch in the archive; readers go by that list, so a batch that is
written again after a stop counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cellar.functions.timefmt import utc_date_text
from cellar.session import new_run_dir, path_exists
from cellar.sources.streams import replay_table
from cellar.sources.tables import RECORD_SCHEMA
from cellar.streaming.runner import with_trigger

BATCH_INTERVAL = "1 minute"
ARCHIVE_SCHEMA = T.StructType([*RECORD_SCHEMA, T.StructField("day", T.StringType())])


def start_topic_archive(records: DataFrame, out_dir: str, checkpoint: str, interval: str | None = BATCH_INTERVAL) -> StreamingQuery:
    """Write every record of the stream to ``out_dir/day=yyyy-MM-dd``."""
    dated = records.withColumn("day", utc_date_text("timestamp"))
    writer = dated.writeStream.format("parquet").partitionBy("day").option("path", out_dir).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


def read_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    """All archived records with their ``day``; a filter on it reads only those folders."""
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(out_dir)


def topic_archive(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Replay ``camera_records`` into an archive and read it back."""
    root = run_dir or new_run_dir(spark, "topic_archive")
    query = start_topic_archive(replay_table(spark, tables_dir, "camera_records"), f"{root}/archive", f"{root}/checkpoint", interval=None)
    query.awaitTermination()
    return read_archive(spark, f"{root}/archive")
