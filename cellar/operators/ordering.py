"""Numbering rows in a global order without moving them through one task.

The rows are range-partitioned and sorted on the order column, then each
partition numbers its own rows.  Per-partition row counts (one small row per
partition) give each partition its starting number.  The sorted, locally
numbered rows are checkpointed first, so the counts and the numbering see
the very same partitions even if tasks are retried on other executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.session import work_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits


def number_in_order(df: DataFrame, order_col: str, index_col: str = "index") -> tuple[DataFrame, DataFrame]:
    """Add ``index_col``, the 0-based position of each row in ``order_col`` order.

    ``order_col`` must be unique.  Returns ``(numbered, total)`` where
    ``total`` is a one-row DataFrame holding the row count in ``total``.
    """
    work_root(df.sparkSession)  # reliable checkpoints go to the shared folder
    local = (
        df.orderBy(order_col)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), _LOCAL_BITS))
        .checkpoint(eager=True)
    )
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_start"))
    numbered = (
        local.join(starts, "_part", "inner")
        .withColumn(index_col, F.col("_start") + F.col("_pos"))
        .drop("_part", "_pos", "_start")
    )
    total = counts.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total"))
    return numbered, total
