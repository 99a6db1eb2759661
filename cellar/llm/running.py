"""Running totals within groups, for groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.session import work_root


def with_total_before(df: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the row's group.

    Rows are range-partitioned by group and order, so a large group is spread
    over many partitions; each partition's share is summed first, and only
    those sums are accumulated across partitions.  Pass narrow rows: they are
    written once to shared storage, which fixes who is in which partition.
    A null group is a group like any other.
    """
    work_root(df.sparkSession)
    placed = df.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sums = placed.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col(group).alias("_group"), F.col("_part").alias("_at"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("_local", F.coalesce(F.sum(value).over(within), F.lit(0)))
    same = reduce(lambda a, b: a & b, [F.col(group).eqNullSafe(F.col("_group")), F.col("_part") == F.col("_at")])
    return local.join(starts, same).withColumn(name, F.col("_start") + F.col("_local")).drop("_part", "_local", "_group", "_at", "_start")
