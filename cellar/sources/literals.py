"""Small pair datasets given as rows in the program, split into contiguous slices.

Pair ``i`` of ``N`` belongs to slice ``((i + 1) * n - 1) div N``, which gives
``n`` contiguous runs whose sizes differ by at most one.  The slice is a
column, so aggregates that depend on slicing (per-slice maxima, say) give
the same answer however Spark partitions the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def sliced_pair_rows(
    spark: SparkSession, pairs: Sequence[tuple[str, object]], slices: int = 1, value_type: str = "bigint"
) -> DataFrame:
    """``key, pair_value, slice`` rows from ``(key, value)`` pairs given in order."""
    total = len(pairs)
    rows = [(k, v, ((i + 1) * slices - 1) // total) for i, (k, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, f"key string, pair_value {value_type}, slice int")
