"""As-of values along a timeline, for keys with any number of rows.

What a key's latest value was at some moment is a running maximum over its
rows in order of time.  A window over the whole key would put a key's full
history into one task.  Here the timeline is cut into slots: each slot is
worked through by itself, and starts with what the slots before it came to,
which is one small row per key and slot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.functions.timefmt import MS_PER_HOUR


def with_latest(
    rows: DataFrame,
    key: list[str],
    at: str,
    values: dict[str, Column],
    earlier_only: bool = False,
    slot_ms: int = MS_PER_HOUR,
) -> DataFrame:
    """Add for each of ``values`` the greatest one among the key's rows up to each row's time.

    ``at`` is in epoch milliseconds.  Rows of the same time see each other, or
    with ``earlier_only`` only what came before that time.  Null values count
    as none, null keys are keys like any other.  A value should begin with the
    time, so that the greatest is the latest.
    """
    slotted = rows.select("*", F.floor(F.col(at) / slot_ms).alias("_slot"), *(value.alias(f"_value_{n}") for n, value in values.items()))
    tops = slotted.groupBy(*key, "_slot").agg(*(F.max(f"_value_{n}").alias(n) for n in values))
    before = Window.partitionBy(*key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select(
        *(F.col(c).alias(f"_key_{c}") for c in key),
        F.col("_slot").alias("_at_slot"),
        *(F.max(n).over(before).alias(f"_carried_{n}") for n in values),
    )
    until = -1 if earlier_only else Window.currentRow
    inside = Window.partitionBy(*key, "_slot").orderBy(at).rangeBetween(Window.unboundedPreceding, until)
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in key], F.col("_slot") == F.col("_at_slot"))
    seen = slotted.select("*", *(F.max(f"_value_{n}").over(inside).alias(f"_inside_{n}") for n in values))
    return seen.join(carried, same).select(*rows.columns, *(F.coalesce(f"_inside_{n}", f"_carried_{n}").alias(n) for n in values))
