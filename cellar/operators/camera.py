"""Camera events from the message log: validation, positions and the ingest rule.

A record is *good* when its value is a JSON object whose ``time`` is exactly
``yyyy-MM-dd HH:mm:ss`` with a real calendar date (read as UTC).  Otherwise
it is bad, with the first reason that applies: ``null_value``, ``bad_json``,
``bad_time``.  The camera is never a reason: a missing or null camera is the
text ``'null'`` and a numeric camera keeps its digits.

The log may deliver a record twice at the same (topic, partition, offset);
such copies are identical, so "once per position" is a de-duplication on
those three columns.  Jobs project the narrow parsed columns first and
de-duplicate after, so the shuffle carries small rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions.events import EVENT_FIELDS, camera_text, event_row_key, is_json_object, json_fields, number_as_written
from cellar.functions.timefmt import epoch_millis, parse_utc_rolling, parse_utc_strict
from cellar.sources.tables import POSITION

CAMERA_TABLE = "camera_events"
CAMERA_FAMILY = "info"
CAMERA_QUALIFIER = "origin"


def parse_records(records: DataFrame, more: tuple[str, ...] = (), variants: tuple[str, ...] = ()) -> DataFrame:
    """Add parsed columns to message-log records (batch or streaming).

    Added: ``camera`` (text, ``'null'`` when missing), ``plate``,
    ``event_time`` (UTC instant or null), ``event_ms``, ``broker_ms``,
    ``lag_ms`` (broker minus event time, ms), ``row_key`` and ``reason``
    (null for good records).  The event's fields ``more`` are added as text,
    ``variants`` with the type that they have in the JSON text.
    """
    # Parsed values come out of one-row generators: what is made from them then
    # stays above, instead of each use getting a copy of the parse.
    fields = json_fields(F.col("value"), tuple(dict.fromkeys((*EVENT_FIELDS, *more))), variants)
    parsed = records.select("*", F.inline(F.array(F.struct(fields.alias("_j")))))
    text = lambda name: number_as_written(F.col(f"_j.{name}"), F.col("value"), name).alias(name)
    made = F.struct(parse_utc_strict(F.col("_j.time")).alias("event_time"), camera_text(text("camera")).alias("camera"), *map(text, more))
    timed = parsed.select("*", F.inline(F.array(made)))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~is_json_object(F.col("_j")), F.lit("bad_json"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
    )
    return timed.select(
        *records.columns,
        "camera",
        F.col("_j.plate").alias("plate"),
        *more,
        *(F.col(f"_j.{name}").alias(name) for name in variants),
        "event_time",
        epoch_millis("event_time").alias("event_ms"),
        epoch_millis("timestamp").alias("broker_ms"),
        (epoch_millis("timestamp") - epoch_millis("event_time")).alias("lag_ms"),
        event_row_key(F.col("camera"), F.col("event_time")).alias("row_key"),
        reason.alias("reason"),
    )


def once_per_position(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    The log promises that rows at one position are identical copies, so so
    are any columns derived from them; a plain ``distinct`` therefore keeps
    one row per position.  It plans as a hash aggregate on the (narrow)
    columns, where ``dropDuplicates`` would need a sort-based ``first()``.
    """
    missing = [c for c in POSITION if c not in df.columns]
    if missing:
        raise ValueError(f"position columns missing: {missing}")
    return df.distinct()


def good_events(records: DataFrame, columns: list[str]) -> DataFrame:
    """Good records once per position, narrowed to ``columns`` (plus position)."""
    parsed = parse_records(records).where(F.col("reason").isNull())
    keep = list(dict.fromkeys(POSITION + columns))
    return once_per_position(parsed.select(*keep))


def recovered_events(records: DataFrame) -> DataFrame:
    """Records rejected for their time alone, once per position, with that time read again by looser rules.

    Adds ``event_time`` (null where it still can't be read) and its ``row_key``.
    """
    rejected = parse_records(records, more=("time",)).where(F.col("reason") == "bad_time")
    kept = [*POSITION, "key", "value", "camera", "broker_ms"]
    again = once_per_position(rejected.select(*kept, parse_utc_rolling("time").alias("event_time")))
    return again.withColumn("row_key", event_row_key(F.col("camera"), F.col("event_time")))


def rejected_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Bad records once per position, with their ``reason`` (and ``columns``)."""
    parsed = parse_records(records).where(F.col("reason").isNotNull())
    return once_per_position(parsed.select(*POSITION, *(columns or []), "reason"))


def ingested_values(events: DataFrame) -> DataFrame:
    """What the ingest keeps of good ``events``: ``row_key, value``."""
    return events.groupBy("row_key").agg(F.max(ingest_winner_order()).alias("_kept")).select("row_key", "_kept.value")


def ingest_winner_order():
    """The order that picks which record a row key keeps: greatest broker time
    in ms, then greatest offset, then greatest value."""
    return F.struct(F.col("broker_ms"), F.col("offset"), F.col("value"))


def ingest_cells(good: DataFrame) -> DataFrame:
    """Good records as cells of the camera table, in the cell-store log schema.

    ``version`` is the broker time in ms and ``mutation_id`` the log offset,
    so the store's newest-wins rule equals the ingest rule and a replayed
    record writes an identical cell.
    """
    return good.select(
        F.col("offset").alias("mutation_id"),
        F.lit(CAMERA_TABLE).alias("table_name"),
        "row_key",
        F.lit(CAMERA_FAMILY).alias("family"),
        F.lit(CAMERA_QUALIFIER).alias("qualifier"),
        F.col("broker_ms").alias("version"),
        F.lit("put").alias("op"),
        "value",
    )
