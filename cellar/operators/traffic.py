"""What camera events say about traffic: trips of vehicles, silent cameras, peak hours, travel times.

The first three first reduce events to one small row per key and stretch of time --
partially in every task, before any shuffle -- and only then look along the
timeline.  A plate or camera that holds a large part of all events therefore
puts no more rows into one task than its timeline has stretches.  Travel times
need every sighting; they look along the timeline one day at a time.

Input events are good records once per log position (see
:mod:`cellar.operators.camera`) with ``event_ms``, the event time in epoch ms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.functions.timefmt import MS_PER_DAY, MS_PER_HOUR, MS_PER_MINUTE, utc_date_text

TRIP_GAP_MS = 30 * MS_PER_MINUTE
OUTAGE_MS = MS_PER_DAY
QUARTER_MS = 15 * MS_PER_MINUTE
QUARTERS_A_DAY = MS_PER_DAY // QUARTER_MS
QUARTERS_AN_HOUR = 4


def vehicle_trips(events: DataFrame, gap_ms: int = TRIP_GAP_MS) -> DataFrame:
    """Trips per ``plate``: sightings no more than ``gap_ms`` apart, from ``events(plate, camera, event_ms)``.

    Sightings within one stretch of ``gap_ms`` always belong to one trip, so
    trips are put together from stretches.  At equal times the order is that
    of the camera text.
    """
    stretch = F.floor(F.col("event_ms") / gap_ms)
    # Used twice below.  With nulls left out here, and the count asked for in both uses (it is never 0),
    # Spark sees the same rows in the two and reads the events once.
    sighted = (
        events.where(F.col("plate").isNotNull() & stretch.isNotNull())
        .groupBy("plate", stretch.alias("stretch"), "camera")
        .agg(F.min("event_ms").alias("first"), F.max("event_ms").alias("last"), F.count(F.lit(1)).alias("sightings"))
        .where("sightings > 0")
    )
    along = Window.partitionBy("plate").orderBy("stretch")
    stretches = sighted.groupBy("plate", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    before = F.lag("last").over(along)
    opened = stretches.withColumn("opens", F.when(before.isNull() | (F.col("first") - before > gap_ms), F.col("first")))
    trips = opened.select("plate", "stretch", F.last("opens", ignorenulls=True).over(along).alias("started"))
    per_camera = (
        sighted.join(trips, ["plate", "stretch"])
        .groupBy("plate", "started", "camera")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("sightings").alias("sightings"))
    )
    return per_camera.groupBy("plate", "started").agg(
        F.max("last").alias("ended"),
        F.min_by("camera", F.struct("first", "camera")).alias("first_camera"),
        F.max_by("camera", F.struct("last", "camera")).alias("last_camera"),
        F.sum("sightings").alias("sightings"),
        F.count(F.lit(1)).alias("cameras"),
    ).select(
        "plate", F.timestamp_millis("started").alias("started"), F.timestamp_millis("ended").alias("ended"),
        "first_camera", "last_camera", "sightings", "cameras",
    )


def camera_moves(events: DataFrame, gap_ms: int = TRIP_GAP_MS) -> DataFrame:
    """Each step of a vehicle from one camera to the next: ``from_camera, to_camera, arrived_ms, took_ms``.

    Two successive sightings of a ``plate`` are a move if their cameras differ
    and they lie no more than ``gap_ms`` (at most a day) apart; at equal times
    the order is that of the camera text.  Each day of a plate is ordered by
    itself, after the sightings of the day before that can still begin a move,
    so a plate that is read all the time is spread over as many tasks as days.
    """
    day = F.floor(F.col("event_ms") / MS_PER_DAY)
    also_next = F.col("event_ms") >= (day + 1) * MS_PER_DAY - gap_ms
    sighted = events.where(F.col("plate").isNotNull()).select(
        "plate", "camera", "event_ms", F.explode(F.when(also_next, F.array(day, day + 1)).otherwise(F.array(day))).alias("day")
    )
    along = Window.partitionBy("plate", "day").orderBy("event_ms", "camera")
    steps = sighted.select(
        F.lag("camera").over(along).alias("from_camera"),
        F.col("camera").alias("to_camera"),
        F.col("event_ms").alias("arrived_ms"),
        (F.col("event_ms") - F.lag("event_ms").over(along)).alias("took_ms"),
        (day == F.col("day")).alias("own"),
    )
    return steps.where(F.col("own") & (F.col("from_camera") != F.col("to_camera")) & (F.col("took_ms") <= gap_ms)).drop("own")


def travel_times(moves: DataFrame) -> DataFrame:
    """How long :func:`camera_moves` took, per pair of cameras and UTC hour of arrival.

    Event times are whole seconds, so a pair has few distinct durations and the
    exact median is found from their counts, which tasks add up before the shuffle.
    """
    return moves.groupBy("from_camera", "to_camera", F.floor(F.col("arrived_ms") / MS_PER_HOUR).alias("_hour")).agg(
        F.count(F.lit(1)).alias("vehicles"), F.min("took_ms").alias("fastest_ms"), F.percentile("took_ms", F.lit(0.5)).alias("median_ms")
    ).select(
        "from_camera", "to_camera", F.timestamp_millis(F.col("_hour") * MS_PER_HOUR).alias("hour"), "vehicles", "fastest_ms", "median_ms"
    )


def camera_outages(events: DataFrame, end_ms: int | None, longer_than_ms: int = OUTAGE_MS) -> DataFrame:
    """Stretches of more than ``longer_than_ms`` without an event per ``camera``, of ``events(camera, event_ms)``.

    A camera that is still silent at ``end_ms`` has an outage without an end.
    Within a stretch of that length there can be no outage, so the first and
    last event of each stretch are enough.
    """
    stretches = events.groupBy("camera", F.floor(F.col("event_ms") / longer_than_ms).alias("stretch")).agg(
        F.min("event_ms").alias("first"), F.max("event_ms").alias("last")
    )
    following = F.lead("first").over(Window.partitionBy("camera").orderBy("stretch"))
    gaps = stretches.withColumn("next", following).withColumn("gap_ms", F.coalesce("next", F.lit(end_ms).cast("long")) - F.col("last"))
    return gaps.where(F.col("gap_ms") > longer_than_ms).select(
        "camera", F.timestamp_millis("last").alias("silent_from"), F.timestamp_millis("next").alias("silent_to"), "gap_ms"
    )


def peak_hours(events: DataFrame) -> DataFrame:
    """Each camera's busiest four successive quarter-hours of every UTC day, of ``events(camera, event_ms)``.

    ``peak_hour_factor`` is the hour's events over four times those of its
    fullest quarter: 1 for even traffic, 0.25 if all came in one quarter.
    """
    quarters = events.groupBy("camera", F.floor(F.col("event_ms") / QUARTER_MS).alias("quarter")).agg(F.count(F.lit(1)).alias("events"))
    of_day = F.pmod("quarter", F.lit(QUARTERS_A_DAY))
    starts = F.sequence(
        F.greatest(of_day - (QUARTERS_AN_HOUR - 1), F.lit(0)), F.least(of_day, F.lit(QUARTERS_A_DAY - QUARTERS_AN_HOUR))
    )
    day = F.expr(f"quarter - pmod(quarter, {QUARTERS_A_DAY})")
    hours = quarters.select("camera", day.alias("day"), F.explode(starts).alias("start"), "events").groupBy("camera", "day", "start").agg(
        F.sum("events").alias("events"), F.max("events").alias("fullest")
    )
    best = hours.groupBy("camera", "day").agg(F.max(F.struct("events", (-F.col("start")).alias("earliest"), "fullest")).alias("peak"))
    start = F.timestamp_millis((F.col("day") - F.col("peak.earliest")) * QUARTER_MS)
    return best.select(
        "camera",
        utc_date_text(F.timestamp_millis(F.col("day") * QUARTER_MS)).alias("day"),
        start.alias("peak_start"),
        "peak.events",
        (F.col("peak.events") / (QUARTERS_AN_HOUR * F.col("peak.fullest"))).alias("peak_hour_factor"),
    )
