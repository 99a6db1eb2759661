"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words.  Its documents share one expected
number of copies, target / size of the source.  Lining the documents up by
length and summing these expectations, a document is emitted once for each
integer that its stretch of the running sum crosses, after one random offset
per source.  Lengths are thereby sampled evenly and the words taken come close
to the target.  Expectations are fixed-point integers, so totals are exact,
reruns agree, and nobody exceeds ``max_copies``.

Only ids, sources and sizes are sorted.  Defined results: a null text has size
0; a null source is a source of its own, ordered last; rows repeating an id,
source and size are one document, taken or left together; an empty table gives
an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.running import with_total_before
from cellar.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
COPY_BITS = 20
ONE_COPY = 1 << COPY_BITS
TOTAL_SHARE = 1.5
MAX_COPIES = 2


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weight: Column, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES
) -> DataFrame:
    """``source, source_size, target`` from ``sizes(source, size)``.

    The targets add up to ``total_share`` of all sizes, in proportion to
    ``weight`` (positive, may use ``source_rank``, 0 for the first source by
    code point), but none exceeds ``max_copies`` times its source: what a full
    source leaves over goes to the others by weight.  Sources fill up in the
    order of capacity per weight, so one pass over them finds the common level.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name, by_room = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("_room", "source_rank")
    everything = Window.partitionBy()
    ranked = (
        sources.withColumn("source_rank", F.row_number().over(by_name) - 1)
        .withColumn("_weight", weight.cast("double"))
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("_room", F.col("_cap") / F.col("_weight"))
    )
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(everything) * F.lit(total_share)
    level = (wanted - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(onwards)
    return (
        ranked.withColumn("_level", level)
        .withColumn("_open", F.max(F.when(F.col("_level") < F.col("_room"), F.col("_level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.least("_cap", F.coalesce(F.col("_open") * F.col("_weight"), F.col("_cap"))).alias("target"),
        )
    )


def choose_copies(sized: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Each distinct ``doc_id, source, size`` of ``sized`` with its ``copies`` and its source's figures."""
    goal = targets.select(F.col("source").alias("_source"), "source_size", "target")
    expected = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * ONE_COPY)).otherwise(0)
    spread = (
        sized.select("doc_id", "source", "size")
        .distinct()
        .join(goal, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("_expected", expected.cast("long"))
    )
    lined_up = with_total_before(spread, "source", ["size", "doc_id"], "_expected", "_before")
    start = F.col("_before") + F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(ONE_COPY))
    crossed = F.shiftright(start + F.col("_expected"), COPY_BITS) - F.shiftright(start, COPY_BITS)
    return lined_up.withColumn("copies", crossed.cast("int")).drop("_before", "_expected")


def mix_sources(docs: DataFrame, weight: Column, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; columns unchanged."""
    each = F.struct(*(f"`{c}`" for c in docs.columns)).alias("row")  # apart from the columns made here, whatever their names
    sized = docs.select(each, "doc_id", "source", word_count(F.col("text")).alias("size"))
    narrow = sized.drop("row")
    copies = choose_copies(narrow, source_targets(narrow, weight), seed).where("copies > 0")
    chosen = copies.select(F.col("doc_id").alias("_id"), F.col("source").alias("_of"), F.col("size").alias("_words"), "copies")
    same = (
        F.col("doc_id").eqNullSafe(F.col("_id"))
        & F.col("source").eqNullSafe(F.col("_of"))
        & (F.col("size") == F.col("_words"))
    )
    return sized.join(chosen, same).select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def repeating_weights(*weights: float) -> Column:
    """The given weights for the sources in order, starting over after the last."""
    return F.element_at(F.array(*map(F.lit, weights)), (F.col("source_rank") % len(weights) + 1).cast("int"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with sources weighing 5, 2, 1 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    copies = choose_copies(sized, source_targets(sized, repeating_weights(5, 2, 1)))
    repeats = sized.groupBy("doc_id", "source", "size").count().select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_of"), F.col("size").alias("_words"), "count"
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_of")) & (F.col("size") == F.col("_words"))
    return copies.join(repeats, same).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("count")))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
