"""Key/value lines of landed files, and how the cell store keeps them.

A key's current value is that of the newest file that mentions it: the
greatest modification time in milliseconds, then the greatest path, then the
last good line.  Files may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.timefmt import epoch_millis
from cellar.operators import pairs
from cellar.sources.files import REPLACEMENT_CHAR, decode_by_folder, split_pieces

LANDED_TABLE = "landed_pairs"
LANDED_FAMILY = "info"
VALUE, ORIGIN = "value", "origin"
_PIECE_DIGITS = 10


def landed_lines(spark: SparkSession, files: DataFrame, charsets: dict[str, str] | None = None) -> DataFrame:
    """The lines of ``files``, parsed: adds ``piece``, ``value`` (the line), ``key``, ``pair_value`` and ``bad_reason``.

    A line is bad if it holds undecodable bytes or fewer than two tokens.
    """
    texts = decode_by_folder(spark, files, charsets).drop("content")
    lines = split_pieces(texts).withColumnRenamed("line", "value").drop("text")
    undecodable = F.col("value").contains(REPLACEMENT_CHAR)
    return pairs.parse_pairs_ws(lines).withColumn(
        "bad_reason", F.when(undecodable, F.lit("undecodable")).otherwise(F.col("bad_reason"))
    )


def landed_cells(good: DataFrame) -> DataFrame:
    """Good lines as two cells each, in the cell-store log schema: the value, and where it came from.

    The store orders writes of one version by number and then by their text.
    Files of the same millisecond are told apart by path, which no number can
    state, so all origins have number 0 and a text that sorts by path, then
    line: the path, a NUL (which no path holds), the line number and the value.
    The origin decides which file a key follows; the plain value, kept for
    general reads of the store, can be that of another file of the same millisecond.
    """
    origin = F.concat("path", F.lit("\0"), F.lpad(F.col("piece").cast("string"), _PIECE_DIGITS, "0"), "pair_value")
    cell = lambda name, number, text: F.struct(F.lit(name).alias("qualifier"), number.cast("long").alias("mutation_id"), text.alias("value"))
    cells = F.array(cell(VALUE, F.col("piece"), F.col("pair_value")), cell(ORIGIN, F.lit(0), origin))
    return good.select(
        F.lit(LANDED_TABLE).alias("table_name"),
        F.col("key").alias("row_key"),
        F.lit(LANDED_FAMILY).alias("family"),
        epoch_millis("modification_time").alias("version"),
        F.lit("put").alias("op"),
        F.inline(cells),
    )


def current_pairs(cells: DataFrame) -> DataFrame:
    """``row_key, value, version, path`` from the table's newest cells."""
    origin = F.col("value")
    path = F.substring_index(origin, "\0", 1)
    value = origin.substr(F.length(path) + F.lit(2 + _PIECE_DIGITS), F.length(origin))
    return cells.where((F.col("family") == LANDED_FAMILY) & (F.col("qualifier") == ORIGIN)).select(
        "row_key", value.alias("value"), "version", path.alias("path")
    )
