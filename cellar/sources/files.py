"""Landed byte files: decoding by charset and splitting into lines.

Files arrive as rows ``path, content`` (the shape of Spark's ``binaryFile``
source) and are decoded in the charset their landing folder names.  Bytes
that are invalid in the charset become U+FFFD; a UTF-8 byte-order mark stays
as U+FEFF; line ends are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.text import lf_pieces
from cellar.session import java_charsets

# Landing folders and the charset of the files under each.
LANDING_CHARSETS = {"/landing/utf-8/": "UTF-8", "/landing/gbk/": "GBK"}

REPLACEMENT_CHAR = "\ufffd"

FILE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
_BINARY_FILE_SCHEMA = FILE_SCHEMA.replace("modification_time", "modificationTime")


def binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path`` as ``path, modification_time, length, content``."""
    return spark.read.format("binaryFile").load(path)


def arriving_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files as they land under ``path``, at any depth, as a stream of ``FILE_SCHEMA``."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).withColumnRenamed("modificationTime", "modification_time")


def decode_by_folder(
    spark: SparkSession, files: DataFrame, charsets: dict[str, str] | None = None
) -> DataFrame:
    """Add ``text``: each file's content decoded in its folder's charset.

    Files outside every listed folder get a null text.  An empty file gives
    the empty text.
    """
    charsets = charsets or LANDING_CHARSETS
    # Spark fixes the charset rules of ``decode`` when the plan is analysed,
    # so the DataFrame is built inside the block.
    with java_charsets(spark):
        text = None
        for folder, charset in charsets.items():
            branch = F.decode(F.col("content"), charset)
            cond = F.col("path").startswith(folder)
            text = F.when(cond, branch) if text is None else text.when(cond, branch)
        return files.withColumn("text", text)


def split_pieces(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per LF-separated piece: adds ``piece`` (from 1) and ``line``.

    Trailing empty pieces are dropped, empty lines inside are kept, a CR
    before an LF stays at the end of its piece, an empty text gives one empty
    piece and a text made only of LFs gives none.
    """
    exploded = texts.select(
        "*", F.posexplode(lf_pieces(F.col(text_col))).alias("_pos", "line")
    )
    return exploded.withColumn("piece", (F.col("_pos") + 1).cast("int")).drop("_pos")
