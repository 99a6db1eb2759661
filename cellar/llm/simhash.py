"""SimHash near-duplicates: fingerprints linked when few bits differ.

A fingerprint sets each bit that most shingle hashes of the text set.  Two
fingerprints with at most two differing bits are found without comparing all
pairs:

1. Embed every distinct fingerprint as its bit counts per 2-bit segment.  The
   Manhattan distance of two such vectors is never more than the number of
   differing bits.
2. Range-join on the grid of count vectors: each fingerprint enters its own cell
   and the cells one step away, so those within distance two share a cell.
   Cells that only one fingerprint enters are done with.
3. Verify exactly within the shared cells.  Two fingerprints differ in at most
   two bits exactly when one value is within one bit of both.  So each writes
   out itself and its one-bit neighbours, but only those that lie in a cell it
   shares.  Linking every fingerprint that reaches a value to the smallest one
   keeps all connections with a number of links that is linear in the group.

Defined results: null and blank texts have fingerprint zero and link like any
other; repeated rows share their fingerprint and component; a null id counts
as larger than all others and belongs to its group's component.  Only texts
make groups: rows whose ids are equal or null stay apart if their texts differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.arrays import text_column
from cellar.llm.components import smallest_reachable
from cellar.llm.frames import add_columns
from cellar.session import work_root
from cellar.sources.tables import read_table

HASH_SEED = 42
SHINGLE_WORDS = 3
LOW_BITS = 0x5555555555555555  # the lower bit of each 2-bit segment


def fingerprint_text(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one text's lower-cased word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(b" ".join(words), HASH_SEED)
    shifted = [words[i:] for i in range(shingle_words)]
    hashes = [digest(shingle, HASH_SEED) for shingle in map(b" ".join, zip(*shifted, strict=False))]
    return majority_bits(np.array(hashes, dtype=np.uint64))


def majority_bits(hashes: np.ndarray, piece: int = 1 << 16) -> int:
    """The bits set in more than half of ``hashes``."""
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), piece):
        octets = hashes[at : at + piece].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Append ``simhash``, the fingerprint's 64 bits as a signed long."""

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        values = [fingerprint_text(text, shingle_words) for text in text_column(batch, "text")]
        return {"simhash": np.array(values, dtype=np.uint64).view(np.int64)}

    return add_columns(docs, ["text"], run, "simhash long")


def _segment_counts(bits: Column) -> Column:
    """How many bits are set in each 2-bit segment, in the segment's own place."""
    low, high = bits.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(LOW_BITS))
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _one_step_around(counts: Column) -> Column:
    """A grid cell and those with one count higher or lower by one."""
    steps = []
    for low in range(0, 64, 2):
        count = F.shiftrightunsigned(counts, low).bitwiseAND(F.lit(3))
        between_0_and_1, between_1_and_2 = (F.shiftleft(F.lit(bits).cast("long"), low) for bits in (1, 3))
        steps += [F.when(count < 2, counts.bitwiseXOR(between_0_and_1)), F.when(count > 0, counts.bitwiseXOR(between_1_and_2))]
    return F.array_compact(F.array(counts, *steps))


def _values_in_cell(bits: Column, cell: Column) -> Column:
    """The fingerprint itself and its one-bit neighbours, as far as they lie in ``cell``, a step away at most."""
    low = _segment_counts(bits).bitwiseXOR(cell).bitwiseAND(F.lit(LOW_BITS))
    flipped = F.array(bits.bitwiseXOR(low), bits.bitwiseXOR(F.shiftleft(low, 1)))
    return F.when(low == 0, F.array(bits)).otherwise(F.filter(flipped, lambda value: _segment_counts(value) == cell))


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` joining all of ``prints(simhash, node)`` within two differing bits.

    ``simhash`` is unique.  The links connect exactly the fingerprints that a
    chain of such neighbours connects; they are not all the pairs.
    """
    placed = prints.select("simhash", "node", F.explode(_one_step_around(_segment_counts(F.col("simhash")))).alias("cell"))
    shared = placed.groupBy("cell").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    entries = placed.join(shared.select("cell"), "cell", "left_semi").select(
        "node", F.explode(_values_in_cell(F.col("simhash"), F.col("cell"))).alias("entry")
    )
    first = entries.groupBy("entry").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    return entries.join(first.select("entry", "low"), "entry").select(F.col("node").alias("a"), F.col("low").alias("b")).where("a <> b")


def _grouped(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, text_hash, simhash, component`` of every row; a component is named by one of its fingerprints."""
    work_root(docs.sparkSession)
    hashed = docs.select("doc_id", "text", _text_hash().alias("text_hash"))
    marked = add_fingerprints(hashed, shingle_words).select("doc_id", "text_hash", "simhash").checkpoint()
    prints = marked.select("simhash", F.col("simhash").alias("node")).distinct().checkpoint()
    components = smallest_reachable(link_fingerprints(prints)).withColumnRenamed("node", "simhash")
    return marked.join(components, "simhash", "left").withColumn("component", F.coalesce("component", "simhash"))


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, simhash, component_id`` of every row of ``docs(doc_id, text)``."""
    rows = _grouped(docs, shingle_words)
    least = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "component").select("doc_id", "simhash", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, a row with its smallest id.

    Where that id is on several rows of the group, the one with the smallest text hash stays.
    """
    alike = _grouped(docs, shingle_words).groupBy("component", "doc_id", "text_hash").agg(F.count("*").alias("rows"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash", "rows")).alias("first")
    chosen = alike.groupBy("component").agg(first).select(
        F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"), F.col("first.rows").alias("_rows")
    )
    each = F.struct(*(f"`{c}`" for c in docs.columns)).alias("row")  # apart from the columns made here, whatever their names
    hashed = docs.select(each, "doc_id", _text_hash().alias("text_hash"))
    rows = hashed.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
    alone = rows.where("_rows = 1").select("row.*")
    same = Window.partitionBy("_id", "_hash").orderBy("_hash")
    repeated = rows.where("_rows > 1").withColumn("_at", F.row_number().over(same))
    return alone.union(repeated.where("_at = 1").select("row.*"))


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
