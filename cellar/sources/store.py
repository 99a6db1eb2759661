"""A cell store kept as Parquet folders on shared storage.

Layout under the store root::

    ddl/                    table requests (create, drop, exists, list), appended
    catalog/                table_name, families, max_versions (when no ddl/ log)
    tables/<name>/          a table declared by the stream that fills it (the same)
    log/commit=<c>/         the write log, one folder for each write
    commits/<c>/            one row naming a write, added once it is complete
    compacted/<id>/cells/   the visible state that a compaction found
    compacted/<id>/deletes/ each row's newest delete
    compacted/<id>/commits/ all writes that went into it
    compactions/<id>/       one row naming a compaction, added once it is complete

A read takes the newest complete compaction and every complete write that did
not go into it.  Writers never need to know about compactions, however long
they take, and a failed write or compaction is never seen.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.operators.catalog import catalog_from_ddl, ddl_results
from cellar.operators.cells import accepted, cell_versions, newest_cells, wide_rows
from cellar.session import path_exists
from cellar.sources.tables import MUTATION_SCHEMA

DDL_SCHEMA = (
    "ddl_id bigint, action string, table_name string, families array<string>, "
    "max_versions int, requested_at timestamp"
)
_CATALOG_SCHEMA = "table_name string, families array<string>, max_versions int"


def _new_name() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def run_ddl(
    spark: SparkSession,
    root: str,
    action: str,
    table_name: str | None = None,
    families: list[str] | None = None,
    max_versions: int | None = None,
) -> str:
    """Apply one table request (``create``, ``drop``, ``exists``, ``list``) to
    the store and return its result, by the rules of
    :mod:`cellar.operators.catalog`.

    The request is appended to the store's DDL log; the catalog is that
    log's outcome, so it is never rewritten in place.
    """
    ddl_id = time.time_ns()
    request = spark.createDataFrame(
        [(ddl_id, action, table_name, families, max_versions, None)], DDL_SCHEMA
    ).withColumn("requested_at", F.current_timestamp())
    request.write.mode("append").parquet(f"{root}/ddl")
    results = ddl_results(spark.read.parquet(f"{root}/ddl"))
    return results.where(F.col("ddl_id") == ddl_id).first()["result"]


def create_table(spark: SparkSession, root: str, name: str, families: list[str], max_versions: int | None = None) -> str:
    """``created``, ``exists`` (left unchanged) or ``error`` (a family listed twice)."""
    return run_ddl(spark, root, "create", name, families, max_versions)


def drop_table(spark: SparkSession, root: str, name: str) -> str:
    """``dropped``, or ``error`` for a table that does not exist."""
    return run_ddl(spark, root, "drop", name)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return run_ddl(spark, root, "exists", name) == "true"


def list_tables(spark: SparkSession, root: str) -> list[str]:
    listed = run_ddl(spark, root, "list")
    return listed.split(",") if listed else []


def write_catalog(catalog: DataFrame, root: str) -> None:
    catalog.select("table_name", "families", "max_versions").write.mode("overwrite").parquet(f"{root}/catalog")


def ensure_catalog(spark: SparkSession, catalog: DataFrame, root: str) -> None:
    """Write the catalog unless the store already has one (restarts keep it)."""
    if not path_exists(spark, f"{root}/catalog") and not path_exists(spark, f"{root}/ddl"):
        write_catalog(catalog, root)


def declare_table(spark: SparkSession, root: str, name: str, families: list[str], max_versions: int = 1) -> None:
    """Add a table to the store unless it has it, whoever else adds tables meanwhile."""
    if path_exists(spark, f"{root}/ddl"):
        create_table(spark, root, name, families, max_versions)
    else:
        definition = spark.createDataFrame([(name, families, max_versions)], _CATALOG_SCHEMA)
        definition.write.mode("ignore").parquet(f"{root}/tables/{name}")


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The store's tables: the outcome of its DDL log when it has one, else
    the catalog written for it and the tables declared since."""
    if path_exists(spark, f"{root}/ddl"):
        return catalog_from_ddl(spark.read.parquet(f"{root}/ddl"))
    if not path_exists(spark, f"{root}/tables"):
        return spark.read.parquet(f"{root}/catalog")
    declared = spark.read.schema(_CATALOG_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/tables")
    if not path_exists(spark, f"{root}/catalog"):
        return declared
    written = spark.read.parquet(f"{root}/catalog")
    return written.unionByName(declared.join(written, "table_name", "left_anti"))


def _record(spark: SparkSession, folder: str, name: str) -> None:
    # In a folder of its own: jobs that append to one folder at once can undo each other's files.
    spark.range(0, 1, 1, 1).select(F.lit(name).alias("name")).write.mode("overwrite").parquet(f"{folder}/{name}")


def _recorded(spark: SparkSession, folder: str) -> DataFrame:
    if not path_exists(spark, folder):
        return spark.createDataFrame([], "name string")
    return spark.read.schema("name string").option("recursiveFileLookup", "true").parquet(folder)


def _as_log(mutations: DataFrame) -> DataFrame:
    # Rows are sorted by key within each written file, so Parquet min/max
    # statistics let row-key predicates skip row groups (a local sort, no shuffle).
    log = mutations.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MUTATION_SCHEMA.fields])
    return log.sortWithinPartitions("table_name", "row_key")


def append_mutations(spark: SparkSession, mutations: DataFrame, root: str) -> str:
    """Append mutations (mutation schema) to the log in one write; returns the write's name."""
    commit = f"w{_new_name()}"
    write_commit(spark, mutations, root, commit)
    return commit


def write_commit(spark: SparkSession, mutations: DataFrame, root: str, commit: str) -> None:
    """Write mutations under the given name, replacing an earlier attempt.

    Streaming jobs name writes after their stream and micro-batch, so a batch
    that is replayed after a failure rewrites the same folder instead of
    adding rows twice, and several streams can fill one store.
    """
    _as_log(mutations).write.mode("overwrite").parquet(f"{root}/log/commit={commit}")
    _record(spark, f"{root}/commits", commit)


def _newest_compaction(spark: SparkSession, root: str) -> str | None:
    name = _recorded(spark, f"{root}/compactions").agg(F.max("name")).first()[0]
    return name and f"{root}/compacted/{name}"


def _current_log(spark: SparkSession, root: str, commits: DataFrame) -> DataFrame:
    """The newest compaction and those of ``commits`` that did not go into it."""
    compaction = _newest_compaction(spark, root)
    mutations = spark.createDataFrame([], MUTATION_SCHEMA)
    seen = commits.select("name", F.lit(0).alias("compacted"))
    if compaction:
        mutations = spark.read.schema(MUTATION_SCHEMA).parquet(f"{compaction}/cells", f"{compaction}/deletes")
        seen = seen.union(spark.read.parquet(f"{compaction}/commits").select("name", F.lit(1)))
    if path_exists(spark, f"{root}/log"):
        # The names choose partitions of the log: Spark reads no file of the others.
        waiting = seen.groupBy("name").agg(F.max("compacted").alias("compacted")).where("compacted = 0")
        log = spark.read.schema(T.StructType([*MUTATION_SCHEMA, T.StructField("commit", T.StringType())])).parquet(f"{root}/log")
        rest = log.join(waiting, F.col("commit") == F.col("name"), "left_semi")
        mutations = mutations.union(rest.drop("commit"))
    return mutations


def read_mutations(spark: SparkSession, root: str) -> DataFrame:
    """The store's log: its newest compaction and all complete writes since."""
    return _current_log(spark, root, _recorded(spark, f"{root}/commits"))


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    """The cells of the newest compaction (mutation schema)."""
    compaction = _newest_compaction(spark, root)
    return spark.read.parquet(f"{compaction}/cells") if compaction else spark.createDataFrame([], MUTATION_SCHEMA)


def compact(spark: SparkSession, root: str) -> str:
    """Rewrite the log as its visible state; returns the folder of the compaction.

    Deleted, hidden and surplus versions are dropped; each kept version stays
    a put with its version, value and winning mutation id.  Each row's newest
    delete is kept beside the cells: a put that arrives late with an older
    version must remain hidden, exactly as it would be in the full log.
    """
    # The names are listed before the log is, so the files of all of them are there.
    commits = _recorded(spark, f"{root}/commits")
    log, catalog = _current_log(spark, root, commits), read_catalog(spark, root)
    puts = cell_versions(log, catalog).withColumn("op", F.lit("put"))
    deletes = (
        accepted(log, catalog)
        .where(F.col("op") == "delete")
        .groupBy("table_name", "row_key", "op")
        .agg(F.max(F.struct("version", "mutation_id")).alias("newest"))
        .select("table_name", "row_key", "op", "newest.*", *(F.lit(None).alias(c) for c in ("family", "qualifier", "value")))
    )
    name = _new_name()
    folder = f"{root}/compacted/{name}"
    for part, rows in (("cells", puts), ("deletes", deletes)):
        # Each file covers its own range of keys, so point reads skip files.
        _as_log(rows.repartitionByRange("table_name", "row_key")).write.parquet(f"{folder}/{part}")
    commits.distinct().write.parquet(f"{folder}/commits")
    _record(spark, f"{root}/compactions", name)
    return folder


def read_row(spark: SparkSession, root: str, table: str, row_key: str) -> DataFrame:
    """The newest cells of one row: ``family, qualifier, version, value``; no rows for a missing one.

    Files of the log are sorted by row key, so the scan skips most of them.
    """
    cells = newest_cells(read_mutations(spark, root), read_catalog(spark, root), rows=F.col("row_key") == row_key, tables=[table])
    return cells.select("family", "qualifier", "version", "value")


def read_rows(spark: SparkSession, root: str, table: str, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """A whole table with one row per ``row_key``; ``columns`` gives the ``(family, qualifier)`` of each column."""
    return wide_rows(newest_cells(read_mutations(spark, root), read_catalog(spark, root), tables=[table]), columns)
