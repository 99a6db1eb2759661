"""The keyed-table catalog, rebuilt from an ordered log of DDL requests.

Requests are ``create``, ``drop``, ``exists`` and ``list``, applied in
``ddl_id`` order to an empty catalog; names compare exactly.

* create: an existing name gives ``exists`` and changes nothing; a family
  listed twice gives ``error``; otherwise the table is made with its families
  and ``max_versions`` (null means 1) and the result is ``created``.
* drop: an existing table is removed (``dropped``); a missing one is ``error``.
* exists: ``true`` or ``false``.
* list: the existing names in ascending UTF-8 order joined by ``,``.

Whether a name exists before a request depends only on that name's earlier
requests, so the whole log is evaluated with window functions partitioned by
name -- no request-by-request loop.  Only ``list`` needs every name; it is
answered from each table's lifetime interval [created, dropped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_VERSIONS = 1

CATALOG_COLUMNS = ["table_name", "families", "max_versions"]


def _outcomes(ddl: DataFrame) -> DataFrame:
    by_name = Window.partitionBy("table_name").orderBy("ddl_id")
    before = by_name.rowsBetween(Window.unboundedPreceding, -1)
    after = by_name.rowsBetween(1, Window.unboundedFollowing)
    action = F.col("action")
    families_ok = F.coalesce(
        F.size(F.col("families")) == F.size(F.array_distinct(F.col("families"))), F.lit(True)
    )
    # A request that changes existence: a valid create makes the table exist
    # (or leaves it existing), a drop makes it absent (or leaves it absent).
    sets = F.when((action == "create") & families_ok, F.lit(True)).when(action == "drop", F.lit(False))
    named = ddl.where(F.col("table_name").isNotNull() & (action != "list"))
    exists_before = F.coalesce(F.last(sets, ignorenulls=True).over(before), F.lit(False))
    staged = named.withColumn("_exists_before", exists_before)
    result = (
        F.when(
            action == "create",
            F.when(F.col("_exists_before"), F.lit("exists"))
            .when(~families_ok, F.lit("error"))
            .otherwise(F.lit("created")),
        )
        .when(action == "drop", F.when(F.col("_exists_before"), F.lit("dropped")).otherwise(F.lit("error")))
        .when(action == "exists", F.when(F.col("_exists_before"), F.lit("true")).otherwise(F.lit("false")))
        .otherwise(F.lit("error"))
    )
    staged = staged.withColumn("result", result)
    dropped_at = F.first(F.when(F.col("result") == "dropped", F.col("ddl_id")), ignorenulls=True).over(after)
    return staged.withColumn("_dropped_at", F.when(F.col("result") == "created", dropped_at))


def lifetimes(ddl: DataFrame) -> DataFrame:
    """Each table's life: ``table_name, families, max_versions, created_at, dropped_at``.

    ``dropped_at`` is null while the table still exists.
    """
    out = _outcomes(ddl).where(F.col("result") == "created")
    return out.select(
        "table_name",
        "families",
        F.coalesce(F.col("max_versions"), F.lit(DEFAULT_MAX_VERSIONS)).cast("int").alias("max_versions"),
        F.col("ddl_id").alias("created_at"),
        F.col("_dropped_at").alias("dropped_at"),
    )


def catalog_from_ddl(ddl: DataFrame) -> DataFrame:
    """Tables existing after the whole log: ``table_name, families, max_versions``."""
    return lifetimes(ddl).where(F.col("dropped_at").isNull()).select(*CATALOG_COLUMNS)


def ddl_results(ddl: DataFrame) -> DataFrame:
    """One row per request: ``ddl_id, result``."""
    named = _outcomes(ddl).select("ddl_id", "result")
    lists = ddl.where(F.col("action") == "list").select("ddl_id")
    unnamed = ddl.where(F.col("table_name").isNull() & (F.col("action") != "list")).select(
        "ddl_id", F.lit("error").alias("result")
    )
    lives = lifetimes(ddl).select("table_name", "created_at", "dropped_at")
    alive = (F.col("created_at") < F.col("ddl_id")) & (
        F.col("dropped_at").isNull() | (F.col("ddl_id") < F.col("dropped_at"))
    )
    listed = (
        lists.join(lives, alive, "left")
        .groupBy("ddl_id")
        .agg(F.expr("listagg(table_name, ',') WITHIN GROUP (ORDER BY table_name)").alias("result"))
        .select("ddl_id", F.coalesce(F.col("result"), F.lit("")).alias("result"))
    )
    return named.unionByName(unnamed).unionByName(listed)
