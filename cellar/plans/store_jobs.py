"""Jobs over the keyed, versioned cell store.

The store's state comes from its write log (``cell_mutations``) and its
catalog, rebuilt from the DDL log (``table_ddl``); see
:mod:`cellar.operators.cells` for the read rules and
:mod:`cellar.operators.catalog` for the DDL rules.  Jobs that write keep a
store folder (:mod:`cellar.sources.store`) under the run's output folder.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.events import camera_time_range
from cellar.operators import cells
from cellar.operators.camera import CAMERA_FAMILY, CAMERA_QUALIFIER, CAMERA_TABLE, good_events, ingested_values
from cellar.operators.catalog import catalog_from_ddl, ddl_results
from cellar.session import new_run_dir
from cellar.sources import store
from cellar.sources.sinks import write_text_by_tag
from cellar.sources.tables import MUTATION_SCHEMA, read_table, write_table

SCAN_CAP = 99_999
DELETE_AT = 1_711_929_600_000  # 2024-04-01T00:00:00Z, after every write in the log
CAMERA_PREFIX = "CX00417_"
RANGE_START_MS = 1_709_856_000_000  # 2024-03-08T00:00:00Z
RANGE_END_MS = 1_709_942_400_000  # 2024-03-09T00:00:00Z

CHANGES_FROM_MS = 1_709_856_000_000  # 2024-03-08T00:00:00Z
CHANGES_TO_MS = 1_710_460_800_000  # 2024-03-15T00:00:00Z
WRITES = 3

# The columns of a user's profile, and the cells that they come from.
PROFILE_COLUMNS = {
    "name": ("info", "name"),
    "seg": ("info", "seg"),
    "city": ("info", "city"),
    "visits": ("stat", "visits"),
    "last_seen": ("stat", "last_seen"),
}

CELL_KEY_OUT = ["row_key", "family", "qualifier", "version", "value"]

# SQL over views named table_ddl, cell_mutations and lookup_requests, stating
# the store's state: the catalog after the DDL log, then the visible versions.
STORE_STATE_CTE = """
WITH named AS (
  SELECT *, coalesce(len(families) = len(list_distinct(families)), true) AS families_ok
  FROM table_ddl WHERE table_name IS NOT NULL AND action <> 'list'
), steps AS (
  SELECT *, coalesce(last_value(CASE WHEN action = 'create' AND families_ok THEN true
                                     WHEN action = 'drop' THEN false END IGNORE NULLS)
                     OVER (PARTITION BY table_name ORDER BY ddl_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS existed
  FROM named
), created AS (
  SELECT * FROM steps WHERE action = 'create' AND families_ok AND NOT existed
), catalog AS (
  SELECT c.table_name, c.families, coalesce(c.max_versions, 1) AS max_versions
  FROM created c
  WHERE NOT EXISTS (SELECT 1 FROM steps d WHERE d.table_name = c.table_name AND d.action = 'drop'
                    AND d.existed AND d.ddl_id > c.ddl_id)
), accepted AS (
  SELECT m.*, c.max_versions FROM cell_mutations m JOIN catalog c USING (table_name)
  WHERE m.op = 'delete' OR (m.op = 'put' AND list_contains(c.families, m.family))
), deletes AS (
  SELECT table_name, row_key, max(version) AS deleted_at FROM accepted WHERE op = 'delete' GROUP BY ALL
), winners AS (
  SELECT * FROM (
    SELECT a.*, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier, version
                                   ORDER BY mutation_id DESC, value DESC NULLS FIRST) AS pick
    FROM accepted a WHERE op = 'put')
  WHERE pick = 1
), visible AS (
  SELECT w.* FROM winners w LEFT JOIN deletes d USING (table_name, row_key)
  WHERE d.deleted_at IS NULL OR w.version > d.deleted_at
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY version DESC) AS rank
  FROM visible
)
"""

TABLE_LIFECYCLE_SQL = STORE_STATE_CTE + """
, lives AS (
  SELECT c.table_name, c.ddl_id AS created_at,
         (SELECT min(d.ddl_id) FROM steps d
          WHERE d.table_name = c.table_name AND d.action = 'drop' AND d.existed AND d.ddl_id > c.ddl_id) AS dropped_at
  FROM created c
), listed AS (
  SELECT l.ddl_id, coalesce(string_agg(v.table_name, ',' ORDER BY v.table_name), '') AS result
  FROM table_ddl l
  LEFT JOIN lives v ON v.created_at < l.ddl_id AND (v.dropped_at IS NULL OR l.ddl_id < v.dropped_at)
  WHERE l.action = 'list'
  GROUP BY l.ddl_id
)
SELECT ddl_id, CASE
    WHEN action = 'create' THEN CASE WHEN existed THEN 'exists' WHEN NOT families_ok THEN 'error' ELSE 'created' END
    WHEN action = 'drop' THEN CASE WHEN existed THEN 'dropped' ELSE 'error' END
    WHEN action = 'exists' THEN CASE WHEN existed THEN 'true' ELSE 'false' END
    ELSE 'error' END AS result
FROM steps
UNION ALL SELECT ddl_id, result FROM listed
UNION ALL SELECT ddl_id, 'error' AS result FROM table_ddl WHERE table_name IS NULL AND action <> 'list'
"""

SCAN_TABLE_SQL = STORE_STATE_CTE + """
SELECT table_name, row_key, family, qualifier, version, value FROM ranked WHERE rank <= max_versions
"""

TABLE_CELL_COUNTS_SQL = STORE_STATE_CTE + """
SELECT c.table_name,
       count(DISTINCT r.row_key)::BIGINT AS rows,
       count(r.row_key) FILTER (WHERE r.rank = 1)::BIGINT AS cells,
       count(r.row_key)::BIGINT AS versions
FROM catalog c LEFT JOIN (SELECT * FROM ranked WHERE rank <= max_versions) r USING (table_name)
GROUP BY c.table_name
"""

GET_VERSIONS_SQL = STORE_STATE_CTE + """
SELECT row_key, family, qualifier, version, value FROM ranked
WHERE table_name = 'user_profile' AND rank <= least(3, max_versions)
  AND row_key IN (SELECT row_key FROM lookup_requests WHERE table_name = 'user_profile')
"""

SCAN_FILTER_SQL = STORE_STATE_CTE + """
SELECT row_key, family, qualifier, version, value FROM ranked
WHERE table_name = 'device_state' AND rank = 1 AND row_key IN (
  SELECT row_key FROM ranked
  WHERE table_name = 'device_state' AND rank = 1 AND family = 'state' AND qualifier = 'status' AND value = 'fault'
  ORDER BY row_key LIMIT 99999)
"""

SCAN_LIMIT_SQL = STORE_STATE_CTE + """
SELECT row_key, family, qualifier, version, value FROM ranked
WHERE table_name = 'user_profile' AND rank = 1 AND row_key IN (
  SELECT DISTINCT row_key FROM ranked WHERE table_name = 'user_profile' AND rank = 1
  ORDER BY row_key LIMIT 99999)
"""

CAMERA_TIME_RANGE_SCAN_SQL = STORE_STATE_CTE + """
SELECT row_key, value FROM ranked
WHERE table_name = 'camera_events' AND rank = 1 AND family = 'info' AND qualifier = 'origin'
  AND starts_with(row_key, 'CX00417_')
  AND TRY_CAST(regexp_extract(row_key, '_([^_]*)$', 1) AS BIGINT) >= 1709856000000
  AND TRY_CAST(regexp_extract(row_key, '_([^_]*)$', 1) AS BIGINT) < 1709942400000
"""

GET_FIRST_VALUE_SQL = STORE_STATE_CTE + """
SELECT k.row_key, CASE WHEN f.row_key IS NULL THEN '' ELSE f.value END AS value
FROM (SELECT DISTINCT row_key FROM lookup_requests WHERE table_name = 'user_profile' AND row_key IS NOT NULL) k
LEFT JOIN (
  SELECT row_key, value FROM (
    SELECT row_key, value, row_number() OVER (PARTITION BY row_key ORDER BY family NULLS FIRST, qualifier NULLS FIRST) AS n
    FROM ranked WHERE table_name = 'user_profile' AND rank = 1)
  WHERE n = 1) f USING (row_key)
"""

DELETE_ROWS_SQL = STORE_STATE_CTE + """
SELECT row_key, family, qualifier, version, value FROM ranked
WHERE table_name = 'device_state' AND rank = 1 AND (version > 1711929600000 OR row_key NOT IN (
  SELECT row_key FROM lookup_requests WHERE table_name = 'device_state' AND row_key IS NOT NULL))
"""

PUT_CELLS_SQL = STORE_STATE_CTE + """
SELECT table_name, row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                               ORDER BY version DESC, mutation_id DESC) AS n
  FROM accepted WHERE op = 'put')
WHERE n = 1
"""

PUT_BATCH_SQL = STORE_STATE_CTE + """
SELECT mutation_id, table_name, row_key, family, qualifier, version, op, value FROM accepted
"""

EXPORT_TABLE_BY_FAMILY_SQL = STORE_STATE_CTE + """
SELECT family AS tag, concat_ws(chr(9), table_name, row_key, coalesce(qualifier, ''), coalesce(value, '')) AS line
FROM ranked WHERE rank = 1
"""


def mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cell_mutations")


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_from_ddl(read_table(spark, tables_dir, "table_ddl"))


def _requested_keys(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    req = read_table(spark, tables_dir, "lookup_requests")
    return (
        req.where((F.col("table_name") == table) & F.col("row_key").isNotNull())
        .select("row_key")
        .distinct()
    )


def _write_clock_micros() -> int:
    # Sequence for rows this library writes: later writes sort after earlier ones.
    return time.time_ns() // 1000


def table_lifecycle(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Run the DDL log against an empty catalog; keeps the resulting catalog.

    The requests are kept as the store's DDL log, whose outcome is the
    store's catalog.  Returns one ``ddl_id, result`` row per request.
    """
    ddl = read_table(spark, tables_dir, "table_ddl")
    root = store_root or new_run_dir(spark, "table_lifecycle") + "/store"
    ddl.select("ddl_id", "action", "table_name", "families", "max_versions", "requested_at").write.mode(
        "append"
    ).parquet(f"{root}/ddl")
    return ddl_results(ddl)


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visible cell version of every table, up to the table's max_versions."""
    return cells.cell_versions(mutations(spark, tables_dir), catalog(spark, tables_dir)).select(*cells.CELL_OUT)


def compact_cell_store(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Rewrite the write log as its visible state, and return that.

    The log is loaded into a store folder and compacted there; readers go on
    with the log until the compacted table is completely written.
    """
    root = store_root or new_run_dir(spark, "compact_cell_store") + "/store"
    store.write_catalog(catalog(spark, tables_dir), root)
    store.append_mutations(spark, mutations(spark, tables_dir), root)
    store.compact(spark, root)
    return store.read_compacted(spark, root).select(*cells.CELL_OUT)


def table_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per existing table: visible rows, cells and versions (0 for empty tables)."""
    cat = catalog(spark, tables_dir)
    versions = cells.cell_versions(mutations(spark, tables_dir), cat)
    per_row = versions.groupBy("table_name", "row_key").agg(
        F.count(F.when(F.col("rank") == 1, 1)).alias("_cells"), F.count(F.lit(1)).alias("_versions")
    )
    per_table = per_row.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("_cells").cast("bigint").alias("cells"),
        F.sum("_versions").cast("bigint").alias("versions"),
    )
    return cat.select("table_name").join(per_table, "table_name", "left").select(
        "table_name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
        F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
    )


def store_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mutation of the write log with what became of it (``status``)."""
    out = cells.mutation_status(mutations(spark, tables_dir), catalog(spark, tables_dir))
    return out.select("mutation_id", "table_name", "row_key", "family", "qualifier", "version", "op", "status")


def get_first_value(spark: SparkSession, tables_dir: str, table: str = "user_profile") -> DataFrame:
    """For requested row keys: newest value of the row's first cell by
    (family, qualifier), or empty text when the row has no visible cell."""
    keys = _requested_keys(spark, tables_dir, table)
    return cells.first_values(mutations(spark, tables_dir), catalog(spark, tables_dir), table, keys)


def get_versions(spark: SparkSession, tables_dir: str, table: str = "user_profile", versions: int = 3) -> DataFrame:
    """For requested rows: each visible cell's newest versions (at most ``versions``)."""
    keys = _requested_keys(spark, tables_dir, table)
    found = cells.cell_versions(
        mutations(spark, tables_dir), catalog(spark, tables_dir), versions=versions, tables=[table], keys=keys
    )
    return found.select(*CELL_KEY_OUT)


def multi_get(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One answer per lookup request: the newest cells of the requested row,
    sorted by (family, qualifier); an empty list for a miss."""
    req = read_table(spark, tables_dir, "lookup_requests")
    answers = cells.lookup(mutations(spark, tables_dir), catalog(spark, tables_dir), req)
    return answers.select("request_id", "batch_id", "position", "cells")


def scan_filter(spark: SparkSession, tables_dir: str, table: str = "device_state", cap: int = SCAN_CAP) -> DataFrame:
    """Whole rows (newest cells) whose newest ``state:status`` is exactly
    ``fault``; the first ``cap`` matching rows in key order."""
    match = (F.col("family") == "state") & (F.col("qualifier") == "status") & (F.col("value") == "fault")
    rows = cells.rows_matching(mutations(spark, tables_dir), catalog(spark, tables_dir), table, match, cap)
    return rows.select(*CELL_KEY_OUT)


def scan_limit(spark: SparkSession, tables_dir: str, table: str = "user_profile", cap: int = SCAN_CAP) -> DataFrame:
    """Newest cells of the first ``cap`` rows of a table in row-key order."""
    newest = cells.newest_cells(mutations(spark, tables_dir), catalog(spark, tables_dir), tables=[table])
    return cells.first_rows(newest, cap).select(*CELL_KEY_OUT)


def camera_time_range_scan(
    spark: SparkSession,
    tables_dir: str,
    prefix: str = CAMERA_PREFIX,
    start_ms: int = RANGE_START_MS,
    end_ms: int = RANGE_END_MS,
) -> DataFrame:
    """One camera's stored events in [start, end) through the camera_time row key.

    The key prefix reaches the Parquet scan as a pushed filter; the time part
    after the last ``_`` is compared as an integer.
    """
    rows = camera_time_range(prefix, start_ms, end_ms)
    newest = cells.newest_cells(
        mutations(spark, tables_dir), catalog(spark, tables_dir), rows=rows, tables=["camera_events"]
    )
    origin = (F.col("family") == "info") & (F.col("qualifier") == "origin")
    return newest.where(origin).select("row_key", "value")


def delete_rows(spark: SparkSession, tables_dir: str, table: str = "device_state", store_root: str | None = None) -> DataFrame:
    """Delete the requested rows (all cells, all versions) and read the table back.

    The deletes are appended to the stored log at a version after every
    write; keys that do not exist change nothing.
    """
    root = store_root or new_run_dir(spark, "delete_rows") + "/store"
    store.write_catalog(catalog(spark, tables_dir), root)
    store.append_mutations(spark, mutations(spark, tables_dir).where(F.col("table_name") == table), root)
    keys = _requested_keys(spark, tables_dir, table)
    store.append_mutations(spark, cells.row_delete_mutations(keys, table, DELETE_AT, _write_clock_micros()), root)
    after = cells.newest_cells(store.read_mutations(spark, root), store.read_catalog(spark, root), tables=[table])
    return after.select(*CELL_KEY_OUT)


def export_table_by_family(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Newest values of all tables as tab-separated text, one folder per family."""
    newest = cells.newest_cells(mutations(spark, tables_dir), catalog(spark, tables_dir))
    lines = newest.select(
        F.col("family").alias("tag"),
        F.concat_ws("\t", "table_name", "row_key", F.coalesce("qualifier", F.lit("")), F.coalesce("value", F.lit(""))).alias("line"),
    )
    write_text_by_tag(lines, base or new_run_dir(spark, "export_table_by_family") + "/text", text_col="line")
    return lines


def put_cells(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Write every valid put of the log as a cell; the newest write of a cell wins.

    Puts to unknown tables or undeclared families go to quarantine.
    """
    root = store_root or new_run_dir(spark, "put_cells") + "/store"
    cat = catalog(spark, tables_dir)
    store.write_catalog(cat, root)
    checked = cells.validate(mutations(spark, tables_dir).where(F.col("op") == "put"), cat)
    write_table(checked.where(F.col("reject_reason").isNotNull()), root + "/quarantine")
    store.append_mutations(spark, checked.where(F.col("reject_reason").isNull()), root)
    stored = store.read_mutations(spark, root).where(F.col("op") == "put")
    return (
        stored.groupBy(*cells.CELL)
        .agg(F.max(F.struct("version", "mutation_id", "value")).alias("_w"))
        .select(*cells.CELL, F.col("_w.version").alias("version"), F.col("_w.value").alias("value"))
    )


def put_batch(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Validate the whole log and append the accepted mutations in one write.

    Puts need an existing table that declares their family; deletes need an
    existing table.  Rejected mutations go to quarantine with a reason.
    """
    root = store_root or new_run_dir(spark, "put_batch") + "/store"
    cat = catalog(spark, tables_dir)
    store.write_catalog(cat, root)
    checked = cells.validate(mutations(spark, tables_dir), cat)
    write_table(checked.where(F.col("reject_reason").isNotNull()), root + "/quarantine")
    store.append_mutations(spark, checked.where(F.col("reject_reason").isNull()), root)
    return store.read_mutations(spark, root).select(*[f.name for f in MUTATION_SCHEMA.fields])


def put_rows(
    spark: SparkSession,
    tables_dir: str,
    store_root: str | None = None,
    version: int = 1,
    table: str = "customer_profile",
) -> DataFrame:
    """Write each customer as one keyed row: a cell per non-null column.

    Row key is ``c_custkey`` as decimal text, family ``info``, qualifier the
    column name.  Null columns write no cell, leaving earlier cells alone.
    """
    root = store_root or new_run_dir(spark, "put_rows") + "/store"
    definition = spark.createDataFrame(
        [(table, ["info"], 1)], "table_name string, families array<string>, max_versions int"
    )
    store.write_catalog(definition, root)
    customers = read_table(spark, tables_dir, "customer")
    wide = customers.select(F.col("c_custkey").cast("string").alias("row_key"), "c_name", "c_mktsegment")
    long = wide.unpivot("row_key", ["c_name", "c_mktsegment"], "qualifier", "value").where(
        F.col("value").isNotNull()
    )
    seq = _write_clock_micros()
    written = long.select(
        F.lit(seq).cast("bigint").alias("mutation_id"),
        F.lit(table).alias("table_name"),
        "row_key",
        F.lit("info").alias("family"),
        "qualifier",
        F.lit(version).cast("bigint").alias("version"),
        F.lit("put").alias("op"),
        "value",
    )
    store.append_mutations(spark, written, root)
    return store.read_mutations(spark, root).select(*CELL_KEY_OUT)


def store_reads_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every lookup request as the store stood when it was made."""
    requests = read_table(spark, tables_dir, "lookup_requests").withColumn("at_ms", F.unix_millis("requested_at"))
    return cells.cells_as_of(mutations(spark, tables_dir), catalog(spark, tables_dir), requests)


def store_changes_between(
    spark: SparkSession, tables_dir: str, from_ms: int = CHANGES_FROM_MS, to_ms: int = CHANGES_TO_MS
) -> DataFrame:
    """Every cell whose value differs between two moments, for an incremental export."""
    return cells.changes_between(mutations(spark, tables_dir), catalog(spark, tables_dir), from_ms, to_ms)


def device_fault_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's fault periods, from the write history of its status."""
    periods = cells.condition_periods(
        mutations(spark, tables_dir), catalog(spark, tables_dir), "device_state", "state", "status", "fault"
    )
    return periods.select(
        F.col("row_key").alias("device"),
        F.timestamp_millis("started").alias("started"),
        F.timestamp_millis("ended").alias("ended"),
        "reports",
    )


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row keys on which the stored camera table and the log that feeds it disagree.

    ``missing`` events are not stored, ``different`` ones with another value,
    and ``unexpected`` ones are stored but not in the log.
    """
    log = good_events(read_table(spark, tables_dir, "camera_records"), ["row_key", "broker_ms", "value"])
    expected = ingested_values(log).select("row_key", F.col("value").alias("expected_value"), F.lit(True).alias("expected"))
    newest = cells.newest_cells(mutations(spark, tables_dir), catalog(spark, tables_dir), tables=[CAMERA_TABLE])
    stored = newest.where((F.col("family") == CAMERA_FAMILY) & (F.col("qualifier") == CAMERA_QUALIFIER)).select(
        "row_key", F.col("value").alias("stored_value"), F.lit(True).alias("stored")
    )
    status = (
        F.when(F.col("stored").isNull(), F.lit("missing"))
        .when(F.col("expected").isNull(), F.lit("unexpected"))
        .when(~F.col("expected_value").eqNullSafe(F.col("stored_value")), F.lit("different"))
    )
    compared = expected.join(stored, "row_key", "full").withColumn("status", status)
    return compared.where(F.col("status").isNotNull()).select("row_key", "status", "expected_value", "stored_value")


def live_store_profiles(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The user table as one wide row per user, read from a store that several writes fill.

    The store is compacted before the last write, as on a running system.
    """
    root = store_root or new_run_dir(spark, "live_store_profiles") + "/store"
    store.write_catalog(catalog(spark, tables_dir), root)
    for part in range(WRITES):
        if part == WRITES - 1:
            store.compact(spark, root)
        share = F.pmod(F.xxhash64("mutation_id"), F.lit(WRITES)) == part
        store.append_mutations(spark, mutations(spark, tables_dir).where(share), root)
    return store.read_rows(spark, root, "user_profile", PROFILE_COLUMNS)


def user_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's name, segment and city as dated periods, from the write history of the user table."""
    columns = {name: PROFILE_COLUMNS[name] for name in ("name", "seg", "city")}
    periods = cells.value_periods(mutations(spark, tables_dir), catalog(spark, tables_dir), "user_profile", columns)
    return periods.withColumns({c: F.timestamp_millis(c) for c in ("valid_from", "valid_to")})


def lookup_miss_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why every lookup request that found nothing did so, with the key that was probably meant."""
    requests = read_table(spark, tables_dir, "lookup_requests")
    return cells.miss_reasons(mutations(spark, tables_dir), catalog(spark, tables_dir), requests)
