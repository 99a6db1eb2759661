"""The keyed, versioned cell store as DataFrame operators over its write log.

The store is an append-only log of mutations
(``mutation_id, table_name, row_key, family, qualifier, version, op, value``)
plus a catalog (``table_name, families, max_versions``).  Reads derive the
visible state:

1. A put counts only if its table exists and declares its family.
2. For equal (table, row, family, qualifier, version) the greatest
   ``mutation_id`` wins (then the greatest value).
3. A ``delete`` removes the whole row at and below its version; a put is
   hidden by a same-row delete whose version is at or above its own.
4. Each cell keeps its ``max_versions`` newest visible versions.

Because a delete hides every version at or below it, the visible versions of
a cell are always a newest-first prefix of its versions.  So reads first cut
each cell down to its newest ``n`` versions -- an aggregate or a
group-limited window that runs before any shuffle -- and only then apply row
deletes, over at most ``n`` rows per cell and a few per row.  Puts and
deletes come from one scan of the log.  A row or cell written very often
therefore never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.operators.ordering import number_in_order
from cellar.operators.timeline import with_latest
from cellar.session import work_root

CELL = ["table_name", "row_key", "family", "qualifier"]
CELL_OUT = ["table_name", "row_key", "family", "qualifier", "version", "value"]


def validate(mutations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``reject_reason``: null for mutations the store accepts.

    Reasons: ``unknown_table`` (table absent from the catalog),
    ``undeclared_family`` (a put to a family its table lacks),
    ``unknown_op`` (neither put nor delete).
    """
    cat = catalog.select(
        F.col("table_name").alias("_cat_table"), F.col("families").alias("_cat_families")
    )
    joined = mutations.join(cat, mutations["table_name"] == cat["_cat_table"], "left")
    reason = (
        F.when(F.col("_cat_table").isNull(), F.lit("unknown_table"))
        .when(~F.col("op").isin("put", "delete"), F.lit("unknown_op"))
        .when(
            (F.col("op") == "put")
            & ~F.coalesce(F.array_contains(F.col("_cat_families"), F.col("family")), F.lit(False)),
            F.lit("undeclared_family"),
        )
    )
    return joined.withColumn("reject_reason", reason).drop("_cat_table", "_cat_families")


def accepted(mutations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mutations the store accepts, with their table's ``max_versions``."""
    cat = catalog.select("table_name", "families", "max_versions")
    joined = mutations.join(cat, "table_name", "inner")
    ok = (F.col("op") == "delete") | (
        (F.col("op") == "put") & F.coalesce(F.array_contains("families", F.col("family")), F.lit(False))
    )
    return joined.where(ok).drop("families")


def _keyed(acc: DataFrame) -> DataFrame:
    # Row deletes name no cell: give them a null cell, so that grouping by
    # (cell, op) keeps them apart from puts and collects each row's deletes.
    is_delete = F.col("op") == "delete"
    return acc.withColumn("family", F.when(~is_delete, F.col("family"))).withColumn(
        "qualifier", F.when(~is_delete, F.col("qualifier"))
    )


def _drop_deleted(versions: DataFrame) -> DataFrame:
    """Keep the put versions above their row's newest delete.

    The deletes are joined to the puts: a window over rows would gather all
    cells of a row in one task, however wide it is.
    """
    deletes = (
        versions.where(F.col("op") == "delete")
        .groupBy(F.col("table_name").alias("_table"), F.col("row_key").alias("_row"))
        .agg(F.max("version").alias("_deleted_at"))
    )
    same_row = (F.col("table_name") == F.col("_table")) & (F.col("row_key") == F.col("_row"))
    kept = versions.where(F.col("op") == "put").join(deletes, same_row, "left")
    return kept.where(F.col("_deleted_at").isNull() | (F.col("version") > F.col("_deleted_at"))).drop("_table", "_row", "_deleted_at")


def _restrict(
    mutations: DataFrame,
    rows: Column | None,
    tables: list[str] | None,
    keys: DataFrame | None = None,
) -> DataFrame:
    # Row, table and key restrictions commute with every step of a read (all
    # of them work within one row), so they are applied to the log itself:
    # predicates reach the Parquet scan, and only requested rows are reduced.
    # Spark broadcasts the keys where their measured size allows it.
    if tables is not None:
        mutations = mutations.where(F.col("table_name").isin(tables))
    if rows is not None:
        mutations = mutations.where(rows)
    if keys is not None:
        mutations = mutations.join(keys.distinct(), keys.columns, "left_semi")
    return mutations


def restricted_to(cells: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Cells of the requested rows only (exact, whatever the key list's size)."""
    if keys is None:
        return cells
    return cells.join(keys.distinct(), keys.columns, "left_semi")


def newest_cells(
    mutations: DataFrame,
    catalog: DataFrame,
    rows: Column | None = None,
    tables: list[str] | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """The newest visible version of every cell: ``table_name, row_key, family,
    qualifier, version, value``.

    One scan of the log: puts and row deletes are reduced together to one
    row per (cell, op) -- partially, before the shuffle -- and the deletes
    are then applied per row.  ``rows`` (a predicate on the log's columns,
    e.g. on ``row_key``) and ``tables`` narrow the read at the scan; ``keys``
    (a DataFrame of ``row_key`` and optionally ``table_name``) keeps only the
    requested rows.
    """
    acc = _keyed(accepted(_restrict(mutations, rows, tables, keys), catalog))
    newest = (
        acc.groupBy(*CELL, "op")
        .agg(F.max(F.struct("version", "mutation_id", "value")).alias("_w"))
        .select(*CELL, "op", F.col("_w.version").alias("version"), F.col("_w.value").alias("value"))
    )
    return restricted_to(_drop_deleted(newest).select(*CELL_OUT), keys)


def cell_versions(
    mutations: DataFrame,
    catalog: DataFrame,
    versions: int | None = None,
    rows: Column | None = None,
    tables: list[str] | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Every cell's newest visible versions, up to its table's ``max_versions``
    (and at most ``versions`` when given), with ``rank`` 1 for the newest and
    the winning ``mutation_id`` of each version.

    The per-cell cut is a dense_rank window over versions with a literal bound,
    which Spark plans as a group limit applied before the shuffle.  Tables are
    therefore cut apart by their limit, so that one with thousands of versions
    doesn't keep those of all others.  The per-version winner is then picked on
    the same partitioning, and row deletes are applied to what is left.
    """
    log = _restrict(mutations, rows, tables, keys)
    newest_first = Window.partitionBy(*CELL, "op").orderBy(F.col("version").desc())
    limits: dict[int, list[str]] = {}
    for table in catalog.select("table_name", "max_versions").collect():  # metadata: a row for each table
        limits.setdefault(table["max_versions"], []).append(table["table_name"])

    def newest(limit: int, names: list[str]) -> DataFrame:
        acc = _keyed(accepted(log.where(F.col("table_name").isin(names)), catalog))
        bound = limit if versions is None else min(limit, versions)
        return acc.withColumn("rank", F.dense_rank().over(newest_first)).where(F.col("rank") <= F.lit(int(bound)))

    cut = reduce(DataFrame.union, [newest(limit, names) for limit, names in sorted((limits or {1: []}).items())])
    per_version = (
        cut.groupBy(*CELL, "op", "version")
        .agg(F.max(F.struct("mutation_id", "value")).alias("_w"), F.min("rank").alias("rank"))
        .select(
            *CELL,
            "op",
            "version",
            F.col("_w.value").alias("value"),
            F.col("rank").cast("int").alias("rank"),
            F.col("_w.mutation_id").alias("mutation_id"),
        )
    )
    return restricted_to(_drop_deleted(per_version).select(*CELL_OUT, "rank", "mutation_id"), keys)


def mutation_status(mutations: DataFrame, catalog: DataFrame) -> DataFrame:
    """What became of every mutation: adds ``status``.

    ``unknown_table``, ``undeclared_family`` or ``unknown_op`` for rejected
    mutations; ``applied`` for accepted row deletes; and for accepted puts the
    first that holds of ``deleted`` (a same-row delete at or above its
    version), ``overwritten`` (a put of the same cell and version with a
    greater mutation id), ``surplus`` (older than the cell's ``max_versions``
    newest versions) and ``visible``.

    Each put is compared with small summaries -- the newest delete per row,
    the winning mutation per cell version and the oldest kept version per
    cell (from a group-limited cut) -- joined back by key, so no cell or row
    is ever ranked whole in one task.
    """
    checked = validate(mutations, catalog)
    # One reduction of the accepted log serves both summaries below, so the
    # log is scanned once for them (and once more for the rows being judged).
    per_version = (
        _keyed(accepted(mutations, catalog))
        .groupBy(*CELL, "version", "op")
        .agg(F.max(F.struct("mutation_id", "value")).alias("_winner"), F.first("max_versions").alias("max_versions"))
    )
    deleted = (
        per_version.where(F.col("op") == "delete")
        .groupBy("table_name", "row_key")
        .agg(F.max("version").alias("_deleted_at"))
    )
    winners = per_version.where(F.col("op") == "put").drop("op")
    bound = catalog.agg(F.max("max_versions")).first()[0] or 1
    newest_first = Window.partitionBy(*CELL).orderBy(F.col("version").desc())
    kept = (
        winners.withColumn("_rank", F.row_number().over(newest_first))
        .where(F.col("_rank") <= F.lit(int(bound)))
        .where(F.col("_rank") <= F.col("max_versions"))
        .groupBy(*CELL)
        .agg(F.min("version").alias("_oldest_kept"))
    )
    cell = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in CELL]

    def keyed(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.select(*[F.col(c).alias(f"_k_{c}") for c in cols], *[c for c in df.columns if c not in cols])

    judged = (
        checked.join(keyed(deleted, ["table_name", "row_key"]),
                     (F.col("table_name") == F.col("_k_table_name")) & (F.col("row_key") == F.col("_k_row_key")), "left")
        .drop("_k_table_name", "_k_row_key")
        .join(keyed(winners.drop("max_versions"), [*CELL, "version"]),
              [*cell, F.col("version") == F.col("_k_version")], "left")
        .drop(*[f"_k_{c}" for c in [*CELL, "version"]])
        .join(keyed(kept, CELL), cell, "left")
        .drop(*[f"_k_{c}" for c in CELL])
    )
    is_put = F.col("op") == "put"
    winner = F.struct(F.col("mutation_id"), F.col("value"))
    status = (
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(~is_put, F.lit("applied"))
        .when(F.col("_deleted_at").isNotNull() & (F.col("version") <= F.col("_deleted_at")), F.lit("deleted"))
        .when(winner != F.col("_winner"), F.lit("overwritten"))
        .when(F.col("version") < F.col("_oldest_kept"), F.lit("surplus"))
        .otherwise(F.lit("visible"))
    )
    return judged.withColumn("status", status).drop("reject_reason", "_deleted_at", "_winner", "_oldest_kept")


def first_values(mutations: DataFrame, catalog: DataFrame, table: str, keys: DataFrame) -> DataFrame:
    """For each requested ``row_key``: the newest value of the row's first cell
    in (family, qualifier) order, or the empty text when the row has no
    visible cell.  A null value stays null."""
    wanted = keys.select("row_key").distinct()
    newest = newest_cells(mutations, catalog, tables=[table], keys=wanted)
    first = newest.groupBy("row_key").agg(
        F.min_by("value", F.struct("family", "qualifier")).alias("value"), F.lit(True).alias("_found")
    )
    value = F.when(F.col("_found").isNull(), F.lit("")).otherwise(F.col("value"))
    return wanted.join(first, "row_key", "left").select("row_key", value.alias("value"))


LOOKUP_CELLS = T.ArrayType(
    T.StructType(
        [
            T.StructField("family", T.StringType()),
            T.StructField("qualifier", T.StringType()),
            T.StructField("version", T.LongType()),
            T.StructField("value", T.StringType()),
        ]
    )
)


def lookup(mutations: DataFrame, catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer point reads: every row of ``requests`` (with ``table_name`` and
    ``row_key``) gets ``cells``, the newest visible version of every cell of
    that row sorted by (family, qualifier); a miss gets an empty list.

    Only requested rows are read; one array is built per distinct row and
    joined back to every request, so repeated requests share one answer.
    """
    wanted = requests.where(F.col("row_key").isNotNull()).select("table_name", "row_key").distinct()
    hits = newest_cells(mutations, catalog, keys=wanted)
    per_row = hits.groupBy("table_name", "row_key").agg(
        F.sort_array(F.collect_list(F.struct("family", "qualifier", "version", "value"))).alias("cells")
    )
    answered = requests.join(per_row, ["table_name", "row_key"], "left")
    return answered.withColumn("cells", F.coalesce("cells", F.array().cast(LOOKUP_CELLS)))


def _stored(cells: DataFrame) -> DataFrame:
    """The same cells, worked out once for several uses."""
    work_root(cells.sparkSession)
    return cells.checkpoint()


def rows_matching(
    mutations: DataFrame, catalog: DataFrame, table: str, predicate: Column, cap: int | None = None
) -> DataFrame:
    """Whole rows (all newest cells) of ``table`` holding a newest cell that
    satisfies ``predicate`` (any condition on the cell columns).

    The predicate is tested after visibility, so an overwritten or deleted
    value never matches; with ``cap``, only the first ``cap`` matching rows
    in key order are returned (the cap counts rows, not cells).
    """
    newest = _stored(newest_cells(mutations, catalog, tables=[table]))
    keys = newest.where(predicate).select("row_key").distinct()
    if cap is not None:
        keys = first_keys(keys, cap)
    return newest.join(keys, "row_key", "left_semi")


def row_delete_mutations(keys: DataFrame, table_name: str, version: int, seq: int) -> DataFrame:
    """Delete mutations for the distinct non-null ``row_key`` values of ``keys``."""
    return (
        keys.where(F.col("row_key").isNotNull())
        .select("row_key")
        .distinct()
        .select(
            F.lit(seq).cast("bigint").alias("mutation_id"),
            F.lit(table_name).alias("table_name"),
            "row_key",
            F.lit(None).cast("string").alias("family"),
            F.lit(None).cast("string").alias("qualifier"),
            F.lit(version).cast("bigint").alias("version"),
            F.lit("delete").alias("op"),
            F.lit(None).cast("string").alias("value"),
        )
    )


def first_keys(keys: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` distinct ``row_key`` values in ascending UTF-8 order.

    The keys are numbered in order with a range-partitioned sort (per-partition counts give each partition its
    first number), so the cut never gathers per-partition top lists into a
    single task the way a large ``orderBy().limit()`` does.
    """
    numbered, _ = number_in_order(keys.select("row_key").distinct(), "row_key", "_i")
    return numbered.where(F.col("_i") < limit).select("row_key")


def first_rows(cells: DataFrame, limit: int) -> DataFrame:
    """Cells of the first ``limit`` row keys in ascending UTF-8 order.

    The cap counts rows, not cells.
    """
    cells = _stored(cells)
    return cells.join(first_keys(cells, limit), "row_key", "left_semi")


def cells_as_of(mutations: DataFrame, catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer each of ``requests(request_id, table_name, row_key, at_ms)`` from the log as it stood at its time.

    Mutations with a later version don't exist for a request.  Returns
    ``request_id, family, qualifier, version, value``, one row per cell that
    it can see.  Versions beyond the table's limit count too: they had not
    been pushed out yet, or a newer one had not been written.

    Two as-of steps: the newest row delete for each request, then the newest
    put for each request and cell of its row.  Both go along the timeline in
    slots, so neither a row written all the time nor one asked for all the
    time comes together in one task.
    """
    row = ["table_name", "row_key"]
    asked = requests.where(F.col("row_key").isNotNull()).select("request_id", *row, "at_ms")
    log = accepted(_restrict(mutations, None, None, asked.select(*row)), catalog)
    puts, deletes = log.where(F.col("op") == "put"), log.where(F.col("op") == "delete")

    moments = asked.withColumn("deleted", F.lit(None).cast("long")).unionByName(
        deletes.select(F.lit(None).cast("long").alias("request_id"), *row, F.col("version").alias("at_ms"), F.col("version").alias("deleted"))
    )
    floors = with_latest(moments, row, "at_ms", {"deleted_at": F.col("deleted")}).where(F.col("request_id").isNotNull())

    written = puts.select(*CELL, F.col("version").alias("at_ms"), F.struct("version", "mutation_id", "value").alias("put"))
    per_cell = floors.join(written.select(*CELL).distinct(), row).select("request_id", "deleted_at", *CELL, "at_ms")
    both = per_cell.unionByName(written, allowMissingColumns=True)
    seen = with_latest(both, CELL, "at_ms", {"latest": F.col("put")}).where(F.col("request_id").isNotNull())
    visible = F.col("latest.version") > F.coalesce("deleted_at", F.lit(-(1 << 63)))
    return seen.where(visible).select("request_id", "family", "qualifier", "latest.version", "latest.value")


def changes_between(mutations: DataFrame, catalog: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Cells that differ between the states at two moments, with ``change``, ``old_value`` and ``new_value``.

    A state holds the newest visible version of every cell, as if only
    mutations up to its moment existed.  One pass over the log keeps, for each
    cell, its newest put at either moment; each row's newest delete at either
    moment is joined to them.  ``change`` is ``added``, ``removed`` or ``changed``.
    """
    log = accepted(mutations.where(F.col("version") <= to_ms), catalog)
    early = F.col("version") <= from_ms
    put = F.struct("version", "mutation_id", "value")
    puts = log.where(F.col("op") == "put").groupBy(*CELL).agg(F.max(F.when(early, put)).alias("old"), F.max(put).alias("new"))
    deletes = (
        log.where(F.col("op") == "delete")
        .groupBy("table_name", "row_key")
        .agg(F.max(F.when(early, F.col("version"))).alias("old_delete"), F.max("version").alias("new_delete"))
    )
    states = puts.join(deletes, ["table_name", "row_key"], "left")
    stands = lambda side: F.coalesce(F.col(f"{side}.version") > F.coalesce(f"{side}_delete", F.lit(-(1 << 63))), F.lit(False))
    judged = states.select(*CELL, stands("old").alias("was"), stands("new").alias("is"), "old", "new")
    change = (
        F.when(~F.col("was") & F.col("is"), F.lit("added"))
        .when(F.col("was") & ~F.col("is"), F.lit("removed"))
        .when(F.col("was") & F.col("is") & ~F.col("old.value").eqNullSafe(F.col("new.value")), F.lit("changed"))
    )
    return judged.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *CELL, "change", F.when(F.col("was"), F.col("old.value")).alias("old_value"), F.when(F.col("is"), F.col("new.value")).alias("new_value")
    )


def condition_periods(mutations: DataFrame, catalog: DataFrame, table: str, family: str, qualifier: str, value: str) -> DataFrame:
    """The periods in which a cell held exactly ``value``, from its whole write history.

    Returns ``row_key, started, ended, reports``: the versions of the first
    write of the value and of the write or row delete that ended it (null if
    none did), and how many versions wrote the value.  At one version a delete
    counts before any put, and of several puts the one with the greatest id.
    """
    log = accepted(mutations.where(F.col("table_name") == table), catalog)
    cell = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    events = log.where((F.col("op") == "delete") | cell).groupBy("row_key", "version").agg(
        F.max(F.when(F.col("op") == "put", F.struct("mutation_id", "value"))).alias("put"),
        F.max(F.col("op") == "delete").alias("deleted"),
    )
    holds = ~F.col("deleted") & F.coalesce(F.col("put.value") == value, F.lit(False))
    states = events.select("row_key", "version", holds.alias("holds"))
    follows = with_latest(states, ["row_key"], "version", {"before": F.struct("version", "holds")}, earlier_only=True)
    held = F.coalesce(F.col("before.holds"), F.lit(False))
    opens = F.when(F.col("holds") & ~held, F.col("version"))
    within = with_latest(follows.where(F.col("holds") | held), ["row_key"], "version", {"started": opens})
    return within.groupBy("row_key", "started").agg(
        F.min(F.when(~F.col("holds"), F.col("version"))).alias("ended"), F.count(F.when(F.col("holds"), 1)).alias("reports")
    )


def wide_rows(cells: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per ``row_key`` of newest cells, with the value of the cell ``(family, qualifier)`` of each column."""
    chosen = {name: F.max(F.when((F.col("family") == f) & (F.col("qualifier") == q), F.col("value"))) for name, (f, q) in columns.items()}
    return cells.groupBy("row_key").agg(*(value.alias(name) for name, value in chosen.items()))


def value_periods(mutations: DataFrame, catalog: DataFrame, table: str, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Each row's history as periods in which the given cells, ``(family, qualifier)`` by column, stay the same.

    Returns ``row_key, valid_from, valid_to`` (versions; the last period has
    no end) and the columns.  A period is the longest with the same values;
    those in which all of them are null are left out.
    """
    log = accepted(mutations.where(F.col("table_name") == table), catalog)
    put = F.struct("version", "mutation_id", "value")
    written = {
        n: F.max(F.when((F.col("op") == "put") & (F.col("family") == f) & (F.col("qualifier") == q), put)) for n, (f, q) in columns.items()
    }
    moments = log.groupBy("row_key", "version").agg(
        F.max(F.when(F.col("op") == "delete", F.col("version"))).alias("_deleted"), *(top.alias(f"_put_{n}") for n, top in written.items())
    )
    latest = {f"_latest_{n}": F.col(f"_put_{n}") for n in columns} | {"_deleted_at": F.col("_deleted")}
    known = with_latest(moments, ["row_key"], "version", latest)
    stands = lambda n: F.col(f"_latest_{n}.version") > F.coalesce("_deleted_at", F.lit(-(1 << 63)))
    values = F.struct(*(F.when(stands(n), F.col(f"_latest_{n}.value")).alias(n) for n in columns))
    states = known.select("row_key", "version", values.alias("values"))
    state = {"before": F.struct("version", "values")}
    compared = with_latest(states, ["row_key"], "version", state, earlier_only=True)
    changes = compared.where(F.col("before").isNull() | ~F.col("values").eqNullSafe(F.col("before.values"))).drop("before")
    # Every change ends the period before it; a row's last one goes on.
    ended = with_latest(changes, ["row_key"], "version", state, earlier_only=True).where(F.col("before").isNotNull())
    periods = ended.select("row_key", "before", F.col("version").alias("valid_to")).union(
        changes.groupBy("row_key").agg(F.max(F.struct("version", "values")).alias("before"), F.lit(None).cast("long").alias("valid_to"))
    )
    named = periods.select("row_key", F.col("before.version").alias("valid_from"), "valid_to", "before.values.*")
    return named.where(F.coalesce(*(F.col(n) for n in columns)).isNotNull())


def miss_reasons(mutations: DataFrame, catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Why each of ``requests(request_id, table_name, row_key)`` that finds nothing does so.

    Returns ``request_id, reason, suggested_key`` with the first reason that
    holds: ``null_key``, ``no_table``, ``deleted`` (all its cells are hidden),
    ``undeclared_family`` (it was only written to families that the table
    lacks), ``misspelt`` (a stored key differs only in case or in spaces around
    it: the smallest is suggested) or ``unknown``.
    """
    row = ["table_name", "row_key"]
    alike = lambda key: F.translate(F.trim(F.col(key)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = requests.select("request_id", *row)
    tables = asked.select("table_name").distinct()
    puts = validate(mutations.where(F.col("op") == "put"), catalog).join(asked.select(*row).distinct(), row, "left_semi")
    written = puts.groupBy(*row).agg(F.max(F.col("reject_reason").isNull()).alias("declared"))
    stored = _stored(newest_cells(mutations.join(tables, "table_name", "left_semi"), catalog).select(*row).distinct())
    similar = stored.groupBy("table_name", alike("row_key").alias("_alike")).agg(F.min("row_key").alias("suggested_key"))
    known = catalog.select("table_name", F.lit(True).alias("exists"))
    missed = asked.join(stored, row, "left_anti").withColumn("_alike", alike("row_key"))
    found = missed.join(known, "table_name", "left").join(written, row, "left").join(similar, ["table_name", "_alike"], "left")
    reason = (
        F.when(F.col("row_key").isNull(), F.lit("null_key"))
        .when(F.col("exists").isNull(), F.lit("no_table"))
        .when(F.col("declared"), F.lit("deleted"))
        .when(~F.col("declared"), F.lit("undeclared_family"))
        .when(F.col("suggested_key").isNotNull(), F.lit("misspelt"))
        .otherwise(F.lit("unknown"))
    )
    explained = found.withColumn("reason", reason)
    return explained.select("request_id", "reason", F.when(F.col("reason") == "misspelt", F.col("suggested_key")).alias("suggested_key"))
