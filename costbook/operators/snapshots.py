"""Snapshots, differences between states, and restoring backup dumps.

Restores are all-or-nothing per dump file and applied in file-name order, so
a file's fate can depend on earlier files sharing an id with it. Rather than
replaying files one by one, the decision is reached in rounds over the
(file, table, id) rows: a file is restored once every earlier file sharing an
id with it is known to be rejected, and rejected once an earlier restored
file claims one of its ids. Rounds end when every file is decided; each round
is a few joins and grouped minimums over whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.functions.money import purchase_total
from costbook.operators.quality import broken_rules
from costbook.schema import STORED_TABLES, Tables
from costbook.session import cut_lineage
from costbook.sources.dumps import read_statements, typed_rows


def fix_purchase_totals(purchases: DataFrame) -> DataFrame:
    """Recomputes total_material_cost = unit_cost x quantity exactly, with a total_was_stale flag."""
    fixed = purchase_total()
    stale = ~F.col("total_material_cost").eqNullSafe(fixed)
    cols = [fixed.alias("total_material_cost") if c == "total_material_cost" else F.col(c) for c in purchases.columns]
    return purchases.select(*cols, stale.alias("total_was_stale"))


def row_diff(current: DataFrame, baseline: DataFrame, table: str) -> DataFrame:
    """Rows of `current` equal to no `baseline` row on all columns (NULL equal to NULL).

    table_name, id, change = 'new' when the id is not in the baseline, else 'changed'.
    Whole-row comparison is a null-safe anti-join (what EXCEPT does), so
    repeated or reordered rows do not matter.
    """
    cols = current.columns
    b = baseline.select(*[F.col(c).alias(f"_b_{c}") for c in cols])
    on = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in cols])
    differing = current.join(b, on, "left_anti").select("id").distinct()
    base_ids = baseline.select(F.col("id").alias("_bid")).distinct()
    return differing.join(base_ids, F.col("id") == F.col("_bid"), "left").select(
        F.lit(table).alias("table_name"),
        "id",
        F.when(F.col("_bid").isNull(), F.lit("new")).otherwise(F.lit("changed")).alias("change"),
    )


def snapshot_diff(current: Tables, baseline: Tables) -> DataFrame:
    """New or changed rows of every table relative to a baseline; deleted rows are not listed."""
    return reduce(
        DataFrame.unionByName, [row_diff(current.get(n), baseline.get(n), n) for n in STORED_TABLES]
    )


# ---------------------------------------------------------------- restoring dumps


def _dump_rows(statements: DataFrame) -> DataFrame:
    """file_name, line_no, table_name, id for every statement (malformed ones included)."""
    return statements.select("file_name", "line_no", "table_name", "id", "well_formed")


def restore_dumps(tables: Tables, raw_dumps: DataFrame):
    """Restores backup dumps in file-name order onto the stored tables.

    Returns (outcomes, restored_tables, restored_rows):
    outcomes: file_name, outcome ('incomplete', 'conflict', 'invalid', 'restored'), statements, conflicts;
    restored_tables: the seven tables with the rows of restored files appended
      (ids kept, purchase totals recomputed; existing rows never updated);
    restored_rows: table_name, id of the appended rows.
    """
    statements, files, _ = read_statements(raw_dumps)
    statements = cut_lineage(statements)
    rows = _dump_rows(statements)

    stored_ids = reduce(
        DataFrame.unionByName, [tables.get(n).select(F.lit(n).alias("table_name"), "id") for n in STORED_TABLES]
    ).distinct()
    stored = rows.join(stored_ids, ["table_name", "id"], "left_semi").select("file_name", "line_no")
    # Repeats inside a file: every occurrence after the first of a (table, id).
    first_seen = rows.groupBy("file_name", "table_name", "id").agg(
        F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("n")
    )
    repeated = rows.join(first_seen, ["file_name", "table_name", "id"]).where("line_no > first_line").select("file_name", "line_no")
    clashing = cut_lineage(stored.unionByName(repeated).distinct())
    clashes = clashing.groupBy("file_name").agg(F.count(F.lit(1)).alias("clashes"))
    invalid = _invalid_row_files(statements).withColumn("invalid", F.lit(True))
    status = (
        files.join(clashes, "file_name", "left")
        .join(invalid, "file_name", "left")
        .select(
            "file_name",
            "complete",
            "statements",
            F.coalesce("clashes", F.lit(0)).alias("clashes"),
            F.coalesce("invalid", F.lit(False)).alias("invalid"),
        )
    )
    status = cut_lineage(status)
    # Files that could be restored if no earlier restored file claims one of their ids.
    eligible = status.where(F.col("complete") & (F.col("clashes") == 0) & ~F.col("invalid"))
    keys = cut_lineage(
        first_seen.join(eligible.select("file_name"), "file_name", "left_semi").select("file_name", "table_name", "id")
    )
    decided = _decide(keys, eligible.select("file_name"))

    restored_files = decided.where(F.col("restored")).select("file_name")
    restored_keys = keys.join(restored_files, "file_name", "left_semi").select(
        F.col("file_name").alias("_rf"), "table_name", "id"
    )
    # Conflicts with ids claimed by earlier restored files.
    later_clash = (
        rows.join(restored_keys, ["table_name", "id"], "inner")
        .where(F.col("_rf") < F.col("file_name"))
        .select("file_name", "line_no")
        .distinct()
        .join(clashing, ["file_name", "line_no"], "left_anti")
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("claimed"))
    )
    out = status.join(later_clash, "file_name", "left").withColumn("claimed", F.coalesce("claimed", F.lit(0)))
    conflicts = F.col("clashes") + F.col("claimed")
    outcomes = out.select(
        "file_name",
        F.when(~F.col("complete"), F.lit("incomplete"))
        .when(conflicts > 0, F.lit("conflict"))
        .when(F.col("invalid"), F.lit("invalid"))
        .otherwise(F.lit("restored"))
        .alias("outcome"),
        F.col("statements").cast("long"),
        F.when(F.col("complete"), conflicts).otherwise(F.lit(0)).cast("long").alias("conflicts"),
    )

    new_tables = {}
    appended = []
    for name in STORED_TABLES:
        add = typed_rows(statements, name).join(restored_files, "file_name", "left_semi").drop("file_name", "line_no")
        if name == "material_purchases":
            add = fix_purchase_totals(add).drop("total_was_stale")
        new_tables[name] = tables.get(name).unionByName(add.select(*tables.get(name).columns))
        appended.append(add.select(F.lit(name).alias("table_name"), "id"))
    return outcomes, tables.with_tables(**new_tables), reduce(DataFrame.unionByName, appended)


def _invalid_row_files(statements: DataFrame) -> DataFrame:
    """file_name of files holding a malformed statement or a row breaking a NOT NULL or value rule."""
    parts = [statements.where(~F.col("well_formed")).select("file_name")]
    for name in STORED_TABLES:
        parts.append(broken_rules(typed_rows(statements, name), name, keep=("file_name",)).select("file_name"))
    return reduce(DataFrame.unionByName, parts).distinct()


def _decide(keys: DataFrame, eligible: DataFrame) -> DataFrame:
    """file_name, restored for eligible files, resolving shared ids in file-name order.

    keys: (file_name, table_name, id) of eligible files, one row per distinct id in a file.
    """
    state = cut_lineage(eligible.select("file_name", F.lit(None).cast("boolean").alias("restored")))
    while True:
        live = keys.join(state.where(F.col("restored").isNull() | F.col("restored")), "file_name", "inner")
        # Earliest not-yet-rejected file holding each id, and earliest restored one.
        first_live = live.groupBy("table_name", "id").agg(F.min("file_name").alias("first_live"))
        first_restored = (
            live.where(F.col("restored"))
            .groupBy("table_name", "id")
            .agg(F.min("file_name").alias("first_restored"))
        )
        per_key = live.where(F.col("restored").isNull()).join(first_live, ["table_name", "id"], "inner").join(
            first_restored, ["table_name", "id"], "left"
        )
        verdict = per_key.groupBy("file_name").agg(
            F.bool_and(F.col("first_live") == F.col("file_name")).alias("all_first"),
            F.bool_or(F.col("first_restored").isNotNull() & (F.col("first_restored") < F.col("file_name"))).alias(
                "claimed"
            ),
        )
        new_state = state.join(verdict, "file_name", "left").select(
            "file_name",
            F.when(F.col("restored").isNotNull(), F.col("restored"))
            .when(F.col("claimed"), F.lit(False))
            .when(F.col("all_first") | F.col("all_first").isNull(), F.lit(True))
            .otherwise(F.lit(None).cast("boolean"))
            .alias("restored"),
        )
        new_state = cut_lineage(new_state)
        pending = new_state.where(F.col("restored").isNull()).count()
        state = new_state
        if pending == 0:
            break
    return state
