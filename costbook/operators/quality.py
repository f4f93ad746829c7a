"""Data-quality checks over the stored tables.

Each check is a set operation over whole tables: anti-joins for missing
parents, grouped counts for duplicates and references, and a bucketed
equi-join for overlapping shifts. None of them pairs up all rows of a group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.functions.clock import seconds_of_day
from costbook.functions.text import strip_space
from costbook.operators import sqltext as q
from costbook.operators.common import active
from costbook.operators.paging import with_positions
from costbook.schema import FOREIGN_KEYS, OPTIONAL_COLUMNS, SCHEMAS, STORED_TABLES, Tables

# Value checks of the original schema: (table, rule, condition that breaks it).
# A NULL condition passes, as a CHECK constraint does.
VALUE_RULES = {
    "tasks": [("task_end_after_start", lambda: ~(F.col("end_datetime") > F.col("start_datetime")))],
    "material_purchases": [
        ("unit_cost_non_negative", lambda: F.col("unit_cost") < 0),
        ("quantity_non_negative", lambda: F.col("quantity") < 0),
        ("total_non_negative", lambda: F.col("total_material_cost") < 0),
        ("delivery_non_negative", lambda: F.col("delivery_cost") < 0),
    ],
    "laborers": [
        ("hourly_rate_non_negative", lambda: F.col("hourly_rate") < 0),
        ("daily_rate_non_negative", lambda: F.col("daily_rate") < 0),
    ],
    "work_session_entries": [
        (
            "clock_out_after_in",
            lambda: ~(seconds_of_day("clock_out_time") > seconds_of_day("clock_in_time")),
        )
    ],
}


def rules_broken(table: str) -> Column:
    """The NOT NULL and value rules that a row of `table` breaks, as an array.

    Only the table's declared columns are checked; duplicate ids are found separately.
    """
    checks = [
        F.when(F.col(c).isNull(), F.lit(f"not_null:{c}"))
        for c in SCHEMAS[table].fieldNames()
        if c not in OPTIONAL_COLUMNS
    ]
    checks += [F.when(F.coalesce(cond(), F.lit(False)), F.lit(rule)) for rule, cond in VALUE_RULES.get(table, [])]
    return F.array_compact(F.array(*checks))


def broken_rules(df: DataFrame, table: str, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """`keep` columns + rule, one row for each rule that a row of `table` breaks."""
    return df.select(*keep, F.explode(rules_broken(table)).alias("rule"))


def audit_constraints(tables: Tables) -> DataFrame:
    """One row per (table_name, id, rule) broken: duplicate ids, NULLs in NOT NULL columns, value checks."""
    parts = []
    for name in STORED_TABLES:
        df = tables.get(name)
        dupes = (
            df.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select("id", F.lit("duplicate_id").alias("rule"))
        )
        parts.append(broken_rules(df, name).unionByName(dupes).select(F.lit(name).alias("table_name"), "id", "rule"))
    return reduce(DataFrame.unionByName, parts).distinct()


def find_orphans(tables: Tables) -> DataFrame:
    """Child rows whose non-NULL key matches no parent id (archived parents count as existing)."""
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        keys = tables.get(child).where(F.col(column).isNotNull()).select(
            F.col("id").alias("child_id"), F.col(column).alias("missing_id")
        )
        parent_ids = tables.get(parent).select(F.col("id").alias("missing_id"))
        missing = keys.join(parent_ids, "missing_id", "left_anti")
        parts.append(
            missing.select(
                F.lit(child).alias("child_table"), "child_id", F.lit(column).alias("fk_column"), "missing_id"
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Child references that decide between deleting and archiving a parent.
REFERENCES = {
    "projects": [("tasks", "project_id"), ("material_purchases", "project_id"), ("work_sessions", "project_id")],
    "tasks": [("material_purchases", "task_id"), ("work_sessions", "task_id")],
    "material_vendors": [("material_purchases", "vendor_id")],
    "laborers": [("work_session_entries", "laborer_id")],
}


def reference_counts(tables: Tables, parent: str) -> DataFrame:
    """(id, child_rows) for parent ids named by any child row, archived or not.

    Children are counted per key before meeting the parent, so a project with
    a third of all purchases is a single pre-aggregated row.
    """
    keys = [
        tables.get(child).where(F.col(column).isNotNull()).select(F.col(column).alias("id"))
        for child, column in REFERENCES[parent]
    ]
    return reduce(DataFrame.unionByName, keys).groupBy("id").agg(F.count(F.lit(1)).alias("child_rows"))


def referenced_keys(tables: Tables) -> DataFrame:
    """Per row of projects, tasks, vendors and laborers: child rows naming it and whether any do."""
    parts = []
    for parent in REFERENCES:
        counts = reference_counts(tables, parent)
        rows = tables.get(parent).select("id").join(counts, "id", "left")
        parts.append(
            rows.select(
                F.lit(parent).alias("table_name"),
                "id",
                F.coalesce("child_rows", F.lit(0)).cast("long").alias("child_rows"),
                (F.coalesce("child_rows", F.lit(0)) > 0).alias("referenced"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


DUPLICATE_FIELDS = (
    "project_id",
    "task_id",
    "vendor_id",
    "material_description",
    "unit_cost",
    "quantity",
    "delivery_cost",
    "purchase_date",
)


def duplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Active purchases sharing all business fields (NULL equal to NULL) with another id.

    Groups are counted with a partial aggregation; the members are found by a
    null-safe equi-join back to the purchases, which adaptive execution splits
    if one group of copies is very large.
    """
    live = active(purchases).select("id", *DUPLICATE_FIELDS)
    groups = (
        live.groupBy(*DUPLICATE_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("group_first_id"))
        .where(F.col("copies") >= 2)
    )
    g = groups.select(*[F.col(c).alias(f"g_{c}") for c in DUPLICATE_FIELDS], "copies", "group_first_id")
    on = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"g_{c}")) for c in DUPLICATE_FIELDS])
    return live.join(g, on, "inner").select("id", "group_first_id", F.col("copies").cast("long").alias("copies"))


def task_project_mismatch(purchases: DataFrame, sessions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Purchases and sessions (archived included) naming a task of another project."""
    owners = tasks.select(F.col("id").alias("task_id"), F.col("project_id").alias("task_project_id"))
    parts = []
    for source, df in (("material_purchases", purchases), ("work_sessions", sessions)):
        rows = df.where(F.col("task_id").isNotNull()).select("id", "project_id", "task_id")
        parts.append(
            rows.join(owners, "task_id", "inner")
            .where(F.col("task_project_id") != F.col("project_id"))
            .select(F.lit(source).alias("source"), "id", "project_id", "task_id", "task_project_id")
        )
    return parts[0].unionByName(parts[1])


BUCKET_SECONDS = 3600


def overlapping_shifts(entries: DataFrame, sessions: DataFrame) -> DataFrame:
    """Pairs of one laborer's entries on the same work date whose clock spans overlap.

    Range join by time buckets: every entry is listed under each hour it
    covers, and a pair is produced only in the hour where the later-starting
    entry begins, so each overlapping pair is found exactly once and entries
    in different hours are never compared.
    """
    dated = entries.join(
        sessions.select(F.col("id").alias("work_session_id"), "work_date"), "work_session_id", "inner"
    ).select(
        F.col("id").alias("entry_id"),
        "laborer_id",
        "work_date",
        seconds_of_day("clock_in_time").alias("start"),
        seconds_of_day("clock_out_time").alias("end"),
    ).where(F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("end") > F.col("start")))

    covering = dated.select(
        F.col("entry_id").alias("a_id"),
        "laborer_id",
        "work_date",
        F.col("start").alias("a_start"),
        F.col("end").alias("a_end"),
        F.explode(
            F.sequence(
                F.floor(F.col("start") / BUCKET_SECONDS).cast("int"),
                F.floor((F.col("end") - 1) / BUCKET_SECONDS).cast("int"),
            )
        ).alias("bucket"),
    )
    starting = dated.select(
        F.col("entry_id").alias("b_id"),
        "laborer_id",
        "work_date",
        F.col("start").alias("b_start"),
        F.col("end").alias("b_end"),
        F.floor(F.col("start") / BUCKET_SECONDS).cast("int").alias("bucket"),
    )
    earlier_first = (F.col("a_start") < F.col("b_start")) | (
        (F.col("a_start") == F.col("b_start")) & (F.col("a_id") < F.col("b_id"))
    )
    pairs = covering.join(starting, ["laborer_id", "work_date", "bucket"], "inner").where(
        earlier_first & (F.col("a_end") > F.col("b_start"))
    )
    return pairs.select(
        F.least("a_id", "b_id").alias("entry_id_a"),
        F.greatest("a_id", "b_id").alias("entry_id_b"),
        "laborer_id",
        "work_date",
        ((F.least("a_end", "b_end") - F.col("b_start")).cast("double") / 60.0).alias("overlap_minutes"),
    )


def group_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of `value` per `key` without holding a group in one task.

    Rows are ranked per key by value with `with_positions` (range-partitioned,
    so a hot key spans several tasks); the one or two middle rows are picked by
    rank and averaged. Returns key, n, median (decimal).
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    ranked = with_positions(df.select(key, value), value, [key])
    middle = ranked.join(counts, key, "inner").where(
        (F.col("position") == F.floor((F.col("n") + 1) / 2)) | (F.col("position") == F.floor(F.col("n") / 2) + 1)
    )
    medians = middle.groupBy(key).agg(F.avg(value).alias("median"))
    return counts.join(medians, key, "inner")


def unit_cost_outliers(purchases: DataFrame, factor: int = 3, min_group: int = 5) -> DataFrame:
    """Active purchases costing more than `factor` x the median unit cost of their material.

    Materials are grouped on the trimmed, lower-cased description; groups
    smaller than `min_group` are not judged.
    """
    live = active(purchases).select("id", F.lower(strip_space("material_description")).alias("material_key"), "unit_cost")
    medians = group_medians(live.select("material_key", "unit_cost"), "material_key", "unit_cost").where(
        F.col("n") >= min_group
    )
    flagged = live.join(medians, "material_key", "inner").where(F.col("unit_cost") > F.col("median") * factor)
    return flagged.select(
        "id",
        "material_key",
        F.col("unit_cost").cast("double").alias("unit_cost"),
        F.col("median").cast("double").alias("group_median"),
        F.when(F.col("median") != 0, F.col("unit_cost").cast("double") / F.col("median").cast("double")).alias("ratio"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

FIND_ORPHANS_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS child_table, c.id AS child_id, '{column}' AS fk_column, c.{column} AS missing_id "
    f"FROM {child} c WHERE c.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{column})"
    for child, column, parent in FOREIGN_KEYS
)

REFERENCED_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{parent}' AS table_name, p.id, CAST(COALESCE(k.n, 0) AS BIGINT) AS child_rows, COALESCE(k.n, 0) > 0 AS referenced "
    f"FROM {parent} p LEFT JOIN (SELECT id, COUNT(*) AS n FROM ("
    + " UNION ALL ".join(f"SELECT {column} AS id FROM {child} WHERE {column} IS NOT NULL" for child, column in refs)
    + ") GROUP BY id) k ON k.id = p.id"
    for parent, refs in REFERENCES.items()
)

DUPLICATE_PURCHASES_SQL = f"""
WITH g AS (SELECT id, COUNT(*) OVER w AS copies, min(id) OVER w AS group_first_id
           FROM material_purchases WHERE archived_at IS NULL
           WINDOW w AS (PARTITION BY {', '.join(DUPLICATE_FIELDS)}))
SELECT id, group_first_id, copies FROM g WHERE copies >= 2
"""

TASK_PROJECT_MISMATCH_SQL = """
SELECT 'material_purchases' AS source, m.id, m.project_id, m.task_id, t.project_id AS task_project_id
FROM material_purchases m JOIN tasks t ON t.id = m.task_id WHERE t.project_id <> m.project_id
UNION ALL
SELECT 'work_sessions', s.id, s.project_id, s.task_id, t.project_id
FROM work_sessions s JOIN tasks t ON t.id = s.task_id WHERE t.project_id <> s.project_id
"""


def _overlap_sql() -> str:
    return f"""
WITH e AS (SELECT e.id, e.laborer_id, s.work_date, {q.seconds_of_day('e.clock_in_time')} AS st,
                  {q.seconds_of_day('e.clock_out_time')} AS en
           FROM work_session_entries e JOIN work_sessions s ON s.id = e.work_session_id),
     v AS (SELECT * FROM e WHERE st IS NOT NULL AND en IS NOT NULL AND en > st)
SELECT a.id AS entry_id_a, b.id AS entry_id_b, a.laborer_id, a.work_date,
       (least(a.en, b.en) - greatest(a.st, b.st)) / 60.0 AS overlap_minutes
FROM v a JOIN v b ON a.laborer_id = b.laborer_id AND a.work_date = b.work_date AND a.id < b.id
WHERE a.st < b.en AND b.st < a.en
"""


OVERLAPPING_SHIFTS_SQL = _overlap_sql()

UNIT_COST_OUTLIERS_SQL = """
WITH live AS (SELECT id, lower(regexp_replace(material_description, '^\\s+|\\s+$', '', 'g')) AS material_key, unit_cost
              FROM material_purchases WHERE archived_at IS NULL),
     m AS (SELECT material_key, COUNT(*) AS n, quantile_cont(unit_cost, 0.5) AS median FROM live GROUP BY material_key)
SELECT live.id, live.material_key, CAST(live.unit_cost AS DOUBLE) AS unit_cost, CAST(m.median AS DOUBLE) AS group_median,
       CASE WHEN m.median <> 0 THEN CAST(live.unit_cost AS DOUBLE) / CAST(m.median AS DOUBLE) END AS ratio
FROM live JOIN m USING (material_key)
WHERE m.n >= 5 AND live.unit_cost > 3 * m.median
"""


def _audit_sql() -> str:
    value_sql = {
        "tasks": [("task_end_after_start", "NOT (end_datetime > start_datetime)")],
        "material_purchases": [
            ("unit_cost_non_negative", "unit_cost < 0"),
            ("quantity_non_negative", "quantity < 0"),
            ("total_non_negative", "total_material_cost < 0"),
            ("delivery_non_negative", "delivery_cost < 0"),
        ],
        "laborers": [("hourly_rate_non_negative", "hourly_rate < 0"), ("daily_rate_non_negative", "daily_rate < 0")],
        "work_session_entries": [
            (
                "clock_out_after_in",
                f"NOT ({q.seconds_of_day('clock_out_time')} > {q.seconds_of_day('clock_in_time')})",
            )
        ],
    }
    parts = []
    for name in STORED_TABLES:
        parts.append(f"SELECT '{name}' AS table_name, id, 'duplicate_id' AS rule FROM {name} GROUP BY id HAVING COUNT(*) > 1")
        for field in SCHEMAS[name].fieldNames():
            if field not in OPTIONAL_COLUMNS:
                parts.append(f"SELECT '{name}', id, 'not_null:{field}' FROM {name} WHERE {field} IS NULL")
        for rule, cond in value_sql.get(name, []):
            parts.append(f"SELECT '{name}', id, '{rule}' FROM {name} WHERE COALESCE({cond}, false)")
    return "SELECT DISTINCT * FROM (" + " UNION ALL ".join(parts) + ")"


AUDIT_CONSTRAINTS_SQL = _audit_sql()
