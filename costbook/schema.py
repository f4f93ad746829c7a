"""Declared schemas of the cost tables and of the raw inputs the jobs receive.

Parquet does not enforce NOT NULL, so every field is declared nullable here;
`costbook.operators.quality.audit_constraints` reports rows that break the
original rules instead.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
TOTAL = T.DecimalType(37, 8)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


PROJECTS = _struct(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("description", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("archived_at", T.TimestampNTZType()),
)
TASKS = _struct(
    ("id", T.LongType()),
    ("project_id", T.LongType()),
    ("name", T.StringType()),
    ("start_datetime", T.TimestampNTZType()),
    ("end_datetime", T.TimestampNTZType()),
    ("archived_at", T.TimestampNTZType()),
)
VENDORS = _struct(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("archived_at", T.TimestampNTZType()),
)
LABORERS = _struct(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("hourly_rate", MONEY),
    ("daily_rate", MONEY),
    ("archived_at", T.TimestampNTZType()),
)
PURCHASES = _struct(
    ("id", T.LongType()),
    ("project_id", T.LongType()),
    ("task_id", T.LongType()),
    ("vendor_id", T.LongType()),
    ("material_description", T.StringType()),
    ("unit_cost", MONEY),
    ("quantity", MONEY),
    ("total_material_cost", TOTAL),
    ("delivery_cost", MONEY),
    ("purchase_date", T.DateType()),
    ("archived_at", T.TimestampNTZType()),
)
SESSIONS = _struct(
    ("id", T.LongType()),
    ("project_id", T.LongType()),
    ("task_id", T.LongType()),
    ("work_date", T.DateType()),
    ("archived_at", T.TimestampNTZType()),
)
ENTRIES = _struct(
    ("id", T.LongType()),
    ("work_session_id", T.LongType()),
    ("laborer_id", T.LongType()),
    ("clock_in_time", T.StringType()),
    ("clock_out_time", T.StringType()),
)

CHANGE_REQUESTS = _struct(
    ("seq", T.LongType()),
    ("received_at", T.TimestampNTZType()),
    ("resource", T.StringType()),
    ("action", T.StringType()),
    ("target_id", T.LongType()),
    ("body", T.StringType()),
)
BACKUP_DUMPS = _struct(
    ("file_name", T.StringType()),
    ("line_no", T.LongType()),
    ("line", T.StringType()),
)
LEGACY_SESSIONS = _struct(
    ("id", T.LongType()),
    ("project_id", T.LongType()),
    ("task_id", T.LongType()),
    ("laborer_id", T.LongType()),
    ("work_date", T.DateType()),
    ("clock_in_time", T.StringType()),
    ("clock_out_time", T.StringType()),
)
ESTIMATE_PLANS = _struct(
    ("scenario_id", T.LongType()),
    ("line_no", T.LongType()),
    ("kind", T.StringType()),
    ("name", T.StringType()),
    ("quantity", MONEY),
    ("hourly_rate", MONEY),
)
PROJECT_BUDGETS = _struct(("project_id", T.LongType()), ("scenario_id", T.LongType()))
TASK_CATALOG = _struct(
    ("name", T.StringType()),
    ("category", T.StringType()),
    ("added_on", T.DateType()),
)

# The seven stored tables, parents before children: the order of snapshots and dumps.
STORED_TABLES = (
    "projects",
    "tasks",
    "material_vendors",
    "laborers",
    "material_purchases",
    "work_sessions",
    "work_session_entries",
)

SCHEMAS: dict[str, T.StructType] = {
    "projects": PROJECTS,
    "tasks": TASKS,
    "material_vendors": VENDORS,
    "laborers": LABORERS,
    "material_purchases": PURCHASES,
    "work_sessions": SESSIONS,
    "work_session_entries": ENTRIES,
    "change_requests": CHANGE_REQUESTS,
    "backup_dumps": BACKUP_DUMPS,
    "legacy_sessions": LEGACY_SESSIONS,
    "estimate_plans": ESTIMATE_PLANS,
    "project_budgets": PROJECT_BUDGETS,
    "task_catalog": TASK_CATALOG,
}

# Dump files and change requests call the vendor table "vendors".
DUMP_NAMES = {name: ("vendors" if name == "material_vendors" else name) for name in STORED_TABLES}
TABLE_OF_DUMP_NAME = {dump: table for table, dump in DUMP_NAMES.items()}

# Resource names used by change requests, mapped to stored tables.
RESOURCE_TABLES = {
    "projects": "projects",
    "tasks": "tasks",
    "vendors": "material_vendors",
    "laborers": "laborers",
    "material_purchases": "material_purchases",
    "work_sessions": "work_sessions",
}

# The eight parent links: (child table, key column, parent table).
FOREIGN_KEYS = (
    ("tasks", "project_id", "projects"),
    ("material_purchases", "project_id", "projects"),
    ("material_purchases", "task_id", "tasks"),
    ("material_purchases", "vendor_id", "material_vendors"),
    ("work_sessions", "project_id", "projects"),
    ("work_sessions", "task_id", "tasks"),
    ("work_session_entries", "work_session_id", "work_sessions"),
    ("work_session_entries", "laborer_id", "laborers"),
)

# Columns the original schema allows to be NULL; every other stored column is NOT NULL.
OPTIONAL_COLUMNS = frozenset(
    {"description", "start_date", "end_date", "task_id", "delivery_cost", "hourly_rate", "daily_rate", "archived_at"}
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one table of `tables_dir` with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Tables:
    """The seven stored cost tables as one immutable bundle."""

    projects: DataFrame
    tasks: DataFrame
    material_vendors: DataFrame
    laborers: DataFrame
    material_purchases: DataFrame
    work_sessions: DataFrame
    work_session_entries: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "Tables":
        return cls(**{name: read_table(spark, tables_dir, name) for name in STORED_TABLES})

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **changed: DataFrame) -> "Tables":
        return replace(self, **changed)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]
