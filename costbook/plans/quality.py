"""Data-quality jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook.operators import cleaning
from costbook.operators import quality as Q
from costbook.plans.backups import write_tables
from costbook.schema import STORED_TABLES, Tables, read_table, table_path
from costbook.session import materialize, new_output_dir


def audit_constraints(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Rows breaking a primary key, NOT NULL or value rule; the violation list is written as Parquet."""
    out = new_output_dir(spark, "audit_constraints", out_dir)
    return materialize(Q.audit_constraints(Tables.read(spark, tables_dir)), f"{out}/violations.parquet")


def find_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows naming a parent that does not exist, across the eight links."""
    return Q.find_orphans(Tables.read(spark, tables_dir))


def referenced_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child-row counts for every project, task, vendor and laborer."""
    return Q.referenced_keys(Tables.read(spark, tables_dir))


def duplicate_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active purchases entered more than once under different ids."""
    return Q.duplicate_purchases(read_table(spark, tables_dir, "material_purchases"))


def task_project_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and sessions whose task belongs to another project."""
    t = Tables.read(spark, tables_dir)
    return Q.task_project_mismatch(t.material_purchases, t.work_sessions, t.tasks)


def overlapping_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of entries placing one laborer in two places at once."""
    t = Tables.read(spark, tables_dir)
    return Q.overlapping_shifts(t.work_session_entries, t.work_sessions)


def unit_cost_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases priced above three times their material's median unit cost."""
    return Q.unit_cost_outliers(read_table(spark, tables_dir, "material_purchases"))


def clean_cost_tables(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Writes the rows that keep every rule and link under `tables`, and the others with their reasons under `quarantine`.

    Returns table_name, id and reasons of the quarantined rows.
    """
    out = new_output_dir(spark, "clean_cost_tables", out_dir)
    judged = cleaning.with_reasons(Tables.read(spark, tables_dir))
    write_tables(cleaning.clean_tables(judged), f"{out}/tables")
    aside = {name: materialize(rows, table_path(f"{out}/quarantine", name)) for name, rows in cleaning.quarantined(judged).items()}
    listed = [aside[name].select(F.lit(name).alias("table_name"), "id", "reasons") for name in STORED_TABLES]
    result = listed[0]
    for rows in listed[1:]:
        result = result.unionByName(rows)
    return result
