"""Jobs over the change-request log: decoding, validation and target lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook.operators import validation as V
from costbook.schema import RESOURCE_TABLES, Tables, read_table
from costbook.session import materialize, new_output_dir
from costbook.sources.export import write_parquet
from costbook.sources.requests import parse_change_requests as parse_requests


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_requests(read_table(spark, tables_dir, "change_requests"))


def id_sets(tables: Tables) -> dict[str, DataFrame]:
    return {name: df.select("id") for name, df in tables.items()}


def parse_change_requests(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Decodes every distinct request; writes accepted requests and a quarantine of rejected ones."""
    out = new_output_dir(spark, "parse_change_requests", out_dir)
    parsed = materialize(_parsed(spark, tables_dir), f"{out}/parsed.parquet")
    write_parquet(parsed.where(F.col("error").isNull()).drop("decoded"), f"{out}/accepted.parquet")
    write_parquet(parsed.where(F.col("error").isNotNull()).drop("decoded"), f"{out}/quarantine.parquet")
    return parsed.select("seq", "resource", "action", "error", "fields")


def _validate_job(spark: SparkSession, tables_dir: str, resource: str, job: str, out_dir=None, as_of_date=V.DEFAULT_AS_OF_DATE):
    out = new_output_dir(spark, job, out_dir)
    checked = V.validate(_parsed(spark, tables_dir), resource, id_sets(Tables.read(spark, tables_dir)), as_of_date)
    result = materialize(checked, f"{out}/checked.parquet")
    write_parquet(result.where(F.col("error").isNull()), f"{out}/accepted.parquet")
    write_parquet(result.where(F.col("error").isNotNull()).select("seq", "resource", "action", "target_id", "error"), f"{out}/rejected.parquet")
    return result.select("seq", "action", "target_id", "error")


def validate_project_requests(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """First error (or acceptance) of each project create/update request."""
    return _validate_job(spark, tables_dir, "projects", "validate_project_requests", out_dir)


def validate_task_requests(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """First error (or acceptance) of each task create/update request."""
    return _validate_job(spark, tables_dir, "tasks", "validate_task_requests", out_dir)


def validate_vendor_requests(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """First error (or acceptance) of each vendor create/update request."""
    return _validate_job(spark, tables_dir, "vendors", "validate_vendor_requests", out_dir)


def validate_laborer_requests(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """First error (or acceptance) of each laborer create/update request."""
    return _validate_job(spark, tables_dir, "laborers", "validate_laborer_requests", out_dir)


def validate_purchase_requests(spark: SparkSession, tables_dir: str, out_dir=None, as_of_date=V.DEFAULT_AS_OF_DATE) -> DataFrame:
    """First error (or acceptance) of each material purchase create/update request, as of a date."""
    return _validate_job(spark, tables_dir, "material_purchases", "validate_purchase_requests", out_dir, as_of_date)


def validate_session_requests(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """First error (or acceptance) of each work session create/update request, entries included."""
    return _validate_job(spark, tables_dir, "work_sessions", "validate_session_requests", out_dir)


def lookup_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every (resource, target_id) named by a request: whether the row exists and is archived."""
    requests = read_table(spark, tables_dir, "change_requests")
    keys = requests.where(F.col("target_id").isNotNull()).select("resource", "target_id").distinct()
    t = Tables.read(spark, tables_dir)
    rows = reduce(
        DataFrame.unionByName,
        [
            t.get(table).select(
                F.lit(resource).alias("resource"),
                F.col("id").alias("target_id"),
                F.col("archived_at").isNotNull().alias("is_archived"),
            )
            for resource, table in RESOURCE_TABLES.items()
        ],
    )
    state = rows.groupBy("resource", "target_id").agg(F.bool_or("is_archived").alias("is_archived"))
    joined = keys.join(state, ["resource", "target_id"], "left")
    return joined.select(
        "resource",
        "target_id",
        F.col("is_archived").isNotNull().alias("found"),
        F.col("is_archived").alias("archived"),
    )
