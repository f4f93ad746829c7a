"""Jobs applying one kind of change request to the stored tables.

Each job writes the changed tables to a new folder (never over its input),
writes rejected requests with their messages, and returns per-request outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook.operators import changes as C
from costbook.operators import rates
from costbook.operators import validation as V
from costbook.plans.backups import write_tables
from costbook.plans.requests import id_sets
from costbook.schema import Tables, read_table
from costbook.session import materialize, new_output_dir
from costbook.sources.export import write_parquet
from costbook.sources.requests import parse_change_requests


def _inputs(spark: SparkSession, tables_dir: str):
    tables = Tables.read(spark, tables_dir)
    parsed = materialize(
        parse_change_requests(read_table(spark, tables_dir, "change_requests")),
        f"{new_output_dir(spark, 'parsed_requests')}/parsed.parquet",
    )
    return tables, parsed


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New ids for create requests accepted against the stored tables, in seq order per resource."""
    tables, parsed = _inputs(spark, tables_dir)
    ids = id_sets(tables)
    accepted = [
        V.validate(parsed.where(F.col("action") == "create"), resource, ids).where(F.col("error").isNull()).select(
            "seq", "resource"
        )
        for resource in V.RESOURCES
    ]
    union = accepted[0]
    for df in accepted[1:]:
        union = union.unionByName(df)
    return C.assign_ids(union, C.high_water_marks(tables))


def _write(out: str, outcomes: DataFrame, new_tables: Tables, rejected: DataFrame | None = None) -> DataFrame:
    result = materialize(outcomes, f"{out}/outcomes.parquet")
    write_tables(new_tables, f"{out}/tables")
    if rejected is not None:
        write_parquet(rejected, f"{out}/rejected.parquet")
    return result


def insert_rows(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Appends accepted project, task, vendor, laborer and purchase creates with new ids."""
    out = new_output_dir(spark, "insert_rows", out_dir)
    tables, parsed = _inputs(spark, tables_dir)
    outcomes, new_tables = C.insert_rows(tables, parsed)
    outcomes = materialize(outcomes, f"{out}/checked.parquet")
    return _write(out, outcomes, new_tables, outcomes.where(F.col("error").isNotNull()))


def insert_sessions(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Appends accepted session creates with their entries, all or nothing, with new ids."""
    out = new_output_dir(spark, "insert_sessions", out_dir)
    tables, parsed = _inputs(spark, tables_dir)
    entries, outcomes, new_tables = C.insert_sessions(tables, parsed)
    outcomes = materialize(outcomes, f"{out}/checked.parquet")
    result = materialize(entries, f"{out}/entries.parquet")
    write_tables(new_tables, f"{out}/tables")
    write_parquet(outcomes.where(F.col("error").isNotNull()), f"{out}/rejected.parquet")
    return result


def update_rows(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Replaces editable columns from accepted updates; outcome per request."""
    out = new_output_dir(spark, "update_rows", out_dir)
    tables, parsed = _inputs(spark, tables_dir)
    outcomes, new_tables = C.update_rows(tables, parsed)
    outcomes = materialize(outcomes, f"{out}/checked.parquet")
    return _write(out, outcomes.drop("error"), new_tables, outcomes.where(F.col("outcome") == "rejected"))


def update_sessions(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Updates session headers and replaces their entries; outcome per request."""
    out = new_output_dir(spark, "update_sessions", out_dir)
    tables, parsed = _inputs(spark, tables_dir)
    outcomes, new_tables = C.update_sessions(tables, parsed)
    return _write(out, outcomes, new_tables)


def archive_rows(spark: SparkSession, tables_dir: str, as_of: str = C.DEFAULT_AS_OF, out_dir=None) -> DataFrame:
    """Stamps the archive time on rows named by archive requests."""
    out = new_output_dir(spark, "archive_rows", out_dir)
    tables, parsed = _inputs(spark, tables_dir)
    outcomes, new_tables = C.archive_rows(tables, parsed, as_of)
    return _write(out, outcomes, new_tables)


def unarchive_rows(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Clears the archive stamp on rows named by restore requests."""
    out = new_output_dir(spark, "unarchive_rows", out_dir)
    tables, parsed = _inputs(spark, tables_dir)
    outcomes, new_tables = C.unarchive_rows(tables, parsed)
    return _write(out, outcomes, new_tables)


def guarded_deletes(spark: SparkSession, tables_dir: str, as_of: str = C.DEFAULT_AS_OF, out_dir=None) -> DataFrame:
    """Deletes unreferenced rows, archives referenced parents, cascades session deletes."""
    out = new_output_dir(spark, "guarded_deletes", out_dir)
    tables, parsed = _inputs(spark, tables_dir)
    outcomes, new_tables = C.guarded_deletes(tables, parsed, as_of)
    return _write(out, outcomes, new_tables)


def laborer_rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each laborer's pay rates over time, from the stored ones through every accepted change."""
    tables, parsed = _inputs(spark, tables_dir)
    return rates.laborer_rate_history(tables, parsed, read_table(spark, tables_dir, "change_requests").select("seq", "received_at"))
