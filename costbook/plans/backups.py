"""Jobs that load, snapshot, dump, restore and migrate the cost tables.

Every job writes to a fresh folder (never over its input) and returns a
DataFrame describing what it did.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from costbook.operators import migrations as MG
from costbook.operators import quality as Q
from costbook.operators import snapshots as S
from costbook.schema import DUMP_NAMES, STORED_TABLES, Tables, read_table, table_path
from costbook.session import materialize, new_output_dir
from costbook.sources import dumps as D
from costbook.sources.baseline import read_baseline
from costbook.sources.export import write_parquet


def write_tables(tables: Tables, folder: str) -> Tables:
    """Writes the seven tables as `<folder>/<table>.parquet`, parents first, and reads them back."""
    spark = tables.projects.sparkSession
    for name in STORED_TABLES:
        write_parquet(tables.get(name), table_path(folder, name))
    return Tables.read(spark, folder)


def load_cost_tables(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Reads the seven tables with declared schemas, recomputes purchase totals, writes typed copies.

    Returns the purchases after the fix with a total_was_stale flag.
    """
    out = new_output_dir(spark, "load_cost_tables", out_dir)
    t = Tables.read(spark, tables_dir)
    checked = materialize(S.fix_purchase_totals(t.material_purchases), f"{out}/_purchases_checked.parquet")
    fixed = t.with_tables(material_purchases=checked.drop("total_was_stale"))
    write_tables(fixed, f"{out}/tables")
    return checked


def load_text_baseline(spark: SparkSession, baseline_dir: str, form: str = "csv", out_dir=None) -> DataFrame:
    """Loads a baseline of text files (`csv` or `json`) and writes the seven typed tables; returns the purchases."""
    out = new_output_dir(spark, "load_text_baseline", out_dir)
    return write_tables(read_baseline(spark, baseline_dir, form), f"{out}/tables").material_purchases


def export_snapshot(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Writes every row of the seven tables, parents first, to one snapshot folder; counts what was written."""
    out = new_output_dir(spark, "export_snapshot", out_dir)
    written = write_tables(Tables.read(spark, tables_dir), f"{out}/snapshot")
    counts = [(name, i + 1, written.get(name).count()) for i, name in enumerate(STORED_TABLES)]
    return spark.createDataFrame(counts, "table_name string, position int, row_count bigint")


def export_insert_script(spark: SparkSession, tables_dir: str, out_dir=None, generated_at: str | None = None) -> DataFrame:
    """Renders every stored row as one INSERT line and writes one dump file."""
    out = new_output_dir(spark, "export_insert_script", out_dir)
    statements = materialize(D.dump_statements(Tables.read(spark, tables_dir)), f"{out}/statements.parquet")
    stamp = generated_at or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    D.write_dump(spark, statements, f"{out}/dump", stamp, source=os.path.basename(tables_dir.rstrip("/")))
    return statements.select("table_name", "id", "line")


def import_insert_script(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Reads backup dump lines into typed statements; reports incomplete files and stray lines."""
    out = new_output_dir(spark, "import_insert_script", out_dir)
    statements, files, problems = D.read_statements(read_table(spark, tables_dir, "backup_dumps"))
    write_parquet(problems, f"{out}/problems.parquet")
    write_parquet(files, f"{out}/files.parquet")
    rows = statements.where(F.col("complete")).select(
        "file_name", "line_no", F.col("table_name").alias("_table"), "id", "vals"
    )
    dump_name = F.create_map(*[x for k, v in DUMP_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return materialize(
        rows.select("file_name", "line_no", dump_name[F.col("_table")].alias("table_name"), "id", "vals"),
        f"{out}/statements.parquet",
    )


def restore_snapshot(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Restores each backup dump in file-name order as an all-or-nothing append; writes the tables."""
    out = new_output_dir(spark, "restore_snapshot", out_dir)
    outcomes, restored, _ = S.restore_dumps(Tables.read(spark, tables_dir), read_table(spark, tables_dir, "backup_dumps"))
    result = materialize(outcomes, f"{out}/outcomes.parquet")
    write_tables(restored, f"{out}/tables")
    return result


def restore_then_audit(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Restores all dumps, then lists broken parent links, flagging child rows that came from a dump."""
    out = new_output_dir(spark, "restore_then_audit", out_dir)
    outcomes, restored, appended = S.restore_dumps(
        Tables.read(spark, tables_dir), read_table(spark, tables_dir, "backup_dumps")
    )
    materialize(outcomes, f"{out}/outcomes.parquet")
    written = write_tables(restored, f"{out}/tables")
    from_dump = materialize(appended, f"{out}/restored_rows.parquet").select(
        F.col("table_name").alias("child_table"), F.col("id").alias("child_id"), F.lit(True).alias("from_dump")
    )
    orphans = Q.find_orphans(written).join(from_dump, ["child_table", "child_id"], "left")
    report = orphans.select(
        "child_table", "child_id", "fk_column", "missing_id", F.coalesce("from_dump", F.lit(False)).alias("from_dump")
    )
    return materialize(report, f"{out}/orphans.parquet")


def add_archive_column(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Adds the archive stamp column to the old session layout and writes the migrated table."""
    out = new_output_dir(spark, "add_archive_column", out_dir)
    return materialize(MG.add_archive_column(read_table(spark, tables_dir, "legacy_sessions")), f"{out}/legacy_sessions.parquet")


def split_legacy_sessions(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Splits old one-row-per-shift sessions into session and entry tables.

    Writes `work_sessions.parquet` and `work_session_entries.parquet` under the
    output folder; when the entry table already exists there, nothing is added.
    """
    out = new_output_dir(spark, "split_legacy_sessions", out_dir)
    entries_path = table_path(out, "work_session_entries")
    split_path = f"{out}/split.parquet"
    if _exists(spark, entries_path):
        return spark.read.parquet(split_path) if _exists(spark, split_path) else spark.read.parquet(entries_path).limit(0)
    split = materialize(MG.split_legacy_sessions(read_table(spark, tables_dir, "legacy_sessions")), split_path)
    sessions, entries = MG.session_tables(split)
    write_parquet(sessions, table_path(out, "work_sessions"))
    write_parquet(entries, entries_path)
    return split


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
