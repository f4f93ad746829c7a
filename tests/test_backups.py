"""Loading, snapshots, dump rendering and reading, restores and migrations."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from conftest import compare_with_sql
from costbook.operators import migrations as MG
from costbook.operators import snapshots as S
from costbook.plans import backups as P
from costbook.schema import STORED_TABLES, Tables

LOAD_SQL = """
SELECT id, project_id, task_id, vendor_id, material_description, unit_cost, quantity,
       CAST(unit_cost AS DECIMAL(19,4)) * quantity AS total_material_cost, delivery_cost, purchase_date, archived_at,
       total_material_cost IS DISTINCT FROM CAST(unit_cost AS DECIMAL(19,4)) * quantity AS total_was_stale
FROM material_purchases
"""


def test_load_cost_tables_fixes_totals_and_is_idempotent(spark, sf001, tmp_path):
    out = str(tmp_path / "load")
    got = P.load_cost_tables(spark, sf001, out_dir=out)
    compare_with_sql(got, sf001, LOAD_SQL)
    again = P.load_cost_tables(spark, f"{out}/tables", out_dir=str(tmp_path / "again"))
    assert again.where("total_was_stale").count() == 0
    first = Tables.read(spark, f"{out}/tables")
    second = Tables.read(spark, str(tmp_path / "again" / "tables"))
    for name in STORED_TABLES:
        assert first.get(name).exceptAll(second.get(name)).count() == 0
        assert first.get(name).count() == spark.read.parquet(f"{sf001}/{name}.parquet").count()


def test_export_snapshot_round_trip(spark, odd_dir, tmp_path):
    out = str(tmp_path / "snap")
    counts = {r.table_name: (r.position, r.row_count) for r in P.export_snapshot(spark, odd_dir, out_dir=out).collect()}
    original = Tables.read(spark, odd_dir)
    written = Tables.read(spark, f"{out}/snapshot")
    for i, name in enumerate(STORED_TABLES):
        assert counts[name] == (i + 1, original.get(name).count())
        assert original.get(name).exceptAll(written.get(name)).count() == 0
        assert written.get(name).exceptAll(original.get(name)).count() == 0


def _lines_frame(spark, lines, file_name="dump.sql"):
    return spark.createDataFrame([(file_name, i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no long, line string")


# Made-up dump lines for the reader: quotes, commas, the word NULL, a newline in a value.
DUMP_A = [
    "-- Cost tracker backup",
    "-- Source DB: test.db",
    "-- Generated: 2026-01-01T00:00:00Z",
    "BEGIN TRANSACTION;",
    "INSERT INTO projects (id, name, description, start_date, end_date, archived_at) VALUES (900, 'Client''s \"rush\" job', NULL, '2026-06-14', NULL, NULL);",
    "INSERT INTO projects (id, name, description, start_date, end_date, archived_at) VALUES (901, 'NULL', 'a, b; c', NULL, NULL, '2025-12-31T19:43:54');",
    "INSERT INTO projects (id, name, description, start_date, end_date, archived_at) VALUES (902, 'Line one",
    "line two; still', NULL, NULL, NULL, NULL);",
    "INSERT INTO vendors (id, name, archived_at) VALUES (903, 'V', NULL);",
    "COMMIT;",
]


# More made-up lines: quotes in comments, statements that share a line, broken ones and text that is none.
DUMP_B = [
    "BEGIN TRANSACTION; -- it's the second dump",
    "-- don't stop here",
    "INSERT INTO vendors (id, name, archived_at) VALUES (1, 'a;', NULL); INSERT INTO vendors (id, name, archived_at) VALUES (2, 'b', NULL); -- isn't",
    "INSERT INTO vendors;",
    "INSERT INTO vendors (id, name, archived_at) VALUES ('x', '-- INSERT INTO',",
    "",
    "  NULL);INSERT INTO vendors (id, name) VALUES (3, 'c', NULL);",  # more values than columns
    "that's no statement",
    "INSERT INTO nothing (id) VALUES (4);",
    "INSERT INTO vendors (id, name) VALUES (5 6, 'e');",
    "INSERT INTO vendors(name,id) VALUES ('it''s',7) ;",
    "COMMIT;",
]


def test_a_broken_dump_affects_only_itself(spark, odd_dir):
    sound = ["BEGIN TRANSACTION;", _project(10**12 + 50), "COMMIT;"]
    dumps = _lines_frame(spark, ["INSERT INTO vendors;", "COMMIT;"], "a.sql").unionByName(_lines_frame(spark, sound, "b.sql"))
    dumps = dumps.unionByName(_lines_frame(spark, ["INSERT INTO projects (id, name) VALUES ('one', 'P');", "COMMIT;"], "c.sql"))
    outcomes, _, _ = S.restore_dumps(Tables.read(spark, odd_dir), dumps)
    assert {r.file_name: r.outcome for r in outcomes.collect()} == {"a.sql": "invalid", "b.sql": "restored", "c.sql": "invalid"}


def _project(i, name="P"):
    return f"INSERT INTO projects (id, name, description, start_date, end_date, archived_at) VALUES ({i}, '{name}', NULL, NULL, NULL, NULL);"


def test_restore_order_conflicts_and_checks(spark, odd_dir):
    head = ["-- a", "-- b", "-- c", "BEGIN TRANSACTION;"]
    stored_id = spark.read.parquet(f"{odd_dir}/projects.parquet").agg(F.min("id")).first()[0]
    files = {
        "a.sql": head + [_project(10**12 + 1), _project(10**12 + 2), "COMMIT;"],
        "b.sql": head + [_project(10**12 + 2), "COMMIT;"],          # claimed by a.sql
        "c.sql": head + [_project(stored_id), "COMMIT;"],          # exists in the table
        "d.sql": head + [_project(10**12 + 3), _project(10**12 + 3), "COMMIT;"],  # repeats itself
        "e.sql": head + ["INSERT INTO vendors (id, name, archived_at) VALUES (4000000001, NULL, NULL);", "COMMIT;"],
        "f.sql": head + [_project(10**12 + 4)],                     # no COMMIT
        "g.sql": head + [_project(10**12 + 4), "COMMIT;"],          # f was not restored, so g is
    }
    raw = None
    for name, lines in files.items():
        df = _lines_frame(spark, lines, name)
        raw = df if raw is None else raw.unionByName(df)
    tables = Tables.read(spark, odd_dir)
    outcomes, restored, appended = S.restore_dumps(tables, raw)
    got = {r.file_name: (r.outcome, r.statements, r.conflicts) for r in outcomes.collect()}
    assert got == {
        "a.sql": ("restored", 2, 0),
        "b.sql": ("conflict", 1, 1),
        "c.sql": ("conflict", 1, 1),
        "d.sql": ("conflict", 2, 1),
        "e.sql": ("invalid", 1, 0),
        "f.sql": ("incomplete", 1, 0),
        "g.sql": ("restored", 1, 0),
    }
    assert restored.projects.count() == tables.projects.count() + 3
    assert sorted(r.id for r in appended.collect()) == [10**12 + 1, 10**12 + 2, 10**12 + 4]


def test_restore_jobs_run(spark, sf001):
    outcomes = P.restore_snapshot(spark, sf001).collect()
    assert len(outcomes) >= 1
    report = P.restore_then_audit(spark, sf001)
    assert set(report.columns) == {"child_table", "child_id", "fk_column", "missing_id", "from_dump"}


def test_split_legacy_sessions(spark, odd_dir, tmp_path):
    legacy = spark.read.parquet(f"{odd_dir}/legacy_sessions.parquet")
    out = str(tmp_path / "split")
    split = P.split_legacy_sessions(spark, odd_dir, out_dir=out)
    ids = [r.id for r in legacy.select("id").collect()]
    got = {r.session_id: r.entry_id for r in split.collect()}
    assert got == {i: n + 1 for n, i in enumerate(sorted(ids))}
    again = P.split_legacy_sessions(spark, odd_dir, out_dir=out)
    assert again.count() == split.count()
    assert spark.read.parquet(f"{out}/work_session_entries.parquet").count() == len(ids)


def test_add_archive_column_idempotent(spark, odd_dir):
    legacy = spark.read.parquet(f"{odd_dir}/legacy_sessions.parquet")
    once = MG.add_archive_column(legacy)
    twice = MG.add_archive_column(once)
    assert once.columns == twice.columns and once.where("archived_at is not null").count() == 0
    assert once.exceptAll(twice).count() == 0


def test_snapshot_diff_laws(spark, odd_dir):
    tables = Tables.read(spark, odd_dir)
    assert S.snapshot_diff(tables, tables).count() == 0
    # Changing one row and adding one gives one 'changed' and one 'new' row.
    projects = tables.projects
    first = projects.agg(F.min("id")).first()[0]
    changed = projects.withColumn("name", F.when(F.col("id") == first, F.lit("renamed")).otherwise(F.col("name")))
    added = changed.unionByName(changed.where(F.col("id") == first).withColumn("id", F.lit(10**15)))
    diff = {(r.table_name, r.id): r.change for r in S.snapshot_diff(tables.with_tables(projects=added), tables).collect()}
    assert diff == {("projects", first): "changed", ("projects", 10**15): "new"}
