"""The clean tables and their quarantine."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from costbook.operators.quality import audit_constraints, find_orphans
from costbook.plans.quality import clean_cost_tables
from costbook.schema import STORED_TABLES, Tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_row_is_clean_or_set_aside(spark, odd_dir, tmp_path, folder):
    tables_dir = f"{odd_dir.rsplit('/', 1)[0]}/{folder}"
    listed = clean_cost_tables(spark, tables_dir, out_dir=str(tmp_path / "first"))
    stored, clean = Tables.read(spark, tables_dir), Tables.read(spark, str(tmp_path / "first" / "tables"))
    for name in STORED_TABLES:
        aside = spark.read.parquet(str(tmp_path / "first" / "quarantine" / f"{name}.parquet"))
        assert aside.where(F.size("reasons") == 0).isEmpty()
        both = clean.get(name).unionByName(aside.drop("reasons"))
        assert both.exceptAll(stored.get(name)).isEmpty() and stored.get(name).exceptAll(both).isEmpty(), name
    assert audit_constraints(clean).isEmpty() and find_orphans(clean).isEmpty()
    assert clean_cost_tables(spark, str(tmp_path / "first" / "tables"), out_dir=str(tmp_path / "second")).isEmpty()
    # Whatever the audits find is among the reasons.
    reasons = {(r.table_name, r.id): set(r.reasons) for r in listed.collect()}
    for row in audit_constraints(stored).collect():
        assert row.rule in reasons[row.table_name, row.id]
    for row in find_orphans(stored).collect():
        assert f"orphan:{row.fk_column}" in reasons[row.child_table, row.child_id]


def test_reasons_spread_to_the_last_child(spark, odd_dir, tmp_path):
    """A made-up project without a name takes its task, session and entry with it."""
    empty = {name: df.limit(0) for name, df in Tables.read(spark, odd_dir).items()}

    def rows(name, *values):
        return spark.createDataFrame(list(values), ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in empty[name].schema))

    import datetime as dt

    start, end = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    empty["projects"] = rows("projects", (1, None, None, None, None, None), (2, "fine", None, None, None, None))
    empty["tasks"] = rows("tasks", (3, 1, "t", start, end, None), (4, 2, "t", end, start, None), (5, 2, "t", start, end, None))
    empty["laborers"] = rows("laborers", (6, "Ana", None, None, None))
    empty["work_sessions"] = rows("work_sessions", (7, 2, 3, start.date(), None), (8, 9, 4, start.date(), None), (10, 2, 5, start.date(), None))
    empty["work_session_entries"] = rows("work_session_entries", (11, 7, 6, "08:00", "07:00"), (12, 8, 99, "08:00", "09:00"), (13, 10, 6, "x", "09:00"))
    for name, df in empty.items():
        df.write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    got = {(r.table_name, r.id): r.reasons for r in clean_cost_tables(spark, str(tmp_path / "in"), out_dir=str(tmp_path / "out")).collect()}
    assert got == {
        ("projects", 1): ["not_null:name"],
        ("tasks", 3): ["parent:project_id"],
        ("tasks", 4): ["task_end_after_start"],
        ("work_sessions", 7): ["parent:task_id"],
        ("work_sessions", 8): ["orphan:project_id", "parent:task_id"],
        ("work_session_entries", 11): ["clock_out_after_in", "parent:work_session_id"],
        ("work_session_entries", 12): ["orphan:laborer_id", "parent:work_session_id"],
    }
