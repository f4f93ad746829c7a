"""Batch change jobs against a one-request-at-a-time replay of the same log."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from costbook.plans import changes as CH
from costbook.schema import RESOURCE_TABLES, STORED_TABLES, Tables
from costbook.session import cut_lineage
from costbook.sources.requests import parse_change_requests
from test_requests import tables_with_requests

FKS = {
    "tasks": ["project_id"],
    "material_purchases": ["project_id", "task_id", "vendor_id"],
    "work_sessions": ["project_id", "task_id"],
}
CHILDREN = {
    "projects": [("tasks", "project_id"), ("material_purchases", "project_id"), ("work_sessions", "project_id")],
    "tasks": [("material_purchases", "task_id"), ("work_sessions", "task_id")],
    "material_vendors": [("material_purchases", "vendor_id")],
}


class Replay:
    """The stored tables as dicts, changed one request at a time in seq order."""

    def __init__(self, spark, tables_dir):
        self.rows = {}
        for name in STORED_TABLES:
            df = spark.read.parquet(f"{tables_dir}/{name}.parquet")
            self.rows[name] = {r.id: r.asDict() for r in df.collect()}
        self.marks = {name: max(rows) if rows else 0 for name, rows in self.rows.items()}

    def ids(self):
        return {t: set(self.rows[t]) for t in RESOURCE_TABLES.values()}

    def apply(self, req):
        seq, resource, action, target, body = req
        table = RESOURCE_TABLES[resource]
        rows = self.rows[table]
        if target not in rows:
            return "not_found", None, None
        if action in ("archive", "restore"):
            rows[target]["archived_at"] = "stamp" if action == "archive" else None
            return ("archived" if action == "archive" else "restored"), None, None
        referenced = False
        if table == "laborers":
            referenced = any(r["laborer_id"] == target for r in self.rows["work_session_entries"].values())
        for child, fk in CHILDREN.get(table, []):
            referenced = referenced or any(r.get(fk) == target for r in self.rows[child].values())
        if referenced:
            rows[target]["archived_at"] = "stamp"
            return "archived", None, None
        del rows[target]
        if table == "work_sessions":
            entries = self.rows["work_session_entries"]
            for eid in [e for e, r in entries.items() if r["work_session_id"] == target]:
                del entries[eid]
        return "deleted", None, None


def _requests(spark, tables_dir, actions=None, resources=None):
    raw = spark.read.parquet(f"{tables_dir}/change_requests.parquet").dropDuplicates(["seq"]).collect()
    out = [(r.seq, r.resource, r.action, r.target_id, r.body) for r in raw]
    out = [r for r in out if (actions is None or r[2] in actions) and (resources is None or r[1] in resources)]
    return sorted(out)


def _replay(spark, tables_dir, reqs):
    model = Replay(spark, tables_dir)
    return model, {r[0]: model.apply(r) for r in reqs}


def _check_tables(spark, model, folder):
    got = Tables.read(spark, folder)
    for name in STORED_TABLES:
        rows = {r.id: r for r in got.get(name).collect()}
        assert set(rows) == set(model.rows[name]), name
        for rid, expect in model.rows[name].items():
            if "archived_at" in expect:
                assert (rows[rid].archived_at is not None) == (expect["archived_at"] is not None), (name, rid)
            for fk in FKS.get(name, []) + (["laborer_id", "work_session_id"] if name == "work_session_entries" else []):
                if fk in expect:
                    assert rows[rid][fk] == expect[fk], (name, rid, fk)


SINGLE = [
    (CH.archive_rows, {"archive"}, None),
    (CH.unarchive_rows, {"restore"}, None),
    (CH.guarded_deletes, {"delete"}, None),
]


@pytest.mark.parametrize("job,actions,resources", SINGLE, ids=[j[0].__name__ for j in SINGLE])
def test_single_action_jobs_match_replay(spark, sf001, job, actions, resources, tmp_path):
    model, expected_out = _replay(spark, sf001, _requests(spark, sf001, actions, resources))
    out = str(tmp_path / "job")
    rows = job(spark, sf001, out_dir=out).collect()
    key = "outcome" if "outcome" in rows[0].asDict() else "error"
    for r in rows:
        outcome, new_id, error = expected_out[r.seq]
        if key == "outcome":
            assert r.outcome == outcome, (r, expected_out[r.seq])
        else:
            assert (r.error, r.new_id) == (error, new_id), (r, expected_out[r.seq])
    assert {r.seq for r in rows} == set(expected_out)
    _check_tables(spark, model, f"{out}/tables")


def test_insert_sessions_adds_all_entries_or_none(spark, sf001, tmp_path):
    good = {"laborer_id": 1, "clock_in_time": "08:00", "clock_out_time": "09:00"}
    laborer = spark.read.parquet(f"{sf001}/laborers.parquet").first().id
    task = spark.read.parquet(f"{sf001}/tasks.parquet").join(spark.read.parquet(f"{sf001}/projects.parquet").selectExpr("id as project_id"), "project_id").first()
    header = {"project_id": task.project_id, "task_id": task.id, "work_date": "2024-01-02"}
    good = {**good, "laborer_id": laborer}
    (tmp_path / "in").mkdir()
    bodies = [{**header, "entries": [good, good]}, {**header, "entries": [good, {**good, "clock_out_time": "07:00"}]}]
    folder = tables_with_requests(spark, sf001, tmp_path / "in", [("work_sessions", "create", None, json.dumps(b)) for b in bodies])
    entries = CH.insert_sessions(spark, folder, out_dir=str(tmp_path / "out")).collect()
    assert [e.seq for e in entries] == [0, 0] and len({e.entry_id for e in entries}) == 2 and len({e.session_id for e in entries}) == 1
