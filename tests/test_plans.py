"""Physical plans: filters reach the Parquet scan, the reports stay on the JVM, and no step is repeated."""

from __future__ import annotations

import datetime as dt

import pytest

from costbook.operators import cleaning, materials
from costbook.operators import reports as R
from costbook.schema import SCHEMAS, STORED_TABLES, Tables
from costbook.sources.requests import parse_change_requests


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filters_pushed_and_no_python(spark, sf001):
    t = Tables.read(spark, sf001)
    plan = _plan(R.material_spend_by_project(t.material_purchases, t.projects))
    scan = [line for line in plan.splitlines() if "material_purchases.parquet" in line][0]
    assert "GreaterThanOrEqual(purchase_date,2021-01-01)" in scan and "IsNull(archived_at)" in scan
    assert "total_material_cost" not in scan.split("ReadSchema")[1]
    # Purchases are aggregated map-side before the exchange and before meeting projects.
    assert plan.index("partial_sum") > plan.index("Join")
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    t = Tables.read(spark, sf001)
    plan = _plan(R.avg_task_duration(t.tasks))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "description" not in scan and "project_id" not in scan


@pytest.fixture
def small(spark):
    """Two made-up projects with a task each."""
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = {
        "projects": [(i, f"p{i}", None, None, None, None) for i in (1, 2)],
        "tasks": [(i + 10, i, "t", start, end, None) for i in (1, 2)],
    }
    return Tables(**{name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in STORED_TABLES})


def _parsed(spark, *requests):
    columns = "seq long, resource string, action string, target_id long, body string, received_at timestamp_ntz"
    rows = [(seq, *request, dt.datetime(2026, 1, 1)) for seq, request in enumerate(requests, 1)]
    return parse_change_requests(spark.createDataFrame(rows, columns))


def test_request_bodies_are_read_once(spark):
    parsed = _parsed(spark, ("projects", "create", None, '{"name": "Roof \\ud800", "entries": [1, {"a": null}]}'))
    assert "from_json" not in _plan(parsed)
    row = parsed.first()
    assert row.error is None and row.fields == ["entries", "name"] and row.decoded["fields"]["name"].v == "Roof ?"
    assert row.decoded.entries[0] is None and row.decoded.entries[1]["a"].asDict() == {"t": "null", "v": None}


def test_whole_rows_are_not_shuffled_to_find_a_few_faults(spark, small, monkeypatch):
    plans, keep = [], cleaning.cut_lineage

    def noted(df):
        if "reasons" in df.columns:
            plans.append(_plan(df))
        return keep(df)

    monkeypatch.setattr(cleaning, "cut_lineage", noted)
    cleaning.with_reasons(small)
    assert len(plans) == len(STORED_TABLES) and not any("SortMergeJoin" in plan for plan in plans)


def test_pairs_of_similar_descriptions_are_not_shuffled(spark):
    keys = spark.createDataFrame([("a b c d e f g h i j",), ("a b c d e f g h i k",), ("a b c d e x",), ("",)], "material_key string")
    links = materials.similar_key_links(keys)
    assert "keys=[a#" not in _plan(links)
    assert [tuple(r) for r in links.collect()] == [("a b c d e f g h i j", "a b c d e f g h i k")]
