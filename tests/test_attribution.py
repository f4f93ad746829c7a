"""Costs by task, budgets and session lists against the jobs that they must agree with."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import compare_with_sql
from costbook.operators import estimates as E
from costbook.operators import reports as R
from costbook.operators.tasks import MATERIAL_NEEDS_BY_TASK_SQL
from costbook.plans import analytics, reports
from costbook.schema import SCHEMAS, Tables


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, odd_dir):
    return f"{odd_dir.rsplit('/', 1)[0]}/{request.param}"


def test_costs_of_tasks_add_up_to_their_project(spark, tables_dir):
    rows = reports.cost_by_task(spark, tables_dir).collect()
    assert len({(r.project_id, r.task_id) for r in rows}) == len(rows)
    names = {r.id: r.name for r in Tables.read(spark, tables_dir).tasks.collect()}
    sums = {}
    for r in rows:
        assert r.task_name == names.get(r.task_id) and r.purchases + r.entries > 0
        assert r.total_cost == pytest.approx(r.material_cost + r.labor_cost)
        sums.setdefault(r.project_id, []).append((r.material_cost, r.labor_cost, r.purchases))
    for r in reports.project_summary(spark, tables_dir).collect():
        material, labor, purchases = (sum(x) for x in zip(*sums.get(r.project_id, [(0, 0, 0)])))
        assert (material, labor, purchases) == (pytest.approx(r.material_total), pytest.approx(r.labor_total), r.purchases_count)


def test_budget_variance(spark):
    budgets = spark.createDataFrame([(1, 10), (2, 10), (3, 11), (4, 12), (9, 10)], "project_id long, scenario_id long")
    estimates = spark.createDataFrame([(10, 60.0, 30.0, 10.0, 1), (12, 0.0, 0.0, 0.0, 2)], "scenario_id long, material_cost double, labor_cost double, delivery_cost double, unpriced_lines long")
    summary = spark.createDataFrame([(1, 100.0, 50.0), (2, 0.0, 0.0), (3, 5.0, 5.0), (4, 7.0, 0.0)], "project_id long, material_total double, labor_total double")
    got = {tuple(r) for r in E.budget_variance(budgets, estimates, summary).collect()}
    assert got == {
        (1, 10, 70.0, 100.0, 30.0, 50.0, 50.0, 0.5, 1),
        (2, 10, 70.0, 0.0, 30.0, 0.0, -100.0, -1.0, 1),
        (3, 11, None, 5.0, None, 5.0, None, None, None),
        (4, 12, 0.0, 7.0, 0.0, 0.0, 7.0, None, 2),
    }


def test_budgets_of_the_stored_projects(spark, odd_dir):
    tables_dir = f"{odd_dir.rsplit('/', 1)[0]}/sf0.001"
    rows = analytics.project_budget_variance(spark, tables_dir)
    known = spark.read.parquet(f"{tables_dir}/projects.parquet").select(F.col("id").alias("project_id"))
    assert rows.count() == spark.read.parquet(f"{tables_dir}/project_budgets.parquet").join(known, "project_id", "left_semi").count()


def test_materials_of_tasks(spark, tables_dir):
    compare_with_sql(analytics.material_needs_by_task(spark, tables_dir), tables_dir, MATERIAL_NEEDS_BY_TASK_SQL)


def test_cost_to_complete(spark):
    """Two finished tasks named 'paint' cost 100 and 300; open ones are expected to cost the mean."""

    def table(name, rows):
        full = [{f.name: row.get(f.name) for f in SCHEMAS[name]} for row in rows]
        return spark.createDataFrame([tuple(r.values()) for r in full], SCHEMAS[name])

    def task(i, project, name, end, archived=None):
        return {"id": i, "project_id": project, "name": name, "start_datetime": dt.datetime(2024, 1, 1), "end_datetime": dt.datetime(*end), "archived_at": archived}

    def bought(i, project, task_id, cost, day, delivery=Decimal(0)):
        return {"id": i, "project_id": project, "task_id": task_id, "vendor_id": 1, "material_description": "x", "unit_cost": Decimal(cost), "quantity": Decimal(1), "delivery_cost": delivery, "purchase_date": day}

    may, july = dt.date(2024, 5, 1), dt.date(2024, 7, 1)
    gone = dt.datetime(2024, 2, 1)
    tables = Tables(
        projects=table("projects", [{"id": 1, "name": "a"}, {"id": 2, "name": "b"}, {"id": 3, "name": "c", "archived_at": gone}, {"id": 4, "name": "d"}]),
        tasks=table(
            "tasks",
            [
                task(1, 4, "Paint", (2024, 6, 30)),
                task(2, 4, " paint ", (2024, 6, 1)),
                task(3, 4, "paint", (2024, 6, 1)),  # nothing was spent on it, so it has no say
                task(4, 1, "PAINT", (2024, 7, 1)),
                task(5, 1, "paint", (2024, 8, 1)),
                task(6, 1, "dig", (2024, 8, 1)),
                task(7, 2, "paint", (2024, 8, 1)),
                task(8, 3, "paint", (2024, 8, 1)),
                task(9, 2, "paint", (2024, 8, 1), gone),
            ],
        ),
        material_vendors=table("material_vendors", []),
        laborers=table("laborers", [{"id": 1, "name": "l", "hourly_rate": Decimal(10)}]),
        material_purchases=table(
            "material_purchases",
            [bought(1, 4, 1, 100, may), bought(2, 4, 2, 280, may), bought(3, 1, 4, 50, may), bought(4, 1, 5, 900, may), bought(5, 1, 4, 70, july), bought(6, 2, None, 5, may)],
        ),
        work_sessions=table("work_sessions", [{"id": 1, "project_id": 4, "task_id": 2, "work_date": may}]),
        work_session_entries=table("work_session_entries", [{"id": 1, "work_session_id": 1, "laborer_id": 1, "clock_in_time": "08:00", "clock_out_time": "10:00"}]),
    )
    got = {tuple(r) for r in R.cost_to_complete(tables, dt.datetime(2024, 7, 1)).collect()}
    assert got == {(1, 950.0, 3, 1, 150.0, 1100.0), (2, 5.0, 1, 0, 200.0, 205.0)}
