"""The six reports of every project against the single reports run on one project's rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from costbook.functions.text import number_text
from costbook.operators import project_reports as P
from costbook.operators import reports as R
from costbook.plans.reports import reports_by_project
from costbook.schema import Tables


def single_reports(tables: Tables, project: int) -> dict[str, list]:
    own = tables.with_tables(
        **{name: tables.get(name).where(F.col("project_id") == project) for name in ("tasks", "material_purchases", "work_sessions")}
    )
    args = (R.DEFAULT_START, R.DEFAULT_END)
    return {
        "material_spend_by_project": R.material_spend_by_project(own.material_purchases, own.projects, *args),
        "spend_by_vendor": R.spend_by_vendor(own.material_purchases, own.material_vendors, *args),
        "payroll": R.payroll(own.work_session_entries, own.work_sessions, own.laborers, *args),
        "labor_cost_by_project": R.labor_cost_by_project(own.work_session_entries, own.work_sessions, own.laborers, own.projects, *args),
        "avg_task_duration": R.avg_task_duration(own.tasks, *args),
        "avg_material_cost": R.avg_material_cost(own.material_purchases, *args),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_project_gets_what_single_reports_give_on_its_rows(spark, sf001, folder):
    tables_dir = f"{sf001.rsplit('/', 1)[0]}/{folder}"
    tables = Tables.read(spark, tables_dir)
    got = {}
    for row in reports_by_project(spark, tables_dir).collect():
        got.setdefault((row.project_id, row.report), []).append(row)
    busiest = [r.project_id for r in tables.material_purchases.groupBy("project_id").count().orderBy(F.desc("count")).limit(2).collect()]
    archived = [r.id for r in tables.projects.where("archived_at IS NOT NULL").join(tables.tasks.select(F.col("project_id").alias("id")), "id", "left_semi").limit(1).collect()]
    for project in {*busiest, *archived} & {r.id for r in tables.projects.collect()}:
        for name, report in single_reports(tables, project).items():
            layout = P.LAYOUTS[name]
            expected = [(str(r[layout.key]), i, r[layout.value]) for i, r in enumerate(report.collect(), 1)]
            rows = sorted(got.get((project, name), []), key=lambda r: r.position)
            assert [(r.item, r.position, r.value) for r in rows] == [(k, i, v if v is None else pytest.approx(v)) for k, i, v in expected], (project, name)
    assert {p for p, _ in got} <= {r.id for r in tables.projects.collect()}


def test_another_sort_column(spark, sf001):
    tables = Tables.read(spark, f"{sf001.rsplit('/', 1)[0]}/sf0.001")
    reports = {"payroll": P.reports_of_projects(tables)["payroll"]}
    rows = P.ranked_reports(reports, {"payroll": "laborer_name"})
    names = tables.laborers.select(F.col("id").cast("string").alias("item"), "name")
    by_project = {}
    for row in rows.join(names, "item").orderBy("project_id", "position").collect():
        by_project.setdefault(row.project_id, []).append((row.name, int(row.item)))
    assert by_project and all(names == sorted(names) for names in by_project.values())
    with pytest.raises(ValueError, match="can be sorted by"):
        P.ranked_reports(reports, {"payroll": "shoe_size"})


def test_numbers_as_users_see_them(spark):
    shown = {1234.5: "1,234.5", 1234567.0: "1,234,567", 0.004: "0", -0.004: "0", -0.0: "0", 0.005: "0.01", -1.005: "-1.01", 100.0: "100", 2.675: "2.68", None: "-"}
    rows = spark.createDataFrame([(v,) for v in shown], "value double").select("value", number_text("value").alias("text")).collect()
    assert [r.text for r in rows] == list(shown.values())
