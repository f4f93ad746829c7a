"""Reports against their reference SQL at sf0.01, plus ordering and laws."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from conftest import compare_with_sql

from costbook.operators import reports as R
from costbook.plans import reports as P

CASES = [
    (P.payroll, R.PAYROLL_SQL),
    (P.labor_cost_by_project, R.LABOR_COST_BY_PROJECT_SQL),
    (P.avg_task_duration, R.AVG_TASK_DURATION_SQL),
    (P.avg_material_cost, R.AVG_MATERIAL_COST_SQL),
    (P.material_cost_report, R.MATERIAL_COST_REPORT_SQL),
    (P.project_summary, R.PROJECT_SUMMARY_SQL),
    (P.project_progress, R.PROJECT_PROGRESS_SQL),
    (P.dashboard_summary, R.DASHBOARD_SUMMARY_SQL),
    (P.monthly_cost_by_project, R.MONTHLY_COST_BY_PROJECT_SQL),
    (P.cumulative_project_cost, R.CUMULATIVE_PROJECT_COST_SQL),
    (P.top_vendors_per_project, R.TOP_VENDORS_PER_PROJECT_SQL),
    (P.vendor_share_of_spend, R.VENDOR_SHARE_OF_SPEND_SQL),
    (P.laborer_daily_hours, R.LABORER_DAILY_HOURS_SQL),
    (P.filtered_payroll, R.PAYROLL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql):
    compare_with_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_report_on_odd_rows(spark, odd_dir, job, sql):
    compare_with_sql(job(spark, odd_dir), odd_dir, sql)


def test_material_spend_order_nulls_last(spark, sf001):
    rows = P.material_spend_by_project(spark, sf001).collect()
    values = [r.total_material_spend for r in rows]
    present = [v for v in values if v is not None]
    assert present == sorted(present, reverse=True)
    assert values[: len(present)] == present


def test_report_csv_written(spark, sf001, tmp_path):
    out = str(tmp_path / "spend")
    df = P.spend_by_vendor(spark, sf001, out_dir=out)
    files = glob.glob(f"{out}/spend_by_vendor.csv/part-*.csv")
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "vendor_id,vendor_name,vendor_spend"
    assert len(lines) == df.count() + 1


def test_filtered_payroll_laws(spark, sf001):
    full = {tuple(r) for r in P.payroll(spark, sf001).collect()}
    ids = [r[0] for r in full]
    assert {tuple(r) for r in P.filtered_payroll(spark, sf001, laborer_ids=ids).collect()} == full
    some = {tuple(r) for r in P.filtered_payroll(spark, sf001, laborer_ids=ids[:3]).collect()}
    assert some <= full and len(some) == 3


def test_filtered_material_spend_never_raises_totals(spark, sf001):
    full = {r.project_id: r.total_material_spend for r in P.material_spend_by_project(spark, sf001).collect()}
    part = P.filtered_material_spend(spark, sf001, vendor_ids=[1, 2, 3]).collect()
    for r in part:
        assert r.project_id in full
        if r.total_material_spend is not None and full[r.project_id] is not None:
            assert r.total_material_spend <= full[r.project_id] + 1e-6


def test_bundle_counts_match_reports(spark, sf001, tmp_path):
    out = str(tmp_path / "bundle")
    counts = {r.report: r.row_count for r in P.report_bundle_export(spark, sf001, out_dir=out).collect()}
    assert set(counts) == set(P.BUNDLE)
    assert counts["payroll"] == P.payroll(spark, sf001).count()
    assert len(glob.glob(f"{out}/*.csv/part-*.csv")) == 6


def test_csv_quoting_round_trip(spark, tmp_path):
    import csv

    from costbook.sources.export import write_csv_report

    # Made-up names exercising commas, quotes, newlines, empty text and NULL.
    rows = [(1, 'a, "b"', 1.5), (2, "line\nbreak", None), (3, "", 0.0), (4, None, 2.25)]
    df = spark.createDataFrame(rows, "id long, name string, amount double").orderBy("id")
    out = str(tmp_path / "q")
    write_csv_report(df, out)
    files = glob.glob(f"{out}/part-*.csv")
    with open(files[0], newline="", encoding="utf-8") as fh:
        read = list(csv.reader(fh))
    assert read[0] == ["id", "name", "amount"]
    assert read[1] == ["1", 'a, "b"', "1.5"]
    assert read[2] == ["2", "line\nbreak", ""]
    assert read[3] == ["3", "", "0.0"]
    assert read[4] == ["4", "", "2.25"]


def test_spend_reports_on_purchases_worked_out_by_hand(spark):
    """Rows made up for this test: archived and out-of-range ones and those without a delivery cost don't count."""
    day = "date'2024-01-02'"
    purchases = spark.sql(f"""
        SELECT * FROM VALUES
            (1, 1, 7, 2.0, 3.0, 1.5, {day}, NULL), (2, 1, 8, 1.0, 1.0, NULL, {day}, NULL),
            (3, 2, 7, 9.0, 1.0, 0.0, {day}, timestamp_ntz'2024-02-01 00:00:00'), (4, 1, 7, 5.0, 1.0, 0.0, date'2019-01-02', NULL)
        AS t(id, project_id, vendor_id, unit_cost, quantity, delivery_cost, purchase_date, archived_at)
    """).selectExpr("id", "project_id", "vendor_id", "cast(unit_cost as decimal(18,4)) unit_cost", "cast(quantity as decimal(18,4)) quantity",
                    "cast(unit_cost * quantity as decimal(37,8)) total_material_cost", "cast(delivery_cost as decimal(18,4)) delivery_cost", "purchase_date", "cast(archived_at as timestamp_ntz) archived_at")
    named = spark.createDataFrame([(1, "A", None), (7, "V", None), (8, "W", None)], "id int, name string, archived_at timestamp_ntz")
    by_project = R.material_spend_by_project(purchases, named.where("id = 1"), "2024-01-01", "2024-12-31").collect()
    assert [(r[0], r[1], float(r[2])) for r in by_project] == [(1, "A", 7.5)]
    by_vendor = R.spend_by_vendor(purchases, named.where("id > 1"), "2024-01-01", "2024-12-31").collect()
    assert sorted((r[0], r[1], None if r[2] is None else float(r[2])) for r in by_vendor) == [(7, "V", 7.5), (8, "W", None)]


def test_one_file_is_written_in_order_by_a_task_that_sorts_nothing(spark):
    from costbook.sources.export import in_one_task

    rows = spark.range(50_000).selectExpr("id * 7919 % 50000 AS id").repartition(12).orderBy("id")
    one = in_one_task(rows)
    assert "Sort" not in one._jdf.queryExecution().executedPlan().toString()
    assert one.rdd.getNumPartitions() == 1
    assert [r.id for r in one.collect()] == list(range(50_000))


def test_csv_report_sorts_before_its_one_task(spark, tmp_path, monkeypatch):
    from costbook.sources import export

    seen = []
    monkeypatch.setattr(export, "in_one_task", lambda df, real=export.in_one_task: seen.append(real(df)) or seen[-1])
    export.write_csv_report(spark.range(100).repartition(4).orderBy(F.desc("id")), str(tmp_path / "report"))
    assert len(seen) == 1 and "Sort" not in seen[0]._jdf.queryExecution().executedPlan().toString()
    assert [int(r.value) for r in spark.read.text(f"{tmp_path}/report").where("value != 'id'").collect()] == list(range(99, -1, -1))
