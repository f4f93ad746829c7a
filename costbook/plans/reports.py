"""Report jobs: read the stored tables of a folder, run a report, write it, return it.

Each job is a function of (spark, tables_dir) with keyword parameters whose
defaults are the usual reporting window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook.operators import project_reports as P
from costbook.operators import reports as R
from costbook.plans._publish import publish_report
from costbook.schema import Tables, read_table
from costbook.session import materialize, new_output_dir
from costbook.sources.export import write_csv_report

START, END = R.DEFAULT_START, R.DEFAULT_END


def _desc(c: str):
    return F.col(c).desc_nulls_last()


# Report order: (column, descending) pairs; descending measures put NULLs last.
ORDER_SPECS = {
    "material_spend_by_project": [("total_material_spend", True), ("project_id", False)],
    "spend_by_vendor": [("vendor_spend", True), ("vendor_id", False)],
    "payroll": [("gross_pay", True), ("laborer_id", False)],
    "labor_cost_by_project": [("labor_cost", True), ("project_id", False)],
    "avg_task_duration": [("avg_hours", True), ("task_name", False)],
    "avg_material_cost": [("material_description", False)],
    "material_cost_report": [("project_id", False), ("vendor_id", False), ("material_description", False)],
}


def order_of(report: str):
    return [_desc(c) if desc else F.col(c).asc() for c, desc in ORDER_SPECS[report]]


def material_spend_by_project(spark: SparkSession, tables_dir: str, start_date=START, end_date=END, out_dir=None) -> DataFrame:
    """Landed material spend per active project for purchases dated in range; written as CSV."""
    t = Tables.read(spark, tables_dir)
    report = R.material_spend_by_project(t.material_purchases, t.projects, start_date, end_date)
    return publish_report(spark, report, "material_spend_by_project", order_of("material_spend_by_project"), out_dir)


def spend_by_vendor(spark: SparkSession, tables_dir: str, start_date=START, end_date=END, out_dir=None) -> DataFrame:
    """Landed spend per active vendor for purchases dated in range; written as CSV."""
    t = Tables.read(spark, tables_dir)
    report = R.spend_by_vendor(t.material_purchases, t.material_vendors, start_date, end_date)
    return publish_report(spark, report, "spend_by_vendor", order_of("spend_by_vendor"), out_dir)


def payroll(spark: SparkSession, tables_dir: str, start_date=START, end_date=END, out_dir=None) -> DataFrame:
    """Entries, hours and gross pay per active laborer over sessions dated in range; written as CSV."""
    t = Tables.read(spark, tables_dir)
    report = R.payroll(t.work_session_entries, t.work_sessions, t.laborers, start_date, end_date)
    return publish_report(spark, report, "payroll", order_of("payroll"), out_dir)


def labor_cost_by_project(spark: SparkSession, tables_dir: str, start_date=START, end_date=END, out_dir=None) -> DataFrame:
    """Labor cost per active project over sessions dated in range; written as CSV."""
    t = Tables.read(spark, tables_dir)
    report = R.labor_cost_by_project(t.work_session_entries, t.work_sessions, t.laborers, t.projects, start_date, end_date)
    return publish_report(spark, report, "labor_cost_by_project", order_of("labor_cost_by_project"), out_dir)


def avg_task_duration(spark: SparkSession, tables_dir: str, start_date=START, end_date=END, out_dir=None) -> DataFrame:
    """Mean hours per exact task name for active tasks starting in range; written as CSV."""
    report = R.avg_task_duration(read_table(spark, tables_dir, "tasks"), start_date, end_date)
    return publish_report(spark, report, "avg_task_duration", order_of("avg_task_duration"), out_dir)


def avg_material_cost(spark: SparkSession, tables_dir: str, start_date=START, end_date=END, out_dir=None) -> DataFrame:
    """Mean unit cost, quantity and delivery per exact description; written as CSV."""
    report = R.avg_material_cost(read_table(spark, tables_dir, "material_purchases"), start_date, end_date)
    return publish_report(spark, report, "avg_material_cost", order_of("avg_material_cost"), out_dir)


def material_cost_report(
    spark: SparkSession,
    tables_dir: str,
    start_date=START,
    end_date=END,
    project_id: int | None = None,
    vendor_id: int | None = None,
    material_description: str | None = None,
    out_dir=None,
) -> DataFrame:
    """Material cost per project, vendor and exact description, optionally filtered; written as CSV."""
    report = R.material_cost_report(
        read_table(spark, tables_dir, "material_purchases"), start_date, end_date, project_id, vendor_id, material_description
    )
    return publish_report(spark, report, "material_cost_report", order_of("material_cost_report"), out_dir)


def filtered_payroll(
    spark: SparkSession,
    tables_dir: str,
    start_date=START,
    end_date=END,
    project_ids: Iterable[int] | None = None,
    laborer_ids: Iterable[int] | None = None,
    order_by: str = "gross_pay",
    out_dir=None,
) -> DataFrame:
    """Payroll narrowed to chosen projects and laborers, sorted by a chosen column; written as CSV."""
    t = Tables.read(spark, tables_dir)
    report = R.payroll(
        t.work_session_entries, t.work_sessions, t.laborers, start_date, end_date, project_ids, laborer_ids, order_by
    )
    key = F.col(order_by).asc() if order_by in ("laborer_name", "laborer_id") else _desc(order_by)
    return publish_report(spark, report, "filtered_payroll", [key, F.col("laborer_id")], out_dir)


def filtered_material_spend(
    spark: SparkSession,
    tables_dir: str,
    start_date=START,
    end_date=END,
    project_ids: Iterable[int] | None = None,
    vendor_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Material spend per project narrowed to chosen projects and vendors."""
    t = Tables.read(spark, tables_dir)
    return R.material_spend_by_project(t.material_purchases, t.projects, start_date, end_date, project_ids, vendor_ids)


def project_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time totals, counts and the labor-rate flag for every project."""
    return R.project_summary(Tables.read(spark, tables_dir))


def cost_by_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All material and labor cost by the project and task it was spent on."""
    return R.cost_by_task(Tables.read(spark, tables_dir))


def cost_to_complete(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    """What each active project with open tasks will have cost in the end, as seen at a moment."""
    return R.cost_to_complete(Tables.read(spark, tables_dir), dt.datetime.fromisoformat(as_of))


def project_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set-up flags and the guidance line per project."""
    return R.project_progress(R.project_summary(Tables.read(spark, tables_dir)))


def dashboard_summary(spark: SparkSession, tables_dir: str, start_date=START, end_date=END) -> DataFrame:
    """Spend, labor hours, labor cost and mean task hours per active project with activity in range."""
    return R.dashboard_summary(Tables.read(spark, tables_dir), start_date, end_date)


def monthly_cost_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Material and labor cost per project and month over the whole history."""
    return R.monthly_cost_by_project(Tables.read(spark, tables_dir))


def cumulative_project_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and running landed spend per project."""
    return R.cumulative_project_cost(read_table(spark, tables_dir, "material_purchases"))


def top_vendors_per_project(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k vendors with the largest landed spend in each project."""
    return R.top_vendors_per_project(read_table(spark, tables_dir, "material_purchases"), k)


def vendor_share_of_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's share of the year's landed spend."""
    t = Tables.read(spark, tables_dir)
    return R.vendor_share_of_spend(t.material_purchases, t.material_vendors)


def laborer_daily_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours and pay per laborer and work day, with the number of daily-rate payments."""
    t = Tables.read(spark, tables_dir)
    return R.laborer_daily_hours(t.work_session_entries, t.work_sessions, t.laborers)


BUNDLE = (
    "material_spend_by_project",
    "spend_by_vendor",
    "payroll",
    "labor_cost_by_project",
    "avg_task_duration",
    "avg_material_cost",
)


def report_bundle_export(spark: SparkSession, tables_dir: str, start_date=START, end_date=END, out_dir=None) -> DataFrame:
    """Runs the six reports for one range, writes each as `<report>.csv`, returns row counts."""
    t = Tables.read(spark, tables_dir)
    out = new_output_dir(spark, "report_bundle_export", out_dir)
    reports = {
        "material_spend_by_project": R.material_spend_by_project(t.material_purchases, t.projects, start_date, end_date),
        "spend_by_vendor": R.spend_by_vendor(t.material_purchases, t.material_vendors, start_date, end_date),
        "payroll": R.payroll(t.work_session_entries, t.work_sessions, t.laborers, start_date, end_date),
        "labor_cost_by_project": R.labor_cost_by_project(
            t.work_session_entries, t.work_sessions, t.laborers, t.projects, start_date, end_date
        ),
        "avg_task_duration": R.avg_task_duration(t.tasks, start_date, end_date),
        "avg_material_cost": R.avg_material_cost(t.material_purchases, start_date, end_date),
    }
    counts = []
    for name in BUNDLE:
        result = spark.read.parquet(_write(reports[name], f"{out}/{name}.parquet"))
        write_csv_report(result.orderBy(*order_of(name)), f"{out}/{name}.csv")
        counts.append((name, result.count()))
    return spark.createDataFrame(counts, "report string, row_count bigint")


def _write(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def reports_by_project(
    spark: SparkSession, tables_dir: str, start_date=START, end_date=END, sort_by: dict[str, str] | None = None, out_dir=None
) -> DataFrame:
    """The six reports of every project, each written as CSV with all its columns; returns their ranked values.

    `sort_by` names another sort column for a report, e.g. {"payroll": "laborer_name"}.
    """
    out = new_output_dir(spark, "reports_by_project", out_dir)
    reports = P.reports_of_projects(Tables.read(spark, tables_dir), start_date, end_date)
    written = {name: materialize(report, f"{out}/{name}.parquet") for name, report in reports.items()}
    for name, report in written.items():
        write_csv_report(report.orderBy("project_id", *P.sort_columns(report, name, sort_by)), f"{out}/{name}.csv", one_file=False)
    return materialize(P.ranked_reports(written, sort_by), f"{out}/ranked.parquet")
