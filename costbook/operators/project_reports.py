"""The six cost, payroll and duration reports of every project at once.

Each project gets what the single reports would give on its own purchases,
sessions and tasks. One pass over the purchases serves the three material
reports and one over the clock entries both labor reports. Ranks come from a
shared sort over ranges, so a project with a third of all rows is no single
task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costbook.functions.clock import MICROS_PER_HOUR, task_micros
from costbook.functions.money import landed_cost, round_ratio, to_units
from costbook.functions.text import number_text
from costbook.operators.common import active, in_range, labor_by, session_entries
from costbook.operators.paging import with_positions
from costbook.operators.reports import DEFAULT_END, DEFAULT_START, DateLike, in_range_start, mean_rounded
from costbook.schema import Tables
from costbook.session import cut_lineage


@dataclass(frozen=True)
class Layout:
    """A report's columns without project_id: its key, what it is sorted by, and the value it is read for."""

    key: str
    sort: str
    value: str
    columns: tuple[str, ...]


LAYOUTS = {
    "material_spend_by_project": Layout("project_id", "total_material_spend", "total_material_spend", ("project_name", "total_material_spend")),
    "spend_by_vendor": Layout("vendor_id", "vendor_spend", "vendor_spend", ("vendor_id", "vendor_name", "vendor_spend")),
    "payroll": Layout("laborer_id", "gross_pay", "gross_pay", ("laborer_id", "laborer_name", "work_entries", "hours_worked", "gross_pay")),
    "labor_cost_by_project": Layout("project_id", "labor_cost", "labor_cost", ("project_name", "labor_cost")),
    "avg_task_duration": Layout("task_name", "avg_hours", "avg_hours", ("task_name", "avg_hours")),
    "avg_material_cost": Layout(
        "material_description", "material_description", "avg_unit_cost", ("material_description", "avg_unit_cost", "avg_quantity", "avg_delivery_cost")
    ),
}


def reports_of_projects(tables: Tables, start_date: DateLike = DEFAULT_START, end_date: DateLike = DEFAULT_END) -> dict[str, DataFrame]:
    """Each report with a project_id column, for every project in `projects`, archived ones included.

    Archived projects have no rows in the two reports that leave them out.
    """
    known = tables.projects.select(F.col("id").alias("project_id")).distinct()
    named = active(tables.projects).select(F.col("id").alias("project_id"), F.col("name").alias("project_name"))

    purchases = active(tables.material_purchases).where(in_range("purchase_date", start_date, end_date))
    keys = ("project_id", "vendor_id", "material_description")
    bought = cut_lineage(
        purchases.groupingSets([keys[:2], (keys[0], keys[2])], *keys)
        .agg(
            F.grouping("vendor_id").alias("by_material"),
            F.sum(landed_cost()).alias("spend"),
            mean_rounded("unit_cost").alias("avg_unit_cost"),
            mean_rounded("quantity").alias("avg_quantity"),
            mean_rounded("delivery_cost").alias("avg_delivery_cost"),
        )
        .join(known, "project_id", "left_semi")
    )
    vendors = active(tables.material_vendors).select(F.col("id").alias("vendor_id"), F.col("name").alias("vendor_name"))
    of_vendor = bought.where("by_material = 0")
    spend = of_vendor.groupBy("project_id").agg(F.sum("spend").cast("double").alias("total_material_spend"))

    sessions = active(tables.work_sessions).where(in_range("work_date", start_date, end_date)).join(known, "project_id", "left_semi")
    worked = session_entries(tables.work_session_entries, sessions).withColumn("worker", F.col("laborer_id"))
    paid = cut_lineage(labor_by(worked, active(tables.laborers), ["project_id", "worker"]))
    workers = tables.laborers.select(F.col("id").alias("worker"), F.col("name").alias("laborer_name"))
    pay = round_ratio(to_units(F.col("pay_units"), 4), 36_000_000)

    tasks = active(tables.tasks).where(in_range_start(start_date, end_date)).groupBy("project_id", F.col("name").alias("task_name"))
    durations = tasks.agg(F.sum(task_micros().cast("decimal(38,0)")).alias("micros"), F.count(F.lit(1)).alias("n"))

    rows = {
        "material_spend_by_project": spend.join(named, "project_id"),
        "spend_by_vendor": of_vendor.join(vendors, "vendor_id").withColumn("vendor_spend", F.col("spend").cast("double")),
        "payroll": paid.join(workers, "worker").withColumns(
            {
                "laborer_id": F.col("worker"),
                "work_entries": F.col("entries").cast("long"),
                "hours_worked": round_ratio(F.col("seconds"), 3600),
                "gross_pay": pay,
            }
        ),
        "labor_cost_by_project": paid.groupBy("project_id").agg(F.sum("pay_units").alias("pay_units")).join(named, "project_id").withColumn("labor_cost", pay),
        "avg_task_duration": durations.join(known, "project_id", "left_semi").withColumn(
            "avg_hours", round_ratio(F.col("micros"), F.col("n") * F.lit(MICROS_PER_HOUR))
        ),
        "avg_material_cost": bought.where("by_material = 1"),
    }
    return {name: df.select("project_id", *LAYOUTS[name].columns) for name, df in rows.items()}


def sort_columns(report: DataFrame, name: str, sort_by: dict[str, str] | None = None) -> list[Column]:
    """What one project's rows are sorted by, ascending: measures fall, texts and ids rise, NULLs come last, keys break ties.

    All reports get columns of the same types: missing, number, words, id, name.
    """
    layout = LAYOUTS[name]
    sort = (sort_by or {}).get(name, layout.sort)
    if sort not in report.columns:
        raise ValueError(f"{name} can be sorted by {', '.join(report.columns)}.")

    def numeric(column: str) -> bool:
        return isinstance(report.schema[column].dataType, T.NumericType)

    falls = numeric(sort) and not sort.endswith("_id")
    number = -F.col(sort) if falls else F.col(sort) if numeric(sort) else F.lit(0)
    return [
        F.col(sort).isNull().alias("missing"),
        number.cast("double").alias("number"),
        (F.lit("") if numeric(sort) else F.col(sort)).alias("words"),
        (F.col(layout.key) if numeric(layout.key) else F.lit(0)).cast("long").alias("id"),
        (F.lit("") if numeric(layout.key) else F.col(layout.key)).alias("name"),
    ]


def ranked_reports(reports: dict[str, DataFrame], sort_by: dict[str, str] | None = None) -> DataFrame:
    """All reports in one table: project_id, report, item, its position in the project's report, value and its display.

    `sort_by` names another sort column for a report than its usual one.
    """
    rows = None
    for name, df in reports.items():
        layout = LAYOUTS[name]
        part = df.select(
            "project_id",
            F.lit(name).alias("report"),
            F.col(layout.key).cast("string").alias("item"),
            F.col(layout.value).cast("double").alias("value"),
            F.struct(*sort_columns(df, name, sort_by)).alias("place"),
        )
        rows = part if rows is None else rows.unionByName(part)
    ranked = with_positions(rows, "place", ("project_id", "report"))
    return ranked.select("project_id", "report", "item", "position", "value", number_text("value").alias("display"))
