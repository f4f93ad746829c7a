"""Cost, payroll and duration reports over the stored tables.

Every report filters the fact table first (the predicates reach the Parquet
scan), aggregates it per key with map-side partial aggregation, and only then
joins the aggregated rows to their dimension. A project or vendor holding a
third of all purchases therefore never becomes a hot join key: it is one
pre-aggregated row by the time it meets the join.

Archive rules differ per report and are kept exactly:

| report | drops archived | ignores the flag on |
| --- | --- | --- |
| material spend | purchases, projects | vendors, tasks |
| vendor spend | purchases, vendors | projects, tasks |
| payroll | sessions, laborers | projects, tasks |
| labor cost | sessions, laborers, projects | tasks |
| task duration | tasks | projects |
| material averages | purchases | projects, vendors, tasks |
| project summary | tasks (count), purchases, sessions | the project, laborers, vendors |
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costbook.functions.clock import MICROS_PER_HOUR, task_micros
from costbook.functions.money import landed_cost, landed_cost_or_zero, purchase_total, round_ratio, to_units
from costbook.functions.text import name_key
from costbook.operators import sqltext as q
from costbook.operators.common import active, as_timestamp, in_range, labor_by, session_entries

DEFAULT_START = "2021-01-01"
DEFAULT_END = "2024-12-31"

DateLike = str | dt.date | None


def _isin(column: str, values: Iterable[int] | None):
    values = list(values) if values is not None else []
    return F.col(column).isin(values) if values else F.lit(True)


# ---------------------------------------------------------------- material spend


def material_spend_by_project(
    purchases: DataFrame,
    projects: DataFrame,
    start_date: DateLike = DEFAULT_START,
    end_date: DateLike = DEFAULT_END,
    project_ids: Iterable[int] | None = None,
    vendor_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Landed spend of active, in-range purchases per existing active project, largest first.

    A NULL delivery cost makes the landed cost NULL, so that purchase adds
    nothing; a project whose every landed cost is NULL reports NULL.
    `project_ids` / `vendor_ids` narrow the purchases before summing (empty: no filter).
    """
    spend = (
        active(purchases)
        .where(in_range("purchase_date", start_date, end_date) & _isin("project_id", project_ids) & _isin("vendor_id", vendor_ids))
        .groupBy("project_id")
        .agg(F.sum(landed_cost()).alias("spend"))
    )
    names = active(projects).select(F.col("id").alias("project_id"), F.col("name").alias("project_name"))
    return (
        spend.join(names, "project_id", "inner")
        .select("project_id", "project_name", F.col("spend").cast("double").alias("total_material_spend"))
        .orderBy(F.col("total_material_spend").desc_nulls_last(), "project_id")
    )


def spend_by_vendor(
    purchases: DataFrame,
    vendors: DataFrame,
    start_date: DateLike = DEFAULT_START,
    end_date: DateLike = DEFAULT_END,
) -> DataFrame:
    """Landed spend of active, in-range purchases per existing active vendor, largest first.

    The depot that supplies a tenth of all purchases is one pre-aggregated row.
    """
    spend = (
        active(purchases)
        .where(in_range("purchase_date", start_date, end_date))
        .groupBy("vendor_id")
        .agg(F.sum(landed_cost()).alias("spend"))
    )
    names = active(vendors).select(F.col("id").alias("vendor_id"), F.col("name").alias("vendor_name"))
    return (
        spend.join(names, "vendor_id", "inner")
        .select("vendor_id", "vendor_name", F.col("spend").cast("double").alias("vendor_spend"))
        .orderBy(F.col("vendor_spend").desc_nulls_last(), "vendor_id")
    )


def material_cost_report(
    purchases: DataFrame,
    start_date: DateLike = DEFAULT_START,
    end_date: DateLike = DEFAULT_END,
    project_id: int | None = None,
    vendor_id: int | None = None,
    material_description: str | None = None,
) -> DataFrame:
    """Consolidated material cost per (project, vendor, exact description), NULL delivery as 0."""
    cond = in_range("purchase_date", start_date, end_date)
    if project_id is not None:
        cond = cond & (F.col("project_id") == F.lit(project_id))
    if vendor_id is not None:
        cond = cond & (F.col("vendor_id") == F.lit(vendor_id))
    if material_description is not None:
        cond = cond & (F.col("material_description") == F.lit(material_description))
    agg = (
        active(purchases)
        .where(cond)
        .groupBy("project_id", "vendor_id", "material_description")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum(purchase_total()).alias("material"),
            F.sum(F.coalesce(F.col("delivery_cost"), F.lit(0).cast("decimal(18,4)"))).alias("delivery"),
        )
    )
    return agg.select(
        "project_id",
        "vendor_id",
        "material_description",
        "purchases",
        F.col("material").cast("double").alias("material_cost"),
        F.col("delivery").cast("double").alias("delivery_cost"),
        (F.col("material") + F.col("delivery")).cast("double").alias("total_cost"),
    ).orderBy("project_id", "vendor_id", "material_description")


# ---------------------------------------------------------------- labor


def _labor_entries(entries: DataFrame, sessions: DataFrame, start_date: DateLike, end_date: DateLike) -> DataFrame:
    kept = active(sessions).where(in_range("work_date", start_date, end_date))
    return session_entries(entries, kept)


def payroll(
    entries: DataFrame,
    sessions: DataFrame,
    laborers: DataFrame,
    start_date: DateLike = DEFAULT_START,
    end_date: DateLike = DEFAULT_END,
    project_ids: Iterable[int] | None = None,
    laborer_ids: Iterable[int] | None = None,
    order_by: str = "gross_pay",
) -> DataFrame:
    """Entry count, hours and gross pay per active laborer over active in-range sessions.

    Hours and pay are summed exactly and rounded once, half away from zero, to
    2 decimals. A daily rate is paid per entry. Optional `project_ids` (the
    session's project) and `laborer_ids` narrow the entries before summing;
    `order_by` picks the sort column (descending, or ascending for laborer_name).
    """
    allowed = {"laborer_id", "laborer_name", "work_entries", "hours_worked", "gross_pay"}
    if order_by not in allowed:
        raise ValueError(f"order_by must be one of {sorted(allowed)}")
    kept = _labor_entries(entries, sessions, start_date, end_date).where(
        _isin("project_id", project_ids) & _isin("laborer_id", laborer_ids)
    )
    totals = labor_by(kept, active(laborers), ["laborer_id"])
    names = laborers.select(F.col("id").alias("laborer_id"), F.col("name").alias("laborer_name"))
    out = totals.join(names, "laborer_id", "inner").select(
        "laborer_id",
        "laborer_name",
        F.col("entries").cast("long").alias("work_entries"),
        round_ratio(F.col("seconds"), 3600).alias("hours_worked"),
        round_ratio(to_units(F.col("pay_units"), 4), 36_000_000).alias("gross_pay"),
    )
    key = F.col(order_by).asc() if order_by in ("laborer_name", "laborer_id") else F.col(order_by).desc_nulls_last()
    return out.orderBy(key, "laborer_id")


def labor_cost_by_project(
    entries: DataFrame,
    sessions: DataFrame,
    laborers: DataFrame,
    projects: DataFrame,
    start_date: DateLike = DEFAULT_START,
    end_date: DateLike = DEFAULT_END,
) -> DataFrame:
    """Rounded pay per active project over entries of active in-range sessions of active laborers."""
    kept = _labor_entries(entries, sessions, start_date, end_date)
    totals = labor_by(kept, active(laborers), ["project_id"])
    names = active(projects).select(F.col("id").alias("project_id"), F.col("name").alias("project_name"))
    return (
        totals.join(names, "project_id", "inner")
        .select(
            "project_id",
            "project_name",
            round_ratio(to_units(F.col("pay_units"), 4), 36_000_000).alias("labor_cost"),
        )
        .orderBy(F.col("labor_cost").desc_nulls_last(), "project_id")
    )


def laborer_daily_hours(entries: DataFrame, sessions: DataFrame, laborers: DataFrame) -> DataFrame:
    """Hours and pay per (laborer, work day) over active sessions, existing laborers (archived included).

    `daily_rate_times` counts entries paid the daily rate, so a day paid that
    rate twice stands out.
    """
    kept = session_entries(entries, active(sessions))
    per_day = kept.groupBy("laborer_id", "work_date").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("work_session_id").alias("sessions"),
        F.sum("seconds").alias("secs"),
    )
    rates = laborers.select(F.col("id").alias("laborer_id"), "hourly_rate", "daily_rate")
    pay_units = (
        F.when(F.col("hourly_rate").isNotNull(), F.col("secs").cast("decimal(20,0)") * F.col("hourly_rate"))
        .when(F.col("daily_rate").isNotNull(), F.col("daily_rate") * F.lit(3600) * F.col("entries"))
        .otherwise(F.lit(0))
    )
    return per_day.join(rates, "laborer_id", "inner").select(
        "laborer_id",
        "work_date",
        "entries",
        "sessions",
        (F.col("secs").cast("double") / 3600.0).alias("hours"),
        (pay_units.cast("double") / 3600.0).alias("pay"),
        F.when(F.col("hourly_rate").isNull() & F.col("daily_rate").isNotNull(), F.col("entries"))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("daily_rate_times"),
    )


# ---------------------------------------------------------------- tasks and materials


def avg_task_duration(tasks: DataFrame, start_date: DateLike = DEFAULT_START, end_date: DateLike = DEFAULT_END) -> DataFrame:
    """Mean elapsed hours per exact task name over active tasks starting in range, longest first."""
    kept = active(tasks).where(in_range_start(start_date, end_date))
    agg = kept.groupBy(F.col("name").alias("task_name")).agg(
        F.sum(task_micros().cast("decimal(38,0)")).alias("micros"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        "task_name",
        round_ratio(F.col("micros"), F.col("n") * F.lit(MICROS_PER_HOUR)).alias("avg_hours"),
    ).orderBy(F.col("avg_hours").desc_nulls_last(), "task_name")


def in_range_start(start_date: DateLike, end_date: DateLike):
    """The date part of start_datetime in [start, end], written as a half-open timestamp range
    so that it pushes down to the Parquet scan."""
    cond = F.lit(True)
    if start_date is not None:
        cond = cond & (F.col("start_datetime") >= F.to_timestamp_ntz(F.lit(str(start_date))))
    if end_date is not None:
        day_after = F.date_add(F.lit(str(end_date)).cast("date"), 1)
        cond = cond & (F.col("start_datetime") < F.to_timestamp_ntz(day_after.cast("string")))
    return cond


def mean_rounded(column: str, scale: int = 4):
    """The mean of a group's values, rounded half away from zero to 2 decimals; NULL without values."""
    total = F.sum(F.col(column))
    n = F.count(F.col(column))
    return F.when(n > 0, round_ratio(to_units(total, scale), n * F.lit(10**scale)))


def avg_material_cost(purchases: DataFrame, start_date: DateLike = DEFAULT_START, end_date: DateLike = DEFAULT_END) -> DataFrame:
    """Unweighted means of unit cost, quantity and delivery per exact description, rounded to 2."""
    kept = active(purchases).where(in_range("purchase_date", start_date, end_date))
    return (
        kept.groupBy("material_description")
        .agg(
            mean_rounded("unit_cost").alias("avg_unit_cost"),
            mean_rounded("quantity").alias("avg_quantity"),
            mean_rounded("delivery_cost").alias("avg_delivery_cost"),
        )
        .orderBy("material_description")
    )


# ---------------------------------------------------------------- project summary


def project_summary(tables) -> DataFrame:
    """All-time totals and counts for every project, archived ones included.

    Each fact is aggregated on its own and then left-joined to projects, so
    facts never multiply each other (no fan-out).
    """
    projects = tables.projects.select(F.col("id").alias("project_id"))
    purchases = (
        active(tables.material_purchases)
        .groupBy("project_id")
        .agg(F.sum(landed_cost()).alias("material"), F.count(F.lit(1)).alias("purchases_count"))
    )
    tasks = active(tables.tasks).groupBy("project_id").agg(F.count(F.lit(1)).alias("tasks_count"))
    sessions = active(tables.work_sessions).groupBy("project_id").agg(F.count(F.lit(1)).alias("sessions_count"))
    labor = labor_by(session_entries(tables.work_session_entries, active(tables.work_sessions)), tables.laborers, ["project_id"])
    out = (
        projects.join(purchases, "project_id", "left")
        .join(tasks, "project_id", "left")
        .join(sessions, "project_id", "left")
        .join(labor.select("project_id", "pay_units", "rated"), "project_id", "left")
    )
    material = F.coalesce(F.col("material").cast("double"), F.lit(0.0))
    labor_total = F.coalesce(F.col("pay_units").cast("double") / 3600.0, F.lit(0.0))
    return out.select(
        "project_id",
        material.alias("material_total"),
        labor_total.alias("labor_total"),
        (material + labor_total).alias("combined_total"),
        F.coalesce("tasks_count", F.lit(0)).cast("long").alias("tasks_count"),
        F.coalesce("purchases_count", F.lit(0)).cast("long").alias("purchases_count"),
        F.coalesce("sessions_count", F.lit(0)).cast("long").alias("sessions_count"),
        F.coalesce("rated", F.lit(False)).alias("has_labor_rates"),
    )


def cost_by_task(tables) -> DataFrame:
    """Material and labor cost per project and task that purchases and clock entries name.

    Counts the rows that `project_summary` counts, so a project's rows add up to
    its totals there. The task may be missing, archived or another project's.
    """
    zero = F.lit(0).cast("long")
    bought = active(tables.material_purchases).groupBy("project_id", "task_id").agg(F.count(F.lit(1)).alias("purchases"), F.sum(landed_cost()).alias("material"))
    labor = labor_by(session_entries(tables.work_session_entries, active(tables.work_sessions)), tables.laborers, ["project_id", "task_id"])
    rows = bought.withColumns({"entries": zero, "pay_units": F.lit(None).cast("decimal(38,4)")}).unionByName(
        labor.select("project_id", "task_id", "entries", "pay_units").withColumns({"purchases": zero, "material": F.lit(None).cast("decimal(38,8)")})
    )
    totals = rows.groupBy("project_id", "task_id").agg(*[F.sum(c).alias(c) for c in ("purchases", "entries", "material", "pay_units")])
    names = tables.tasks.select(F.col("id").alias("task_id"), F.col("name").alias("task_name"))
    material = F.coalesce(F.col("material").cast("double"), F.lit(0.0))
    pay = F.coalesce(F.col("pay_units").cast("double") / 3600.0, F.lit(0.0))
    return totals.join(names, "task_id", "left").select(
        "project_id", "task_id", "task_name", "purchases", "entries", material.alias("material_cost"), pay.alias("labor_cost"), (material + pay).alias("total_cost")
    )


def cost_to_complete(tables, as_of: dt.datetime) -> DataFrame:
    """Cost so far and expected cost in the end of every active project with open tasks at `as_of`.

    An open task is expected to cost what finished tasks of its name did on
    average, less what it has cost already. Tasks whose name has no such history
    are counted as unpriced and add nothing.
    """
    last_day = (as_of - dt.timedelta(microseconds=1)).date()
    costs = cost_by_task(
        tables.with_tables(
            material_purchases=tables.material_purchases.where(in_range("purchase_date", None, last_day)),
            work_sessions=tables.work_sessions.where(in_range("work_date", None, last_day)),
        )
    )
    spent = costs.groupBy("project_id").agg(F.sum("total_cost").alias("cost_so_far"))
    of_task = costs.where(F.col("task_id").isNotNull()).groupBy(F.col("task_id").alias("id")).agg(F.sum("total_cost").alias("task_cost"))
    finished = F.col("end_datetime") < as_timestamp(as_of)
    tasks = active(tables.tasks).select("id", "project_id", name_key("name").alias("key"), finished.alias("finished")).join(of_task, "id", "left")
    usual = tasks.where("finished AND task_cost IS NOT NULL").groupBy("key").agg(F.avg("task_cost").alias("usual_cost"))
    left = F.greatest(F.col("usual_cost") - F.coalesce("task_cost", F.lit(0.0)), F.lit(0.0))
    remaining = (
        tasks.where("NOT finished")
        .join(usual, "key", "left")
        .groupBy("project_id")
        .agg(
            F.count(F.lit(1)).alias("open_tasks"),
            F.count_if(F.col("usual_cost").isNull()).alias("unpriced_tasks"),
            F.sum(F.when(F.col("usual_cost").isNotNull(), left).otherwise(0.0)).alias("remaining_cost"),
        )
    )
    projects = active(tables.projects).select(F.col("id").alias("project_id"))
    so_far = F.coalesce("cost_so_far", F.lit(0.0))
    return (
        projects.join(remaining, "project_id")
        .join(spent, "project_id", "left")
        .select("project_id", so_far.alias("cost_so_far"), "open_tasks", "unpriced_tasks", "remaining_cost", (so_far + F.col("remaining_cost")).alias("expected_total"))
    )


GUIDANCE = (
    # The set-up steps in order and the guidance shown for the first missing one.
    ("has_tasks", "Start by adding tasks to outline the work."),
    ("has_purchases", "Log materials to track costs."),
    ("has_sessions", "Log labor time to calculate labor costs."),
    ("has_labor_rates", "Add labor rates to calculate totals."),
)


def project_progress(summary: DataFrame) -> DataFrame:
    """Set-up flags per project and the guidance line for the first missing step ('' when all are met)."""
    flagged = summary.select(
        "project_id",
        (F.col("tasks_count") > 0).alias("has_tasks"),
        (F.col("purchases_count") > 0).alias("has_purchases"),
        (F.col("sessions_count") > 0).alias("has_sessions"),
        "has_labor_rates",
    )
    guidance = F.lit("")
    for flag, text in reversed(GUIDANCE):
        guidance = F.when(~F.col(flag), F.lit(text)).otherwise(guidance)
    return flagged.select("project_id", "has_tasks", "has_purchases", "has_sessions", guidance.alias("guidance"))


def dashboard_summary(tables, start_date: DateLike = DEFAULT_START, end_date: DateLike = DEFAULT_END) -> DataFrame:
    """One row per active project with any activity in range: spend, labor hours and cost, mean task hours."""
    spend = (
        active(tables.material_purchases)
        .where(in_range("purchase_date", start_date, end_date))
        .groupBy("project_id")
        .agg(F.sum(landed_cost()).alias("spend"))
    )
    labor = labor_by(
        _labor_entries(tables.work_session_entries, tables.work_sessions, start_date, end_date),
        active(tables.laborers),
        ["project_id"],
    )
    durations = (
        active(tables.tasks)
        .where(in_range_start(start_date, end_date))
        .groupBy("project_id")
        .agg(F.sum(task_micros().cast("decimal(38,0)")).alias("micros"), F.count(F.lit(1)).alias("n_tasks"))
    )
    keys = (
        spend.select("project_id")
        .unionByName(labor.select("project_id"))
        .unionByName(durations.select("project_id"))
        .distinct()
    )
    names = active(tables.projects).select(F.col("id").alias("project_id"), F.col("name").alias("project_name"))
    out = (
        keys.join(names, "project_id", "inner")
        .join(spend, "project_id", "left")
        .join(labor, "project_id", "left")
        .join(durations, "project_id", "left")
    )
    return out.select(
        "project_id",
        "project_name",
        F.col("spend").cast("double").alias("material_spend"),
        round_ratio(F.col("seconds"), 3600).alias("labor_hours"),
        round_ratio(to_units(F.col("pay_units"), 4), 36_000_000).alias("labor_cost"),
        F.when(F.col("n_tasks") > 0, round_ratio(F.col("micros"), F.col("n_tasks") * F.lit(MICROS_PER_HOUR))).alias(
            "mean_task_hours"
        ),
    ).orderBy("project_id")


# ---------------------------------------------------------------- cost over time


def monthly_cost_by_project(tables) -> DataFrame:
    """Material and labor cost per (project, month) over the whole history."""
    material = (
        active(tables.material_purchases)
        .groupBy("project_id", F.trunc("purchase_date", "month").alias("month"))
        .agg(F.sum(landed_cost()).alias("material"), F.count(F.lit(1)).alias("purchases"))
    )
    labor_rows = session_entries(tables.work_session_entries, active(tables.work_sessions)).withColumn(
        "month", F.trunc("work_date", "month")
    )
    labor = labor_by(labor_rows, tables.laborers, ["project_id", "month"])
    out = material.join(labor, ["project_id", "month"], "full")
    return out.select(
        "project_id",
        "month",
        F.coalesce(F.col("material").cast("double"), F.lit(0.0)).alias("material_cost"),
        F.coalesce(F.col("pay_units").cast("double") / 3600.0, F.lit(0.0)).alias("labor_cost"),
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
    )


def cumulative_project_cost(purchases: DataFrame) -> DataFrame:
    """Daily landed spend per project and its running total by purchase date.

    The purchases are first reduced to one row per (project, day); the running
    sum is a window over those day rows per project, so a hot project
    contributes one row per day, not one per purchase.
    """
    daily = (
        active(purchases)
        .groupBy("project_id", "purchase_date")
        .agg(F.sum(landed_cost_or_zero()).alias("day"))
    )
    w = Window.partitionBy("project_id").orderBy("purchase_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "project_id",
        "purchase_date",
        F.col("day").cast("double").alias("day_spend"),
        F.sum("day").over(w).cast("double").alias("cumulative_spend"),
    )


def top_vendors_per_project(purchases: DataFrame, k: int = 3) -> DataFrame:
    """The k vendors with the largest landed spend per project (ties: smaller vendor id)."""
    spend = (
        active(purchases)
        .groupBy("project_id", "vendor_id")
        .agg(F.sum(landed_cost_or_zero()).alias("spend"))
    )
    w = Window.partitionBy("project_id").orderBy(F.col("spend").desc(), F.col("vendor_id"))
    return (
        spend.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("project_id", F.col("rank").cast("int").alias("rank"), "vendor_id", F.col("spend").cast("double").alias("spend"))
    )


def vendor_share_of_spend(purchases: DataFrame, vendors: DataFrame) -> DataFrame:
    """Each vendor's share of the year's landed spend (archived vendors included)."""
    per_vendor = (
        active(purchases)
        .groupBy(F.year("purchase_date").alias("year"), "vendor_id")
        .agg(F.sum(landed_cost_or_zero()).alias("spend"), F.count(F.lit(1)).alias("purchases"))
    )
    per_year = per_vendor.groupBy("year").agg(F.sum("spend").alias("year_total"))
    names = vendors.select(F.col("id").alias("vendor_id"), F.col("name").alias("vendor_name"))
    return (
        per_vendor.join(per_year, "year", "inner")
        .join(names, "vendor_id", "left")
        .select(
            F.col("year").cast("int").alias("year"),
            "vendor_id",
            "vendor_name",
            F.col("spend").cast("double").alias("spend"),
            F.when(F.col("year_total") != 0, F.col("spend").cast("double") / F.col("year_total").cast("double")).alias("share"),
            F.col("purchases").cast("long").alias("purchases"),
        )
    )


# ---------------------------------------------------------------- reference SQL

_RANGE = "BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'"

_LABOR_ROWS = f"""
SELECT e.id AS entry_id, ws.project_id, ws.work_date, e.laborer_id, l.name AS laborer_name,
       {q.entry_seconds('e')} AS secs, l.hourly_rate, l.daily_rate, l.archived_at AS laborer_archived_at
FROM work_session_entries e
JOIN work_sessions ws ON ws.id = e.work_session_id
JOIN laborers l ON l.id = e.laborer_id
WHERE ws.archived_at IS NULL
"""

PAYROLL_SQL = f"""
WITH x AS ({_LABOR_ROWS} AND ws.work_date {_RANGE} AND l.archived_at IS NULL)
SELECT laborer_id, laborer_name, COUNT(*) AS work_entries,
       {q.round_ratio('SUM(secs)', '3600')} AS hours_worked,
       {q.round_ratio(f"SUM({q.pay_units('secs', 'x')})", '36000000')} AS gross_pay
FROM x GROUP BY laborer_id, laborer_name
"""

LABOR_COST_BY_PROJECT_SQL = f"""
WITH x AS ({_LABOR_ROWS} AND ws.work_date {_RANGE} AND l.archived_at IS NULL)
SELECT p.id AS project_id, p.name AS project_name,
       {q.round_ratio(f"SUM({q.pay_units('secs', 'x')})", '36000000')} AS labor_cost
FROM x JOIN projects p ON p.id = x.project_id
WHERE p.archived_at IS NULL
GROUP BY p.id, p.name
"""

AVG_TASK_DURATION_SQL = f"""
SELECT name AS task_name,
       {q.round_ratio(f"SUM({q.micros('start_datetime', 'end_datetime')})", 'COUNT(*) * 3600000000')} AS avg_hours
FROM tasks
WHERE archived_at IS NULL AND CAST(start_datetime AS DATE) {_RANGE}
GROUP BY name
"""


def _mean_sql(column: str) -> str:
    return (
        f"CASE WHEN COUNT({column}) > 0 THEN "
        f"{q.round_ratio(f'SUM(CAST({column} * 10000 AS HUGEINT))', f'COUNT({column}) * 10000')} END"
    )


AVG_MATERIAL_COST_SQL = f"""
SELECT material_description,
       {_mean_sql('unit_cost')} AS avg_unit_cost,
       {_mean_sql('quantity')} AS avg_quantity,
       {_mean_sql('delivery_cost')} AS avg_delivery_cost
FROM material_purchases
WHERE archived_at IS NULL AND purchase_date {_RANGE}
GROUP BY material_description
"""

MATERIAL_COST_REPORT_SQL = f"""
SELECT project_id, vendor_id, material_description, COUNT(*) AS purchases,
       CAST(SUM(CAST(unit_cost AS DECIMAL(19,4)) * quantity) AS DOUBLE) AS material_cost,
       CAST(SUM(COALESCE(delivery_cost, 0)) AS DOUBLE) AS delivery_cost,
       CAST(SUM(CAST(unit_cost AS DECIMAL(19,4)) * quantity) + SUM(COALESCE(delivery_cost, 0)) AS DOUBLE) AS total_cost
FROM material_purchases
WHERE archived_at IS NULL AND purchase_date {_RANGE}
GROUP BY project_id, vendor_id, material_description
"""

_ALL_LABOR = f"""
SELECT x.project_id,
       SUM({q.pay_units('x.secs', 'x')}) AS pay_units,
       bool_or(x.hourly_rate IS NOT NULL OR x.daily_rate IS NOT NULL) AS rated
FROM ({_LABOR_ROWS}) x GROUP BY x.project_id
"""

PROJECT_SUMMARY_SQL = f"""
WITH m AS (SELECT project_id, SUM({q.landed('mp')}) AS material, COUNT(*) AS n
           FROM material_purchases mp WHERE archived_at IS NULL GROUP BY project_id),
     t AS (SELECT project_id, COUNT(*) AS n FROM tasks WHERE archived_at IS NULL GROUP BY project_id),
     s AS (SELECT project_id, COUNT(*) AS n FROM work_sessions WHERE archived_at IS NULL GROUP BY project_id),
     lab AS ({_ALL_LABOR})
SELECT p.id AS project_id,
       COALESCE(CAST(m.material AS DOUBLE), 0) AS material_total,
       COALESCE(CAST(lab.pay_units AS DOUBLE) / 36000000, 0) AS labor_total,
       COALESCE(CAST(m.material AS DOUBLE), 0) + COALESCE(CAST(lab.pay_units AS DOUBLE) / 36000000, 0) AS combined_total,
       COALESCE(t.n, 0) AS tasks_count, COALESCE(m.n, 0) AS purchases_count, COALESCE(s.n, 0) AS sessions_count,
       COALESCE(lab.rated, false) AS has_labor_rates
FROM projects p
LEFT JOIN m ON m.project_id = p.id LEFT JOIN t ON t.project_id = p.id
LEFT JOIN s ON s.project_id = p.id LEFT JOIN lab ON lab.project_id = p.id
"""

PROJECT_PROGRESS_SQL = f"""
WITH summary AS ({PROJECT_SUMMARY_SQL})
SELECT project_id, tasks_count > 0 AS has_tasks, purchases_count > 0 AS has_purchases,
       sessions_count > 0 AS has_sessions,
       CASE WHEN tasks_count = 0 THEN 'Start by adding tasks to outline the work.'
            WHEN purchases_count = 0 THEN 'Log materials to track costs.'
            WHEN sessions_count = 0 THEN 'Log labor time to calculate labor costs.'
            WHEN NOT has_labor_rates THEN 'Add labor rates to calculate totals.'
            ELSE '' END AS guidance
FROM summary
"""

DASHBOARD_SUMMARY_SQL = f"""
WITH m AS (SELECT project_id, SUM({q.landed('mp')}) AS spend FROM material_purchases mp
           WHERE archived_at IS NULL AND purchase_date {_RANGE} GROUP BY project_id),
     lab AS (SELECT project_id, SUM(secs) AS secs, SUM({q.pay_units('secs', 'x')}) AS pay_units
             FROM ({_LABOR_ROWS} AND ws.work_date {_RANGE} AND l.archived_at IS NULL) x GROUP BY project_id),
     t AS (SELECT project_id, SUM({q.micros('start_datetime', 'end_datetime')}) AS micros, COUNT(*) AS n FROM tasks
           WHERE archived_at IS NULL AND CAST(start_datetime AS DATE) {_RANGE} GROUP BY project_id),
     k AS (SELECT project_id FROM m UNION SELECT project_id FROM lab UNION SELECT project_id FROM t)
SELECT p.id AS project_id, p.name AS project_name,
       CAST(m.spend AS DOUBLE) AS material_spend,
       {q.round_ratio('lab.secs', '3600')} AS labor_hours,
       {q.round_ratio('lab.pay_units', '36000000')} AS labor_cost,
       {q.round_ratio('t.micros', 't.n * 3600000000')} AS mean_task_hours
FROM k JOIN projects p ON p.id = k.project_id AND p.archived_at IS NULL
LEFT JOIN m ON m.project_id = k.project_id LEFT JOIN lab ON lab.project_id = k.project_id
LEFT JOIN t ON t.project_id = k.project_id
"""

MONTHLY_COST_BY_PROJECT_SQL = f"""
WITH m AS (SELECT project_id, date_trunc('month', purchase_date) AS month, SUM({q.landed('mp')}) AS material, COUNT(*) AS n
           FROM material_purchases mp WHERE archived_at IS NULL GROUP BY ALL),
     lab AS (SELECT project_id, date_trunc('month', work_date) AS month, SUM({q.pay_units('secs', 'x')}) AS pay_units, COUNT(*) AS n
             FROM ({_LABOR_ROWS}) x GROUP BY ALL)
SELECT COALESCE(m.project_id, lab.project_id) AS project_id, CAST(COALESCE(m.month, lab.month) AS DATE) AS month,
       COALESCE(CAST(m.material AS DOUBLE), 0) AS material_cost,
       COALESCE(CAST(lab.pay_units AS DOUBLE) / 36000000, 0) AS labor_cost,
       COALESCE(m.n, 0) AS purchases, COALESCE(lab.n, 0) AS entries
FROM m FULL JOIN lab ON m.project_id = lab.project_id AND m.month = lab.month
"""

CUMULATIVE_PROJECT_COST_SQL = f"""
WITH d AS (SELECT project_id, purchase_date, SUM(COALESCE({q.landed('mp')}, 0)) AS day
           FROM material_purchases mp WHERE archived_at IS NULL GROUP BY ALL)
SELECT project_id, purchase_date, CAST(day AS DOUBLE) AS day_spend,
       CAST(SUM(day) OVER (PARTITION BY project_id ORDER BY purchase_date) AS DOUBLE) AS cumulative_spend
FROM d
"""

TOP_VENDORS_PER_PROJECT_SQL = f"""
WITH s AS (SELECT project_id, vendor_id, SUM(COALESCE({q.landed('mp')}, 0)) AS spend
           FROM material_purchases mp WHERE archived_at IS NULL GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY spend DESC, vendor_id) AS rank FROM s)
SELECT project_id, CAST(rank AS INTEGER) AS rank, vendor_id, CAST(spend AS DOUBLE) AS spend FROM r WHERE rank <= 3
"""

VENDOR_SHARE_OF_SPEND_SQL = f"""
WITH s AS (SELECT CAST(year(purchase_date) AS INTEGER) AS year, vendor_id,
                  SUM(COALESCE({q.landed('mp')}, 0)) AS spend, COUNT(*) AS purchases
           FROM material_purchases mp WHERE archived_at IS NULL GROUP BY ALL),
     y AS (SELECT year, SUM(spend) AS total FROM s GROUP BY year)
SELECT s.year, s.vendor_id, v.name AS vendor_name, CAST(s.spend AS DOUBLE) AS spend,
       CASE WHEN y.total <> 0 THEN CAST(s.spend AS DOUBLE) / CAST(y.total AS DOUBLE) END AS share, s.purchases
FROM s JOIN y USING (year) LEFT JOIN material_vendors v ON v.id = s.vendor_id
"""

LABORER_DAILY_HOURS_SQL = f"""
SELECT laborer_id, work_date, COUNT(*) AS entries, COUNT(DISTINCT session_id) AS sessions,
       SUM(secs) / 3600.0 AS hours,
       CAST(SUM({q.pay_units('secs', 'x')}) AS DOUBLE) / 36000000 AS pay,
       COUNT(*) FILTER (WHERE hourly_rate IS NULL AND daily_rate IS NOT NULL) AS daily_rate_times
FROM (SELECT e.work_session_id AS session_id, e.laborer_id, ws.work_date, {q.entry_seconds('e')} AS secs,
             l.hourly_rate, l.daily_rate
      FROM work_session_entries e JOIN work_sessions ws ON ws.id = e.work_session_id
      JOIN laborers l ON l.id = e.laborer_id WHERE ws.archived_at IS NULL) x
GROUP BY laborer_id, work_date
"""
