"""Cost estimates of planned scenarios from historical averages, and a spend forecast.

Historical inputs are the rounded means the reports publish (cents, half away
from zero); plan lines are priced by exact-name equi-joins to one history row
per name, so the plans and the history both stay distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.functions.money import to_units
from costbook.operators.common import active, session_entries

CENTS = "decimal(38,2)"


def _rounded_mean_cents(total, count, scale: int, unit_factor: int = 1):
    """round(total / (count * unit_factor), 2) as an exact decimal(38,2); total has `scale` digits."""
    num = to_units(total, scale) * F.lit(100)
    den = (count * F.lit(unit_factor * 10**scale)).cast("decimal(38,0)")
    mag = (F.abs(num) * 2 + den - F.pmod(F.abs(num) * 2 + den, den * 2)) / (den * 2)
    cents = F.when(num < 0, -mag).otherwise(mag).cast("decimal(38,0)")
    return F.when(count > 0, (cents / F.lit(100)).cast(CENTS))


def material_history(purchases: DataFrame) -> DataFrame:
    """All-dates rounded mean unit cost and delivery per exact description (active purchases)."""
    return active(purchases).groupBy("material_description").agg(
        _rounded_mean_cents(F.sum("unit_cost"), F.count("unit_cost"), 4).alias("mean_unit_cost"),
        _rounded_mean_cents(F.sum("delivery_cost"), F.count("delivery_cost"), 4).alias("mean_delivery_cost"),
    )


def labor_history(tasks: DataFrame, sessions: DataFrame, entries: DataFrame) -> DataFrame:
    """Rounded mean hours per exact task name over active tasks with entries in their active sessions.

    Task hours = sum of its entries' hours (unreadable times skipped); a task
    whose every entry is unreadable has no hours and does not count.
    """
    worked = session_entries(entries, active(sessions)).groupBy("task_id").agg(F.sum("seconds").alias("secs"))
    per_task = active(tasks).select(F.col("id").alias("task_id"), "name").join(worked, "task_id", "inner")
    return (
        per_task.where(F.col("secs").isNotNull())
        .groupBy("name")
        .agg(_rounded_mean_cents(F.sum("secs"), F.count(F.lit(1)), 0, 3600).alias("mean_hours"))
    )


def _scenarios(plans: DataFrame) -> DataFrame:
    return plans.select("scenario_id").distinct()


def estimate_material_cost(plans: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per scenario: sum of quantity x mean unit cost over priced material lines, the mean delivery
    of those lines (NULL means as 0), and the count of material lines without history or quantity."""
    lines = plans.where(F.col("kind") == "material").select("scenario_id", F.col("name").alias("material_description"), "quantity")
    priced = lines.join(material_history(purchases), "material_description", "left")
    is_priced = F.col("mean_unit_cost").isNotNull() & F.col("quantity").isNotNull()
    per = priced.groupBy("scenario_id").agg(
        F.sum(F.when(is_priced, F.col("quantity") * F.col("mean_unit_cost"))).alias("cost"),
        F.sum(F.when(is_priced, F.coalesce(F.col("mean_delivery_cost"), F.lit(0).cast(CENTS)))).alias("delivery"),
        F.count_if(~is_priced).alias("unpriced"),
    )
    return _scenarios(plans).join(per, "scenario_id", "left").select(
        "scenario_id",
        F.coalesce(F.col("cost").cast("double"), F.lit(0.0)).alias("material_cost"),
        F.coalesce(F.col("delivery").cast("double"), F.lit(0.0)).alias("delivery_cost"),
        F.coalesce("unpriced", F.lit(0)).cast("long").alias("unpriced_lines"),
    )


def estimate_labor_cost(plans: DataFrame, tasks: DataFrame, sessions: DataFrame, entries: DataFrame) -> DataFrame:
    """Per scenario: sum of mean hours x planned hourly rate over priced labor lines, and unpriced lines."""
    lines = plans.where(F.col("kind") == "labor").select("scenario_id", "name", "hourly_rate")
    priced = lines.join(labor_history(tasks, sessions, entries), "name", "left")
    is_priced = F.col("mean_hours").isNotNull() & F.col("hourly_rate").isNotNull()
    per = priced.groupBy("scenario_id").agg(
        F.sum(F.when(is_priced, F.col("mean_hours") * F.col("hourly_rate"))).alias("cost"),
        F.count_if(~is_priced).alias("unpriced"),
    )
    return _scenarios(plans).join(per, "scenario_id", "left").select(
        "scenario_id",
        F.coalesce(F.col("cost").cast("double"), F.lit(0.0)).alias("labor_cost"),
        F.coalesce("unpriced", F.lit(0)).cast("long").alias("unpriced_lines"),
    )


def estimate_project_total(
    plans: DataFrame, purchases: DataFrame, tasks: DataFrame, sessions: DataFrame, entries: DataFrame
) -> DataFrame:
    """Material + labor + mean historical delivery of the priced material lines, per scenario."""
    material = estimate_material_cost(plans, purchases).withColumnRenamed("unpriced_lines", "m_unpriced")
    labor = estimate_labor_cost(plans, tasks, sessions, entries).withColumnRenamed("unpriced_lines", "l_unpriced")
    both = material.join(labor, "scenario_id", "inner")
    return both.select(
        "scenario_id",
        "material_cost",
        "labor_cost",
        "delivery_cost",
        (F.col("material_cost") + F.col("labor_cost") + F.col("delivery_cost")).alias("total_cost"),
        (F.col("m_unpriced") + F.col("l_unpriced")).alias("unpriced_lines"),
    )


def budget_variance(budgets: DataFrame, estimates: DataFrame, summary: DataFrame) -> DataFrame:
    """Estimated against actual cost of every existing project with a budget.

    `budgets` ties projects to scenarios, `estimates` is `estimate_project_total`
    and `summary` `project_summary`. Above 0, a project is over its budget. A
    scenario without plan lines has no estimate, and its projects no variance.
    """
    planned = estimates.select(
        "scenario_id", (F.col("material_cost") + F.col("delivery_cost")).alias("estimated_material"), F.col("labor_cost").alias("estimated_labor"), "unpriced_lines"
    )
    actual = summary.select("project_id", F.col("material_total").alias("actual_material"), F.col("labor_total").alias("actual_labor"))
    estimated = F.col("estimated_material") + F.col("estimated_labor")
    variance = F.col("actual_material") + F.col("actual_labor") - estimated
    return budgets.join(actual, "project_id").join(planned, "scenario_id", "left").select(
        "project_id",
        "scenario_id",
        "estimated_material",
        "actual_material",
        "estimated_labor",
        "actual_labor",
        variance.alias("variance"),
        F.when(estimated != 0, variance / estimated).alias("variance_ratio"),
        "unpriced_lines",
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ROUND_MEAN = (
    "(CASE WHEN COUNT({c}) = 0 THEN NULL ELSE CAST(((2 * abs(SUM(CAST({c} * 10000 AS HUGEINT))) * 100 + COUNT({c}) * 10000) "
    "// (2 * COUNT({c}) * 10000)) * sign(SUM({c})) AS DECIMAL(38,0)) / 100 END)"
)

_MATERIAL_HISTORY_SQL = f"""
(SELECT material_description, {_ROUND_MEAN.format(c='unit_cost')} AS mu, {_ROUND_MEAN.format(c='delivery_cost')} AS md
 FROM material_purchases WHERE archived_at IS NULL GROUP BY material_description)
"""

ESTIMATE_MATERIAL_COST_SQL = f"""
WITH h AS {_MATERIAL_HISTORY_SQL},
     l AS (SELECT p.scenario_id, p.quantity, h.mu FROM estimate_plans p LEFT JOIN h ON h.material_description = p.name
           WHERE p.kind = 'material'),
     s AS (SELECT DISTINCT scenario_id FROM estimate_plans)
SELECT s.scenario_id,
       COALESCE((SELECT CAST(SUM(quantity * mu) AS DOUBLE) FROM l WHERE l.scenario_id = s.scenario_id
                 AND mu IS NOT NULL AND quantity IS NOT NULL), 0) AS material_cost,
       (SELECT COUNT(*) FROM l WHERE l.scenario_id = s.scenario_id AND (mu IS NULL OR quantity IS NULL)) AS unpriced_lines
FROM s
"""


def _labor_history_sql() -> str:
    from costbook.operators import sqltext as q

    return f"""
(SELECT t.name, CASE WHEN COUNT(*) = 0 THEN NULL ELSE
        CAST(((2 * abs(SUM(w.secs)) * 100 + COUNT(*) * 3600) // (2 * COUNT(*) * 3600)) * sign(SUM(w.secs)) AS DECIMAL(38,0)) / 100 END AS mh
 FROM tasks t JOIN (SELECT s.task_id, SUM({q.entry_seconds('e')}) AS secs
                    FROM work_session_entries e JOIN work_sessions s ON s.id = e.work_session_id
                    WHERE s.archived_at IS NULL GROUP BY s.task_id) w ON w.task_id = t.id
 WHERE t.archived_at IS NULL AND w.secs IS NOT NULL
 GROUP BY t.name)
"""


ESTIMATE_LABOR_COST_SQL = f"""
WITH h AS {_labor_history_sql()},
     l AS (SELECT p.scenario_id, p.hourly_rate, h.mh FROM estimate_plans p LEFT JOIN h ON h.name = p.name
           WHERE p.kind = 'labor'),
     s AS (SELECT DISTINCT scenario_id FROM estimate_plans)
SELECT s.scenario_id,
       COALESCE((SELECT CAST(SUM(mh * hourly_rate) AS DOUBLE) FROM l WHERE l.scenario_id = s.scenario_id
                 AND mh IS NOT NULL AND hourly_rate IS NOT NULL), 0) AS labor_cost,
       (SELECT COUNT(*) FROM l WHERE l.scenario_id = s.scenario_id AND (mh IS NULL OR hourly_rate IS NULL)) AS unpriced_lines
FROM s
"""

ESTIMATE_PROJECT_TOTAL_SQL = f"""
WITH m AS ({ESTIMATE_MATERIAL_COST_SQL}),
     lab AS ({ESTIMATE_LABOR_COST_SQL}),
     h AS {_MATERIAL_HISTORY_SQL},
     d AS (SELECT p.scenario_id, CAST(SUM(COALESCE(h.md, 0)) AS DOUBLE) AS delivery
           FROM estimate_plans p JOIN h ON h.material_description = p.name
           WHERE p.kind = 'material' AND p.quantity IS NOT NULL AND h.mu IS NOT NULL GROUP BY p.scenario_id)
SELECT m.scenario_id, m.material_cost, lab.labor_cost, COALESCE(d.delivery, 0) AS delivery_cost,
       m.material_cost + lab.labor_cost + COALESCE(d.delivery, 0) AS total_cost,
       m.unpriced_lines + lab.unpriced_lines AS unpriced_lines
FROM m JOIN lab USING (scenario_id) LEFT JOIN d USING (scenario_id)
"""
