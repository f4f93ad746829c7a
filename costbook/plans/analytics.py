"""Jobs over material descriptions, task names and estimate plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costbook.operators import backtest
from costbook.operators import estimates as E
from costbook.operators import materials as M
from costbook.operators import tasks as TK
from costbook.operators.reports import DEFAULT_END, DEFAULT_START, project_summary
from costbook.schema import Tables, read_table


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "material_purchases")


def material_description_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description variants differing only in case or spacing, grouped under one key."""
    return M.material_description_groups(_purchases(spark, tables_dir))


def material_description_clusters(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Near-identical description keys clustered by transitive word-set similarity links."""
    return M.material_description_clusters(_purchases(spark, tables_dir), threshold)


def approx_median_unit_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median unit cost per material key with a bounded rank error."""
    return M.approx_median_unit_cost(_purchases(spark, tables_dir))


def approx_distinct_materials_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct materials sold per vendor."""
    return M.approx_distinct_materials_by_vendor(_purchases(spark, tables_dir))


def unit_cost_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual unit-cost growth per material key from a log-linear fit."""
    return M.unit_cost_trend(_purchases(spark, tables_dir))


def classify_task_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct task name marked predefined (from the catalog) or custom."""
    return TK.classify_task_names(read_table(spark, tables_dir, "tasks"), read_table(spark, tables_dir, "task_catalog"))


def predefined_task_durations(spark: SparkSession, tables_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Mean hours per predefined task, spelling variants merged, for tasks starting in range."""
    return TK.predefined_task_durations(
        read_table(spark, tables_dir, "tasks"), read_table(spark, tables_dir, "task_catalog"), start_date, end_date
    )


def material_needs_by_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materials that each predefined task usually needs, with mean quantity and cost."""
    return TK.material_needs_by_task(*(read_table(spark, tables_dir, t) for t in ("tasks", "task_catalog", "material_purchases")))


def approx_task_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile duration per predefined task."""
    return TK.approx_task_duration_quantiles(
        read_table(spark, tables_dir, "tasks"), read_table(spark, tables_dir, "task_catalog")
    )


def estimate_material_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Material cost estimate and unpriced lines per planned scenario."""
    est = E.estimate_material_cost(read_table(spark, tables_dir, "estimate_plans"), _purchases(spark, tables_dir))
    return est.select("scenario_id", "material_cost", "unpriced_lines")


def estimate_labor_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labor cost estimate and unpriced lines per planned scenario."""
    t = Tables.read(spark, tables_dir)
    return E.estimate_labor_cost(
        read_table(spark, tables_dir, "estimate_plans"), t.tasks, t.work_sessions, t.work_session_entries
    )


def estimate_project_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Material, labor and delivery estimate per planned scenario."""
    t = Tables.read(spark, tables_dir)
    return E.estimate_project_total(
        read_table(spark, tables_dir, "estimate_plans"),
        t.material_purchases,
        t.tasks,
        t.work_sessions,
        t.work_session_entries,
    )


def project_budget_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated against actual cost of every project with a budget."""
    budgets = read_table(spark, tables_dir, "project_budgets")
    return E.budget_variance(budgets, estimate_project_total(spark, tables_dir), project_summary(Tables.read(spark, tables_dir)))


def material_estimate_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated against actual material cost of every past project, at mean costs known before it began."""
    return backtest.material_estimate_backtest(read_table(spark, tables_dir, "material_purchases"))


def task_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted task hours from name, category, project and season; held-out tasks marked 'test'."""
    from costbook.operators import forecasts

    t = Tables.read(spark, tables_dir)
    return forecasts.task_duration_model(t.tasks, read_table(spark, tables_dir, "task_catalog"), t.projects)


def project_cost_forecast(spark: SparkSession, tables_dir: str, as_of: str = "2026-07-01") -> DataFrame:
    """Coming months' material and labor spend per active project from its recent monthly history."""
    from costbook.operators import forecasts

    return forecasts.project_cost_forecast(Tables.read(spark, tables_dir), as_of)
