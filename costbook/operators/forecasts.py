"""Learned and projected figures for planning: task durations and project spend.

Both are distributed Spark jobs: the duration model is a ridge regression of
log hours, solved from sums per project and trained on a deterministic split of
the tasks; the spend forecast comes from the monthly cost table, through grouped
aggregates.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.functions.clock import hours_from_micros, task_micros
from costbook.operators.common import active
from costbook.operators.reports import monthly_cost_by_project
from costbook.operators.tasks import match_catalog
from costbook.session import cut_lineage

TEST_SHARE = 5  # one task in five (by id hash) is held out for evaluation
VALIDATION_SHARE = 5  # one training task in five helps to choose the penalty
PENALTIES = (0.01, 0.1, 1.0, 10.0)
#: Features with few values: the catalog is a configured list. Projects are many, and handled apart.
TRAITS = ("task_kind", "category", "season")


def task_features(tasks: DataFrame, catalog: DataFrame, projects: DataFrame) -> DataFrame:
    """Active tasks with a positive duration and their features: catalog name, category, season, project."""
    rows = match_catalog(active(tasks), catalog).select(
        F.col("id").alias("task_id"),
        "project_id",
        F.coalesce("catalog_name", F.lit("custom")).alias("task_kind"),
        F.coalesce("category", F.lit("custom")).alias("category"),
        F.quarter("start_datetime").cast("string").alias("season"),
        hours_from_micros(task_micros()).alias("hours"),
    ).where(F.col("hours") > 0)
    known = projects.select(F.col("id").alias("project_id")).distinct()
    rows = rows.join(known.withColumn("_known", F.lit(True)), "project_id", "left")
    return rows.select(
        "task_id",
        F.when(F.col("_known"), F.col("project_id").cast("string")).otherwise(F.lit("unknown")).alias("project"),
        "task_kind",
        "category",
        "season",
        "hours",
        F.when(F.abs(F.xxhash64("task_id")) % TEST_SHARE == 0, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def task_duration_model(tasks: DataFrame, catalog: DataFrame, projects: DataFrame) -> DataFrame:
    """Predicted hours for every active task, from a model fitted on the training split only.

    Returns task_id, split ('train' or 'test'), actual_hours, predicted_hours.
    The model is fitted on log hours, so its errors are judged on that scale.
    Unseen categories in the test split (a new project) fall back to the
    model's other terms.
    """
    data = cut_lineage(task_features(tasks, catalog, projects).withColumn("log_hours", F.log1p("hours")))
    train = data.where(F.col("split") == "train")
    # The ridge penalty is chosen on a validation part of the training split:
    # with many small projects, weak penalties overfit.
    validation = F.pmod(F.xxhash64("task_id", F.lit("validation")), F.lit(VALIDATION_SHARE)) == 0
    tried = with_predictions(train.where(validation), train.where(~validation), PENALTIES)
    errors = tried.agg(*[F.avg((F.col("predictions")[k] - F.col("log_hours")) ** 2) for k in range(len(PENALTIES))]).first()
    best = min(range(len(PENALTIES)), key=lambda k: errors[k] or 0.0)
    return with_predictions(data, train, [PENALTIES[best]]).select(
        "task_id",
        "split",
        F.col("hours").alias("actual_hours"),
        F.greatest(F.expm1(F.col("predictions")[0]), F.lit(0.0)).alias("predicted_hours"),
    )


def with_predictions(rows: DataFrame, train: DataFrame, penalties) -> DataFrame:
    """Adds `predictions` of log_hours, one for each penalty, by ridge regressions on the tasks of `train`.

    Every trait value and every project has an effect, penalized in proportion to
    its variance. Given the other effects, a project's own follows from sums over
    its tasks. Put into the normal equations, this leaves only as many unknowns
    as there are trait values, however many projects there are.
    """
    kinds = train.groupBy(*TRAITS).agg(F.count("*").alias("n"), F.sum("log_hours").alias("total"), F.sum(F.col("log_hours") ** 2).alias("squares")).collect()
    n = sum(r.n for r in kinds)
    if not n:
        return rows.withColumn("predictions", F.array(*[F.lit(0.0) for _ in penalties]))
    spread = max(0.0, sum(r.squares for r in kinds) / n - (sum(r.total for r in kinds) / n) ** 2) ** 0.5
    scaled = [p / (spread or 1.0) for p in penalties]
    found = {(t, r[t]) for r in kinds for t in TRAITS}
    # A value that all tasks share can't be told from the intercept.
    values = sorted((t, v) for t, v in found if sum(r.n for r in kinds if r[t] == v) < n)
    design = np.array([[1.0, *(r[t] == v for t, v in values)] for r in kinds])
    count, total = np.array([r.n for r in kinds], float), np.array([r.total for r in kinds])
    share = count @ design / n

    having = [F.count(F.when(F.col(t) == v, 1)) for t, v in values]
    sums = train.groupBy("project").agg(F.count("*").alias("n"), F.sum("log_hours").alias("total"), F.array(F.count("*"), *having).cast("array<double>").alias("counts"))
    sums = cut_lineage(sums.where(F.col("n") < n))
    taken = _taken_by_projects(sums, n, scaled, len(share))
    effects = []
    for k, penalty in enumerate(scaled):
        left = design.T @ (design * count[:, None]) + np.diag(n * penalty * share * (1 - share)) - taken[k, :, :-1]
        effects.append([float(x) for x in np.linalg.solve(left, design.T @ total - taken[k, :, -1])])

    def of_project(k: int) -> Column:
        expected = F.aggregate(F.zip_with("counts", F.array(*map(F.lit, effects[k])), lambda x, y: x * y), F.lit(0.0), lambda x, y: x + y)
        return (F.col("total") - expected) / (F.col("n") * (1 + scaled[k] * (1 - F.col("n") / n)))

    def of_traits(k: int) -> Column:
        out = F.lit(effects[k][0])
        for trait in TRAITS:
            known = [F.lit(x) for (t, v), e in zip(values, effects[k][1:]) if t == trait for x in (v, e)]
            if known:
                out = out + F.coalesce(F.create_map(*known)[F.col(trait)], F.lit(0.0))
        return out

    own = sums.select("project", F.array(*[of_project(k) for k in range(len(penalties))]).alias("_own"))
    predictions = F.array(*[of_traits(k) + F.coalesce(F.col("_own")[k], F.lit(0.0)) for k in range(len(penalties))])
    return rows.join(own, "project", "left").withColumn("predictions", predictions).drop("_own")


def _taken_by_projects(sums: DataFrame, n: int, penalties: list[float], width: int) -> np.ndarray:
    """What the projects' effects take off both sides of the normal equations, for each penalty; the right side is the last column."""

    def add_up(batches):
        taken = np.zeros((len(penalties), width, width + 1))
        for batch in batches:
            tasks = batch.column("n").to_numpy()
            counts = batch.column("counts").flatten().to_numpy().reshape(len(tasks), width)
            both = np.column_stack([counts, batch.column("total").to_numpy()])
            for k, penalty in enumerate(penalties):
                taken[k] += counts.T @ (both / (tasks * (1 + penalty * (1 - tasks / n)))[:, None])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(taken.size)), pa.array(taken.ravel())], names=["cell", "taken"])

    cells = sums.select("n", "total", "counts").mapInArrow(add_up, "cell long, taken double").groupBy("cell").agg(F.sum("taken").alias("taken")).toArrow()
    out = np.zeros(len(penalties) * width * (width + 1))
    out[cells["cell"].to_numpy()] = cells["taken"].to_numpy()
    return out.reshape(len(penalties), width, width + 1)


def project_cost_forecast(tables, as_of: str = "2026-07-01", horizon_months: int = 3) -> DataFrame:
    """Monthly material and labor spend forecast per active project for the months from `as_of` on.

    Projects spend at their own pace and stop at some age, counted from their
    first month with costs. A forecast is therefore the project's mean monthly
    cost so far, times the share of all projects that still had costs at the age
    it will have. Records may end before `as_of`, material and labor at
    different times: the months to come then follow the last recorded one, so
    that months nobody has entered yet aren't taken for months without spend.
    Returns project_id, month, material_forecast, labor_forecast and
    history_months, the longer of the two histories.
    """
    start = dt.date.fromisoformat(as_of).replace(day=1)
    monthly = cut_lineage(monthly_cost_by_project(tables).where(F.col("month") < F.lit(start)))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon_months))).alias("ahead")
    out = active(tables.projects).select(F.col("id").alias("project_id")).distinct().select("project_id", ahead)
    for kind in ("material", "labor"):
        out = out.join(_spend_ahead(monthly.select("project_id", "month", F.col(f"{kind}_cost").alias("cost")), start, horizon_months, kind), ["project_id", "ahead"], "left")
    return out.select(
        "project_id",
        F.add_months(F.lit(start), F.col("ahead") - 1).alias("month"),
        F.coalesce("material_forecast", F.lit(0.0)).alias("material_forecast"),
        F.coalesce("labor_forecast", F.lit(0.0)).alias("labor_forecast"),
        F.coalesce(F.greatest("material_months", "labor_months"), F.lit(0)).alias("history_months"),
    )


def _spend_ahead(monthly: DataFrame, start: dt.date, horizon_months: int, kind: str) -> DataFrame:
    """project_id, ahead (1 for the first month to come), the forecast and the months it rests on."""
    spent = monthly.where("cost != 0")
    last = spent.agg(F.max("month")).first()[0] or start
    pace = spent.groupBy("project_id").agg(F.min("month").alias("first"), F.sum("cost").alias("total"))
    pace = pace.withColumn("months", F.round(F.months_between(F.lit(last), F.col("first"))).cast("int") + 1)
    # One row per age: how many projects have reached it, and how many had costs then.
    reached = pace.select(F.explode(F.sequence(F.lit(0), F.col("months") - 1)).alias("age")).groupBy("age").agg(F.count("*").alias("reached"))
    age = F.round(F.months_between(F.col("month"), F.col("first"))).cast("int").alias("age")
    spending = spent.join(pace, "project_id").select(age).groupBy("age").agg(F.count("*").alias("spending"))
    share = reached.join(spending, "age").select("age", (F.col("spending") / F.col("reached")).alias("share"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon_months))).alias("ahead")
    coming = pace.select("project_id", "months", (F.col("total") / F.col("months")).alias("mean"), ahead)
    coming = coming.withColumn("age", F.col("months") - 1 + F.col("ahead")).join(share, "age", "left")
    return coming.select(
        "project_id", "ahead", (F.col("mean") * F.coalesce("share", F.lit(0.0))).alias(f"{kind}_forecast"), F.col("months").alias(f"{kind}_months")
    )
