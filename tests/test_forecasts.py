"""Duration model: held-out accuracy beats a constant guess. Spend forecast: so do its held-out months."""

from __future__ import annotations

import datetime as dt
import math
import time

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression

from costbook.operators.forecasts import task_duration_model, with_predictions
from costbook.plans import analytics as P
from costbook.plans import reports as R


def test_duration_model_no_worse_than_constant_on_held_out(spark, sf001):
    # Durations in these tables depend only weakly on the features, so the
    # penalty search must at least fall back to the constant's accuracy.
    rows = P.task_duration_model(spark, sf001).collect()
    train = [math.log1p(r.actual_hours) for r in rows if r.split == "train"]
    test = [r for r in rows if r.split == "test"]
    assert train and test
    mean = sum(train) / len(train)
    model_err = math.sqrt(sum((math.log1p(r.predicted_hours) - math.log1p(r.actual_hours)) ** 2 for r in test) / len(test))
    base_err = math.sqrt(sum((mean - math.log1p(r.actual_hours)) ** 2 for r in test) / len(test))
    assert model_err <= base_err * 1.005


@pytest.mark.parametrize("as_of", ["2023-07-01", "2025-01-01"])
def test_forecast_beats_a_constant_on_the_months_it_did_not_see(spark, sf001, as_of):
    start = dt.date.fromisoformat(as_of)
    months = {dt.date(start.year, start.month + k, 1) for k in range(3)}
    got = P.project_cost_forecast(spark, sf001, as_of).collect()
    live = {r.id for r in spark.read.parquet(f"{sf001}/projects.parquet").where("archived_at is null").collect()}
    assert {(r.project_id, r.month) for r in got} == {(p, m) for p in live for m in months}
    monthly = {(r.project_id, r.month): r for r in R.monthly_cost_by_project(spark, sf001).collect()}
    for kind in ("material", "labor"):
        forecast = {(r.project_id, r.month): r[f"{kind}_forecast"] for r in got}
        actual = {key: monthly[key][f"{kind}_cost"] if key in monthly else 0.0 for key in forecast}
        # The best constant there is, which knows the held-out months.
        constant = sum(actual.values()) / len(actual)
        error = sum((forecast[k] - actual[k]) ** 2 for k in actual)
        best_constant = sum((constant - actual[k]) ** 2 for k in actual)
        print(f"{as_of} {kind}: squared error is {error / best_constant:.2f} of the constant's")
        assert error < best_constant


def test_recent_projects_have_a_labor_forecast(spark, sf001):
    """Sessions end months before the day of the forecast."""
    first = {}
    for r in R.monthly_cost_by_project(spark, sf001).where("labor_cost != 0").collect():
        first[r.project_id] = min(r.month, first.get(r.project_id, r.month))
    recent = {p for p, month in first.items() if month >= dt.date(2025, 7, 1)}
    rows = [r for r in P.project_cost_forecast(spark, sf001).where("month = '2026-07-01'").collect() if r.project_id in recent]
    assert rows and all(r.labor_forecast > 0 for r in rows)


def test_duration_model_solves_the_whole_ridge_regression(spark):
    """Effects solved from sums per project equal those of MLlib's regression on one column per value."""
    # Tasks made up for this test: some kinds, categories and projects are rare, and one project is only predicted.
    rows = [(f"p{i % 7 if i % 3 else 0}", f"k{i % 5}", f"c{i % 5 // 2}", str(i % 4), ((i * 37) % 11) / 3 + i % 5) for i in range(120)]
    train = spark.createDataFrame(rows, "project string, task_kind string, category string, season string, log_hours double")
    unseen = spark.createDataFrame([("new", "k1", "c0", "2", 0.0)], train.schema)
    columns = ["project", "task_kind", "category", "season"]
    stages = [StringIndexer(inputCols=columns, outputCols=[f"{c}_ix" for c in columns], handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in columns], outputCols=[f"{c}_oh" for c in columns], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in columns], outputCol="features"))
    for penalty in (0.01, 1.0):
        regression = LinearRegression(labelCol="log_hours", regParam=penalty, solver="normal")
        wanted = Pipeline(stages=[*stages, regression]).fit(train).transform(train.union(unseen))
        wanted = sorted((*(r[c] for c in columns), r.log_hours, r.prediction) for r in wanted.collect())
        got = with_predictions(train.union(unseen), train, [10.0, penalty])
        got = sorted((*(r[c] for c in columns), r.log_hours, r.predictions[1]) for r in got.collect())
        assert [r[:5] for r in got] == [r[:5] for r in wanted]
        assert [r[5] for r in got] == pytest.approx([r[5] for r in wanted], abs=1e-6)


def test_duration_model_makes_no_column_per_project(spark):
    """3,000 projects, made up for this test, each with its own pace: one column for each would take minutes."""
    tasks = spark.range(12_000).selectExpr(
        "id", "id % 3000 AS project_id", "'Paint' AS name", "timestamp_ntz'2024-01-01 00:00:00' AS start_datetime",
        "timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, cast(1 + id % 3000 % 50 AS int)) AS end_datetime", "cast(null AS timestamp_ntz) AS archived_at",
    )
    catalog = spark.createDataFrame([("Paint", "finish")], "name string, category string")
    start = time.monotonic()
    rows = task_duration_model(tasks, catalog, spark.range(3000)).collect()
    assert time.monotonic() - start < 60
    assert len(rows) == 12_000
    assert sum(abs(r.predicted_hours - r.actual_hours) for r in rows) / len(rows) < 3
