"""Tests the estimation method on past projects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.functions.money import purchase_total, round_ratio, to_units
from costbook.operators.common import active
from costbook.operators.paging import with_running_totals


def material_estimate_backtest(purchases: DataFrame) -> DataFrame:
    """Per project what it bought, priced at the mean costs known before it began, beside what it paid.

    A project begins with its first purchase. The mean of a description is that
    of all earlier purchases of it, by any project. Means come from running
    sums per description: projects ask at their first day, and what the sums
    hold there is what was known. So no purchase meets another one, and a
    description with a third of all purchases is spread over the sort's ranges.
    """
    live = active(purchases)
    needs = live.groupBy("project_id", "material_description").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("quantity").alias("quantity"),
        F.sum(purchase_total()).alias("paid"),
        F.min("purchase_date").alias("first_date"),
    )
    begins = needs.groupBy("project_id").agg(F.min("first_date").alias("cutoff"))
    needs = needs.join(begins, "project_id")

    zero = F.lit(0).cast("long")
    prices = live.groupBy("material_description", F.col("purchase_date").alias("day")).agg(
        F.sum("unit_cost").cast("decimal(38,4)").alias("cost"), F.count("unit_cost").alias("n"), F.lit(1).alias("priced")
    )
    # A question sorts before the prices of its day, so it sees earlier days only.
    questions = needs.select("material_description", F.col("cutoff").alias("day"), zero.cast("decimal(38,4)").alias("cost"), zero.alias("n"), F.lit(0).alias("priced")).distinct()
    events = prices.unionByName(questions).withColumn("at", F.struct("day", "priced"))
    known = with_running_totals(events, {"known_cost": "cost", "known_n": "n"}, "at", ["material_description"]).where("priced = 0 AND known_n > 0")
    mean = round_ratio(to_units(F.col("known_cost"), 4), F.col("known_n") * F.lit(10_000)).cast("decimal(20,2)")
    known = known.select("material_description", F.col("day").alias("cutoff"), mean.alias("mean"))

    priced = needs.join(known, ["material_description", "cutoff"], "left")
    has_mean = F.col("mean").isNotNull()
    totals = priced.groupBy("project_id", "cutoff").agg(
        F.sum("purchases").alias("purchases"),
        F.sum(F.when(has_mean, F.col("purchases")).otherwise(0)).alias("priced_purchases"),
        F.sum(F.col("quantity").cast("decimal(24,4)") * F.col("mean").cast("decimal(14,2)")).cast("double").alias("estimated_cost"),
        F.sum(F.when(has_mean, F.col("paid"))).cast("double").alias("actual_cost"),
    )
    ratio = F.when(F.col("actual_cost") != 0, F.col("estimated_cost") / F.col("actual_cost") - 1)
    return totals.withColumn("error_ratio", ratio)


MATERIAL_ESTIMATE_BACKTEST_SQL = """
WITH live AS (SELECT * FROM material_purchases WHERE archived_at IS NULL),
begins AS (SELECT project_id, min(purchase_date) AS cutoff FROM live GROUP BY project_id),
asked AS (SELECT DISTINCT material_description, cutoff FROM live JOIN begins USING (project_id)),
known AS (
    SELECT a.material_description, a.cutoff, sum(p.unit_cost) AS cost, count(*) AS n
    FROM asked a JOIN live p ON p.material_description = a.material_description AND p.purchase_date < a.cutoff
    GROUP BY ALL
),
means AS (SELECT material_description, cutoff, floor((CAST(cost AS DECIMAL(38,4)) * 200 + n) / (2 * n)) / 100 AS mean FROM known),
priced AS (
    SELECT project_id, b.cutoff, quantity, CAST(unit_cost AS DECIMAL(19,4)) * quantity AS paid, mean
    FROM live JOIN begins b USING (project_id) LEFT JOIN means m ON m.material_description = live.material_description AND m.cutoff = b.cutoff
),
totals AS (
    SELECT project_id, cutoff, count(*) AS purchases, count(mean) AS priced_purchases,
           CAST(sum(quantity * mean) AS DOUBLE) AS estimated_cost, CAST(sum(paid) FILTER (mean IS NOT NULL) AS DOUBLE) AS actual_cost
    FROM priced GROUP BY ALL
)
SELECT *, CASE WHEN actual_cost <> 0 THEN estimated_cost / actual_cost - 1 END AS error_ratio FROM totals
"""
