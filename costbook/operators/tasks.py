"""Task names against the configurable catalog of predefined tasks, and their durations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.functions.clock import MICROS_PER_HOUR, hours_from_micros, task_micros
from costbook.functions.money import landed_cost, round_ratio
from costbook.functions.text import material_key, name_key
from costbook.operators.common import active
from costbook.operators.reports import DEFAULT_END, DEFAULT_START, in_range_start


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """The catalog with its matching key. The catalog is a fixed, configured list (tens of rows);
    if two entries share a key, the smallest stored name wins."""
    keyed = catalog.select(name_key("name").alias("key"), F.col("name").alias("catalog_name"), "category")
    one = keyed.groupBy("key").agg(
        F.min_by(F.struct("catalog_name", "category"), F.col("catalog_name")).alias("entry")
    )
    return one.select("key", "entry.catalog_name", "entry.category")


def match_catalog(tasks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Adds catalog_name and category (NULL for custom names): equal after trimming and ignoring case."""
    return tasks.withColumn("key", name_key("name")).join(catalog_keys(catalog), "key", "left").drop("key")


def classify_task_names(tasks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each distinct stored task name (archived included): use count, catalog name, predefined flag."""
    names = tasks.groupBy(F.col("name")).agg(F.count(F.lit(1)).alias("tasks"))
    matched = match_catalog(names, catalog)
    return matched.select(
        F.col("name").alias("task_name"),
        F.col("tasks").cast("long"),
        "catalog_name",
        F.col("catalog_name").isNotNull().alias("is_predefined"),
    )


def predefined_task_durations(
    tasks: DataFrame, catalog: DataFrame, start_date=DEFAULT_START, end_date=DEFAULT_END
) -> DataFrame:
    """Mean hours per catalog entry over active tasks starting in range, spelling variants merged."""
    kept = match_catalog(active(tasks).where(in_range_start(start_date, end_date)), catalog).where(
        F.col("catalog_name").isNotNull()
    )
    agg = kept.groupBy("catalog_name", "category").agg(
        F.count(F.lit(1)).alias("tasks"), F.sum(task_micros().cast("decimal(38,0)")).alias("micros")
    )
    return agg.select(
        "catalog_name",
        "category",
        F.col("tasks").cast("long"),
        round_ratio(F.col("micros"), F.col("tasks") * F.lit(MICROS_PER_HOUR)).alias("avg_hours"),
    ).orderBy(F.col("avg_hours").desc(), "catalog_name")


def approx_task_duration_quantiles(tasks: DataFrame, catalog: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile duration per catalog entry (active tasks).

    Quantile summaries merge across partitions, so a catalog entry used by a
    third of all tasks is summarised without gathering its rows.
    """
    kept = match_catalog(active(tasks), catalog).where(F.col("catalog_name").isNotNull())
    q = F.percentile_approx(hours_from_micros(task_micros()), [0.5, 0.9], accuracy)
    agg = kept.groupBy("catalog_name").agg(F.count(F.lit(1)).alias("tasks"), q.alias("q"))
    return agg.select(
        "catalog_name",
        F.col("tasks").cast("long"),
        F.col("q")[0].alias("p50_hours"),
        F.col("q")[1].alias("p90_hours"),
    )


def material_needs_by_task(tasks: DataFrame, catalog: DataFrame, purchases: DataFrame) -> DataFrame:
    """What a predefined task usually needs: each material's share of tasks, mean quantity and mean landed cost.

    Means are over all active tasks of the catalog entry for which anything was
    bought, so a task that didn't need the material counts as 0. Purchases are
    summed per task and material before they meet the tasks, so that neither a
    much-used entry nor a much-bought material is a hot join key.
    """
    bought = (
        active(purchases)
        .where(F.col("task_id").isNotNull())
        .groupBy("task_id", material_key().alias("material_key"))
        .agg(F.sum("quantity").alias("quantity"), F.sum(landed_cost()).alias("cost"))
    )
    named = match_catalog(active(tasks), catalog).where(F.col("catalog_name").isNotNull())
    needs = bought.join(named.select(F.col("id").alias("task_id"), "catalog_name"), "task_id")
    counted = needs.groupBy("catalog_name").agg(F.count_distinct("task_id").alias("n"))
    sums = needs.groupBy("catalog_name", "material_key").agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("quantity").alias("quantity"), F.sum("cost").alias("cost")
    )
    mean = lambda column: F.coalesce(F.col(column).cast("double"), F.lit(0.0)) / F.col("n")
    return sums.join(counted, "catalog_name").select(
        "catalog_name",
        "material_key",
        "tasks",
        (F.col("tasks") / F.col("n")).alias("share"),
        mean("quantity").alias("avg_quantity"),
        mean("cost").alias("avg_cost"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CATALOG_SQL = """
(SELECT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS key, min(name) AS catalog_name,
        arg_min(category, name) AS category
 FROM task_catalog GROUP BY 1)
"""

CLASSIFY_TASK_NAMES_SQL = f"""
WITH n AS (SELECT name, COUNT(*) AS tasks FROM tasks GROUP BY name), c AS {_CATALOG_SQL}
SELECT n.name AS task_name, n.tasks, c.catalog_name, c.catalog_name IS NOT NULL AS is_predefined
FROM n LEFT JOIN c ON c.key = lower(regexp_replace(n.name, '^\\s+|\\s+$', '', 'g'))
"""

PREDEFINED_TASK_DURATIONS_SQL = f"""
WITH c AS {_CATALOG_SQL}
SELECT c.catalog_name, c.category, COUNT(*) AS tasks,
       (CASE WHEN SUM(epoch_us(t.end_datetime) - epoch_us(t.start_datetime)) < 0 THEN -1 ELSE 1 END) *
       ((2 * abs(SUM(CAST(epoch_us(t.end_datetime) - epoch_us(t.start_datetime) AS HUGEINT))) * 100 + COUNT(*) * 3600000000)
        // (2 * COUNT(*) * 3600000000)) / 100.0 AS avg_hours
FROM tasks t JOIN c ON c.key = lower(regexp_replace(t.name, '^\\s+|\\s+$', '', 'g'))
WHERE t.archived_at IS NULL AND CAST(t.start_datetime AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
GROUP BY c.catalog_name, c.category
"""

MATERIAL_NEEDS_BY_TASK_SQL = f"""
WITH c AS {_CATALOG_SQL},
     b AS (SELECT c.catalog_name, t.id AS task_id, p.quantity, p.unit_cost * p.quantity + p.delivery_cost AS cost,
                  lower(regexp_replace(regexp_replace(p.material_description, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS material_key
           FROM material_purchases p JOIN tasks t ON t.id = p.task_id
           JOIN c ON c.key = lower(regexp_replace(t.name, '^\\s+|\\s+$', '', 'g'))
           WHERE p.archived_at IS NULL AND t.archived_at IS NULL),
     n AS (SELECT catalog_name, COUNT(DISTINCT task_id) AS n FROM b GROUP BY catalog_name)
SELECT catalog_name, material_key, COUNT(DISTINCT task_id) AS tasks, COUNT(DISTINCT task_id) / any_value(n) AS share,
       CAST(SUM(quantity) AS DOUBLE) / any_value(n) AS avg_quantity, COALESCE(CAST(SUM(cost) AS DOUBLE), 0) / any_value(n) AS avg_cost
FROM b JOIN n USING (catalog_name) GROUP BY catalog_name, material_key
"""
