"""Splits the stored tables into rows that keep every rule and link, and the rest with its reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.operators.quality import rules_broken
from costbook.schema import FOREIGN_KEYS, STORED_TABLES, Tables
from costbook.session import cut_lineage


def with_reasons(tables: Tables) -> dict[str, DataFrame]:
    """Every stored row with `reasons`, sorted and empty for a clean row.

    A reason is a broken rule, 'orphan:<column>' for a key that names no row, or
    'parent:<column>' for one that names a row with reasons. Parents are judged
    before their children, so one pass reaches the last child. Links are judged
    per distinct key: a project with a third of all purchases is one key. Repeated
    ids and faulty keys are written first: joins then know how few they are and
    needn't shuffle whole rows.
    """
    judged: dict[str, DataFrame] = {}
    for name in STORED_TABLES:
        stored = tables.get(name)
        repeated = cut_lineage(stored.groupBy(F.col("id").alias("_id")).count().where("count > 1").select("_id", F.lit("duplicate_id").alias("_repeated")))
        rows = stored.join(repeated, F.col("id").eqNullSafe(F.col("_id")), "left").drop("_id")
        faults = ["_repeated"]
        for child, column, parent in FOREIGN_KEYS:
            if child != name:
                continue
            parents = judged[parent].groupBy(F.col("id").alias("_id")).agg(F.bool_or(F.size("reasons") > 0).alias("_bad"))
            keys = stored.select(F.col(column).alias("_key")).where("_key IS NOT NULL").distinct()
            fault = F.when(F.col("_id").isNull(), F.lit(f"orphan:{column}")).when(F.col("_bad"), F.lit(f"parent:{column}"))
            faulty = cut_lineage(keys.join(parents, F.col("_key") == F.col("_id"), "left").select("_key", fault.alias(f"_{column}")).where(F.col(f"_{column}").isNotNull()))
            rows = rows.join(faulty, F.col(column) == F.col("_key"), "left").drop("_key")
            faults.append(f"_{column}")
        reasons = F.concat(rules_broken(name), F.array_compact(F.array(*faults)))
        judged[name] = cut_lineage(rows.select(*stored.columns, F.array_sort(F.array_distinct(reasons)).alias("reasons")))
    return judged


def clean_tables(judged: dict[str, DataFrame]) -> Tables:
    """The rows without reasons, unchanged."""
    return Tables(**{name: rows.where(F.size("reasons") == 0).drop("reasons") for name, rows in judged.items()})


def quarantined(judged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The other rows with all their columns and reasons."""
    return {name: rows.where(F.size("reasons") > 0) for name, rows in judged.items()}
