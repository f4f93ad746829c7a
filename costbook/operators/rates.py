"""Pay rates over time, rebuilt from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.operators.paging import with_positions, with_running_totals
from costbook.operators.validation import validate
from costbook.schema import Tables

RATES = ("hourly_rate", "daily_rate")


def laborer_rate_history(tables: Tables, parsed: DataFrame, received: DataFrame) -> DataFrame:
    """laborer_id, seq, valid_from, valid_to and both rates, one row per period.

    `parsed` are decoded change requests, one row per seq, and `received` their
    (seq, received_at). A laborer's rates are those of the highest seq received
    so far; before any, the stored ones, whose row has no seq and no start.
    Hence a change is in force only if no higher seq was there already: its seq
    is the largest so far in order of arrival. The periods of a laborer with
    very many changes are found in several tasks.
    """
    updates = parsed.where((F.col("resource") == "laborers") & (F.col("action") == "update"))
    checked = validate(updates, "laborers", {name: df.select("id").distinct() for name, df in tables.items()})
    arrival = received.groupBy("seq").agg(F.min("received_at").alias("received_at"))
    accepted = checked.where(F.col("error").isNull()).select(F.col("target_id").alias("laborer_id"), "seq", *RATES).join(arrival, "seq")
    # Of changes received at one moment the highest seq comes first, so the others are superseded at once.
    ordered = accepted.withColumn("at", F.struct("received_at", (-F.col("seq")).alias("newest")))
    in_force = with_running_totals(ordered, {"highest": "seq"}, "at", ["laborer_id"], largest=True).where("seq = highest")
    changes = with_positions(in_force.drop("highest"), "at", ["laborer_id"])
    periods = changes.select("laborer_id", "seq", F.col("received_at").alias("valid_from"), *RATES, "position").unionByName(
        tables.laborers.select(
            F.col("id").alias("laborer_id"),
            F.lit(None).cast("long").alias("seq"),
            F.lit(None).cast("timestamp_ntz").alias("valid_from"),
            *RATES,
            F.lit(0).cast("long").alias("position"),
        )
    )
    following = changes.select("laborer_id", (F.col("position") - 1).alias("position"), F.col("received_at").alias("valid_to"))
    return periods.join(following, ["laborer_id", "position"], "left").select("laborer_id", "seq", "valid_from", "valid_to", *RATES)
