"""Small building blocks shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.functions.clock import entry_pay_units, entry_seconds


def active(df: DataFrame) -> DataFrame:
    """Rows not archived."""
    return df.where(F.col("archived_at").isNull())


def as_date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def as_timestamp(value: str | dt.datetime) -> Column:
    """A wall-clock moment without zone; text is parsed without consulting the session time zone."""
    ts = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def in_range(column: str, start: str | dt.date | None, end: str | dt.date | None) -> Column:
    """Inclusive date range; a missing bound is open. Plain comparisons push down to Parquet."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= as_date(start))
    if end is not None:
        cond = cond & (F.col(column) <= as_date(end))
    return cond


def session_entries(entries: DataFrame, sessions: DataFrame) -> DataFrame:
    """Entries joined to their (already filtered) sessions, with worked seconds.

    Sessions are unique by id and hold few entries each, so this equi-join has
    no hot key; Spark picks sort-merge or, for a small side, broadcast-hash.
    """
    s = sessions.select(
        F.col("id").alias("work_session_id"),
        F.col("project_id"),
        F.col("task_id"),
        F.col("work_date"),
    )
    e = entries.select(
        F.col("id").alias("entry_id"),
        "work_session_id",
        "laborer_id",
        entry_seconds().alias("seconds"),
    )
    return e.join(s, "work_session_id", "inner")


def labor_by(entries: DataFrame, laborers: DataFrame, keys: list[str]) -> DataFrame:
    """Labor totals per `keys`, pre-aggregated per (keys, laborer) before meeting laborer rates.

    Pay depends only on the laborer's rates and the entry's hours, so the sum of
    pay of a laborer's entries is rate x summed hours (or daily rate x entries).
    Aggregating first shrinks the fact side to one row per (key, laborer) before
    the join, so a laborer with a third of all entries is not a hot join key.
    Returns keys + entries, seconds (NULL when no readable hours), pay_units
    (pay x 3600, exact; NULL when every pay is NULL), daily_entries, rated.
    Laborers not in `laborers` are dropped (inner join).
    """
    per_laborer = entries.groupBy(*keys, "laborer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("seconds").alias("secs"),
    )
    rates = laborers.select(F.col("id").alias("laborer_id"), "hourly_rate", "daily_rate")
    priced = per_laborer.join(rates, "laborer_id", "inner").select(
        *keys,
        "n",
        "secs",
        entry_pay_units(F.col("secs"), "hourly_rate", "daily_rate").alias("pay_units_hourly"),
        F.when(F.col("hourly_rate").isNull() & F.col("daily_rate").isNotNull(), F.col("n")).otherwise(F.lit(0)).alias(
            "daily_entries"
        ),
        (F.col("hourly_rate").isNotNull() | F.col("daily_rate").isNotNull()).alias("rated"),
        F.col("daily_rate"),
        F.col("hourly_rate"),
    )
    # entry_pay_units on the summed seconds prices the hourly case; the daily
    # case is paid once per entry, so scale by the entry count.
    pay = (
        F.when(F.col("hourly_rate").isNotNull(), F.col("pay_units_hourly"))
        .when(F.col("daily_rate").isNotNull(), (F.col("daily_rate") * F.lit(3600) * F.col("n")).cast("decimal(38,4)"))
        .otherwise(F.lit(0).cast("decimal(38,4)"))
    )
    return priced.groupBy(*keys).agg(
        F.sum("n").alias("entries"),
        F.sum("secs").alias("seconds"),
        F.sum(pay).alias("pay_units"),
        F.sum("daily_entries").alias("daily_entries"),
        F.bool_or("rated").alias("rated"),
    )
