"""Bringing old table layouts up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.operators.paging import with_positions


def add_archive_column(df: DataFrame) -> DataFrame:
    """Adds an all-NULL `archived_at` (timestamp_ntz) where it is missing; otherwise unchanged."""
    if "archived_at" in df.columns:
        return df
    return df.withColumn("archived_at", F.lit(None).cast("timestamp_ntz"))


def split_legacy_sessions(legacy: DataFrame) -> DataFrame:
    """One session header (same id) and one entry per old one-row-per-shift session.

    Entry ids are the row's rank by id over the whole input, from 1; rows
    sharing laborer, task and day are not merged and times are not checked.
    """
    rows = add_archive_column(legacy)
    ranked = with_positions(rows, "id", position_col="entry_id")
    return ranked.select(
        F.col("id").alias("session_id"),
        "project_id",
        "task_id",
        "work_date",
        "archived_at",
        "entry_id",
        "laborer_id",
        "clock_in_time",
        "clock_out_time",
    )


def session_tables(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(work_sessions, work_session_entries) from the split rows."""
    sessions = split.select(F.col("session_id").alias("id"), "project_id", "task_id", "work_date", "archived_at")
    entries = split.select(
        F.col("entry_id").alias("id"),
        F.col("session_id").alias("work_session_id"),
        "laborer_id",
        "clock_in_time",
        "clock_out_time",
    )
    return sessions, entries
