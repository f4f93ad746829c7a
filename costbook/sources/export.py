"""Sinks: CSV reports, JSON pages and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from costbook.session import ensure_checkpoint_dir


def in_one_task(df: DataFrame) -> DataFrame:
    """The rows of `df` in their order, in one partition, for a sink that must be one file.

    They are first computed and sorted by as many tasks as they have partitions,
    and stored. The one task then only copies them, a row at a time.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint().coalesce(1)


def write_csv_report(df: DataFrame, path: str, one_file: bool = True) -> None:
    """Writes a report as CSV with a header row, keeping the report's order.

    With `one_file` off, the sorted ranges become numbered files that each have
    the header, and no task writes more than its range.

    NULL is an empty field; text holding a comma, quote or newline is quoted
    with its double quotes doubled. The sort runs distributed (range
    partitions); only the final concatenation into one file is a single task,
    which preserves the partitions' order and holds none of them.
    """
    (
        (in_one_task(df) if one_file else df)
        .write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", False)
        .option("lineSep", "\n")
        .csv(path)
    )


def write_json_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Writes rows as JSON objects, one per line, keeping NULL fields and nested arrays."""
    writer = df.write.mode("errorifexists").option("ignoreNullFields", False)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)
