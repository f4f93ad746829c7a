"""Reads the seven cost tables from text files: CSV with a header row, or one JSON object per line.

Files of one table may differ in layout. A CSV file's own header says which
columns it has and in which order; a JSON object has the columns it names.
Columns that are left out take the schema's defaults, and those that are there
keep their NULLs: an unquoted empty CSV field, or a JSON null. A quoted empty
field is an empty text.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costbook.functions.money import purchase_total
from costbook.schema import OPTIONAL_COLUMNS, SCHEMAS, STORED_TABLES, Tables

#: Stands for a quoted empty field while a CSV file is parsed; no text holds this noncharacter.
EMPTY_TEXT = "￿"

#: Columns that are computed from others, whatever a file says.
COMPUTED = {"total_material_cost": purchase_total}

#: What a column holds when a file leaves it out; other optional columns are NULL, the rest is required.
DEFAULTS = {"delivery_cost": 0}


def read_baseline(spark: SparkSession, baseline_dir: str, form: str = "csv") -> Tables:
    """The seven tables from the text files below `<baseline_dir>/<table>`.

    A value that doesn't fit its column's type, a column that the table doesn't
    have and a required one that a file lacks are errors, not silent losses.
    """
    readers = {"csv": _read_csv, "json": _read_json}
    if form not in readers:
        raise ValueError(f"form must be one of {sorted(readers)}")
    return Tables(**{name: readers[form](spark, f"{baseline_dir.rstrip('/')}/{name}", name) for name in STORED_TABLES})


def _default(field: T.StructField) -> Column | None:
    if field.name in OPTIONAL_COLUMNS:
        return F.lit(DEFAULTS.get(field.name)).cast(field.dataType)
    return None


def _typed(table: str, field: T.StructField, text: Column) -> Column:
    """The text as the column's type; text that can't be read as such stops the job."""
    if isinstance(field.dataType, T.StringType):
        return text
    text = text.cast("string")
    value = text.try_cast(field.dataType)
    message = F.concat(F.lit(f"{table}.{field.name} can't be {field.dataType.simpleString()}: "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(message).cast(field.dataType)).otherwise(value)


def _with_computed(rows: DataFrame, table: str) -> DataFrame:
    names = SCHEMAS[table].names
    return rows.withColumns({c: value() for c, value in COMPUTED.items() if c in names}).select(names)


def _layouts(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files of a folder by their first line. Few layouts are expected, and no more names than files."""
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"),
    )
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "row").alias("header"))
    return {r.header: r.files for r in first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()}


def header_columns(table: str, header: str) -> list[str]:
    """The columns that a header line names, checked against the table's."""
    columns = [c.strip() for c in next(csv.reader([header.removeprefix("﻿")]))]
    known = SCHEMAS[table].names
    unknown = sorted(set(columns) - set(known))
    missing = [f.name for f in SCHEMAS[table] if f.name not in columns and f.name not in COMPUTED and f.name not in OPTIONAL_COLUMNS]
    if unknown or missing or len(set(columns)) < len(columns):
        raise ValueError(f"A file of {table} has the header {header!r}: unknown columns {unknown}, missing {missing}, or one named twice.")
    return columns


def _read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    layouts = _layouts(spark, path)
    parts = []
    for header, files in sorted(layouts.items()):
        columns = header_columns(table, header)
        rows = (
            spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
            .option("recursiveFileLookup", True)
            .option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("emptyValue", EMPTY_TEXT)
            .option("mode", "FAILFAST")
            .csv(path)
        )
        if len(layouts) > 1:
            # A condition on the path skips the other files when the scan is planned.
            rows = rows.where(F.col("_metadata.file_path").isin(files))
        values = {}
        for field in SCHEMAS[table]:
            if field.name in columns:
                text = F.when(F.col(field.name) == EMPTY_TEXT, F.lit("")).otherwise(F.col(field.name))
                values[field.name] = _typed(table, field, text)
            elif field.name not in COMPUTED:
                values[field.name] = _default(field)
        parts.append(_with_computed(rows.select(*[v.alias(c) for c, v in values.items()]), table))
    out = parts[0] if parts else spark.createDataFrame([], SCHEMAS[table])
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _read_json(spark: SparkSession, path: str, table: str) -> DataFrame:
    schema = SCHEMAS[table]
    lines = spark.read.option("recursiveFileLookup", True).text(path).where(F.trim("value") != "")
    # Decimals are parsed as such: as text they would come from a binary fraction.
    parsed = T.StructType([f if isinstance(f.dataType, T.DecimalType) else T.StructField(f.name, T.StringType()) for f in schema])
    keys = F.coalesce(F.json_object_keys("value"), F.array())
    rows = lines.select("value", keys.alias("keys"), F.from_json("value", parsed, {"mode": "FAILFAST"}).alias("fields"))
    unknown = F.array_except("keys", F.array(*[F.lit(c) for c in schema.names]))
    values = {}
    for field in schema:
        if field.name in COMPUTED:
            continue
        default = _default(field)
        if default is None:
            default = F.raise_error(F.concat(F.lit(f"A line of {table} lacks {field.name}: "), "value")).cast(field.dataType)
        value = F.when(F.array_contains("keys", field.name), _typed(table, field, F.col("fields")[field.name])).otherwise(default)
        values[field.name] = F.when(F.size(unknown) > 0, F.raise_error(F.concat(F.lit(f"A line of {table} has unknown fields: "), "value")).cast(field.dataType)).otherwise(value)
    return _with_computed(rows.select(*[v.alias(c) for c, v in values.items()]), table)
