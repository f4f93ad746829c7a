"""Batch validation of create and update requests.

Each request gets the first failing check's message, in a fixed order of
checks, or NULL when accepted. Field checks are Spark
expressions over the decoded (type, text) fields (`check_fields`); the parent and
target checks that follow are joins against id sets. Accepted requests also carry their typed row
values, ready to be appended or applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.functions.clock import TIME_PATTERN, seconds_of_day
from costbook.functions.text import is_blank, strip_space
from costbook.schema import RESOURCE_TABLES
from costbook.sources.requests import field, field_text, field_type

DEFAULT_AS_OF_DATE = "2026-07-01"

DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

NOT_FOUND = "Not found."

# Parent keys per resource and the tables they name, in the order they are checked.
PARENTS = {
    "tasks": {"project_id": "projects"},
    "material_purchases": {"project_id": "projects", "vendor_id": "material_vendors", "task_id": "tasks"},
    "work_sessions": {"project_id": "projects", "task_id": "tasks"},
}

# Required fields per resource, in the order they are reported.
REQUIRED = {
    "projects": ["name"],
    "tasks": ["project_id", "name", "start_datetime", "end_datetime"],
    "vendors": ["name"],
    "laborers": ["name"],
    "material_purchases": ["project_id", "vendor_id", "material_description", "unit_cost", "quantity", "purchase_date"],
    "work_sessions": ["project_id", "task_id", "work_date", "entries"],
}
PURCHASE_UPDATE_REQUIRED = [
    "project_id", "task_id", "vendor_id", "material_description", "unit_cost", "quantity", "purchase_date",
]


# ---------------------------------------------------------------- field predicates


def missing(name: str, decoded: str = "decoded") -> Column:
    """Absent, JSON null, or a string blank after trimming; 0 and [] are present."""
    t = field_type(name, decoded)
    return field(name, decoded).isNull() | (t == "null") | ((t == "string") & is_blank(field_text(name, decoded)))


def missing_message(names: list[str] | Column, decoded: str = "decoded") -> Column:
    listed = F.concat_ws(", ", *[F.when(missing(n, decoded), F.lit(n)) for n in names])
    return F.when(listed != "", F.concat(F.lit("Missing required fields: "), listed, F.lit(".")))


def truthy(name: str) -> Column:
    """Python truthiness of a JSON value: false for null, '', 0, false, [] and {}."""
    t, v = field_type(name), field_text(name)
    return (
        F.when(field(name).isNull() | (t == "null"), F.lit(False))
        .when(t == "string", v != "")
        .when(t == "number", (v.try_cast("double") != 0) | v.try_cast("double").isNull())
        .when(t == "bool", v == "true")
        .when(t == "array", v != "[]")
        .when(t == "object", v != "{}")
        .otherwise(F.lit(False))
    )


def given(name: str) -> Column:
    """Whether a value other than null and the empty string was sent."""
    t = field_type(name)
    return F.coalesce((t != "null") & ~((t == "string") & (field_text(name) == "")), F.lit(False))


def date_value(name: str) -> Column:
    """The field as a DATE when it is a string YYYY-MM-DD naming a real date, else NULL."""
    v = field_text(name)
    return F.when((field_type(name) == "string") & v.rlike(DATE_RE), v.try_cast("date"))


def datetime_value(name: str) -> Column:
    """YYYY-MM-DD HH:MM[:SS] with a space or T, no zone, as TIMESTAMP_NTZ; else NULL."""
    v = field_text(name)
    return F.when(
        (field_type(name) == "string") & v.rlike(DATETIME_RE),
        F.regexp_replace(v, "T", " ").try_cast("timestamp_ntz"),
    )


def number_text(name: str, decoded: str = "decoded") -> Column:
    """Text of a finite number given as a JSON number or a numeric string; NULL otherwise."""
    t, v = field_type(name, decoded), field_text(name, decoded)
    trimmed = strip_space(v)
    candidate = F.when(t == "number", v).when((t == "string") & trimmed.rlike(NUMBER_RE), trimmed)
    as_double = candidate.try_cast("double")
    finite = as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) != F.lit(float("inf")))
    return F.when(finite, candidate)


def money_value(text: Column) -> Column:
    """A number text as DECIMAL(18,4), rounded half away from zero."""
    return text.try_cast("decimal(18,4)")


def id_value(name: str, decoded: str = "decoded") -> Column:
    """An integral JSON number or numeric string as BIGINT (how the database matches keys); else NULL."""
    t, v = field_type(name, decoded), field_text(name, decoded)
    dec = F.when(t.isin("number", "string"), strip_space(v).try_cast("decimal(38,6)"))
    return F.when(dec == F.floor(dec), dec.try_cast("bigint"))


def with_numbers(df: DataFrame, names: list[str]) -> DataFrame:
    """Adds `_num_<name>`: the field's finite-number text (computed once, used by several rules)."""
    return df.withColumns({f"_num_{n}": number_text(n) for n in names})


def number_rules(names: list[str], required_present: dict[str, Column] | None = None) -> list[tuple[Column, Column]]:
    """(failure, message) pairs: each field must be a finite number, then non-negative.

    Needs the `_num_<name>` columns of `with_numbers`."""
    rules = []
    for n in names:
        text = F.col(f"_num_{n}")
        checked = required_present.get(n, F.lit(True)) if required_present else F.lit(True)
        rules.append((checked & text.isNull(), F.lit(f"{n} must be a number.")))
        rules.append((checked & (text.try_cast("double") < 0), F.lit(f"{n} must be non-negative.")))
    return rules


def first_failure(rules: list[tuple[Column, Column]]) -> Column:
    """The message of the first rule whose failure condition is true (NULL conditions pass)."""
    out = F.lit(None).cast("string")
    for cond, message in reversed(rules):
        out = F.when(F.coalesce(cond, F.lit(False)), message).otherwise(out)
    return out


def _lifetimes(ids: DataFrame) -> DataFrame:
    """id, born, dies: a row is visible to requests with born < seq <= dies.

    `ids` has column id and optionally since_seq (the seq that created the row,
    NULL for stored rows) and until_seq (the seq that deleted it, NULL if never).
    Ids are never reused, so each id has a single lifetime. Input that already
    has born/dies columns is returned as it is.
    """
    if {"born", "dies"} <= set(ids.columns):
        return ids.select("id", "born", "dies")
    since = F.col("since_seq") if "since_seq" in ids.columns else F.lit(None).cast("long")
    until = F.col("until_seq") if "until_seq" in ids.columns else F.lit(None).cast("long")
    return ids.select(
        "id",
        F.coalesce(since, F.lit(-1).cast("long")).alias("born"),
        F.coalesce(until, F.lit(2**62).cast("long")).alias("dies"),
    ).groupBy("id").agg(F.min("born").alias("born"), F.max("dies").alias("dies"))


def _existing(df: DataFrame, value: Column, ids: DataFrame, flag: str) -> DataFrame:
    """Adds `flag`: whether `value` names a row of `ids` alive at the request's seq (NULL value -> NULL)."""
    life = _lifetimes(ids).select(
        F.col("id").alias(f"_{flag}_id"), F.col("born").alias(f"_{flag}_born"), F.col("dies").alias(f"_{flag}_dies")
    )
    joined = df.withColumn(f"_{flag}_v", value).join(life, F.col(f"_{flag}_v") == F.col(f"_{flag}_id"), "left")
    # A row deleted by request d is gone for every later request; d itself still finds it.
    hit = F.col(f"_{flag}_id").isNotNull() & (F.col(f"_{flag}_born") < F.col("seq")) & (F.col("seq") <= F.col(f"_{flag}_dies"))
    return joined.withColumn(
        flag, F.when(F.col(f"_{flag}_v").isNull(), F.lit(None).cast("boolean")).otherwise(hit)
    ).drop(f"_{flag}_v", f"_{flag}_id", f"_{flag}_born", f"_{flag}_dies")


def _target_found(df: DataFrame, ids: DataFrame) -> DataFrame:
    return _existing(df, F.col("target_id"), ids, "_target_found")


def parent_missing(name: str) -> Column:
    return F.lit(f"{name} does not exist.")


def _finish(df: DataFrame, field_error: Column, typed: list[Column]) -> DataFrame:
    return df.select("seq", "resource", "action", "target_id", F.coalesce("error", field_error).alias("error"), *typed)


# ---------------------------------------------------------------- per resource


def _check_projects(requests: DataFrame) -> DataFrame:
    """Project create/update requests: name; optional dates; end on or after start."""
    start, end = F.col("_start"), F.col("_end")
    requests = requests.withColumns({"_start": date_value("start_date"), "_end": date_value("end_date")})
    rules = [
        (missing("name"), missing_message(REQUIRED["projects"])),
        (given("start_date") & start.isNull(), F.lit("start_date must be YYYY-MM-DD.")),
        (given("end_date") & end.isNull(), F.lit("end_date must be YYYY-MM-DD.")),
        (given("start_date") & given("end_date") & (end < start), F.lit("end_date must be on or after start_date.")),
    ]
    typed = [
        strip_space(field_text("name")).alias("name"),
        F.when(field_type("description") == "string", field_text("description"))
        .when(field_type("description").isin("number", "bool", "array", "object"), field_text("description"))
        .alias("description"),
        F.when(given("start_date"), start).alias("start_date"),
        F.when(given("end_date"), end).alias("end_date"),
    ]
    return _finish(requests, first_failure(rules), typed)


def _check_tasks(requests: DataFrame) -> DataFrame:
    """Task create/update requests: required fields, ISO datetimes, end after start."""
    start, end = F.col("_start"), F.col("_end")
    requests = requests.withColumns({"_start": datetime_value("start_datetime"), "_end": datetime_value("end_datetime")})
    rules = [
        (F.lit(True), missing_message(REQUIRED["tasks"])),
        (start.isNull(), F.lit("start_datetime must be ISO datetime (YYYY-MM-DD HH:MM).")),
        (end.isNull(), F.lit("end_datetime must be ISO datetime (YYYY-MM-DD HH:MM).")),
        (end <= start, F.lit("end_datetime must be after start_datetime.")),
    ]
    typed = [
        id_value("project_id").alias("project_id"),
        strip_space(field_text("name")).alias("name"),
        start.alias("start_datetime"),
        end.alias("end_datetime"),
    ]
    return _finish(requests, _missing_first(rules), typed)


def _missing_first(rules: list[tuple[Column, Column]]) -> Column:
    """Like first_failure, where the first rule's message is NULL when nothing is missing."""
    return F.coalesce(rules[0][1], first_failure(rules[1:]))


def _check_vendors(requests: DataFrame) -> DataFrame:
    """Vendor create/update requests: a non-blank name."""
    rules = [(missing("name"), missing_message(REQUIRED["vendors"]))]
    return _finish(requests, first_failure(rules), [strip_space(field_text("name")).alias("name")])


def _check_laborers(requests: DataFrame) -> DataFrame:
    """Laborer create/update requests: name; at least one rate; rates finite and non-negative."""
    def absent(n: str) -> Column:
        return field(n).isNull() | (field_type(n) == "null")

    rules = [
        (missing("name"), missing_message(REQUIRED["laborers"])),
        (absent("hourly_rate") & absent("daily_rate"), F.lit("Provide hourly_rate or daily_rate.")),
    ]
    rules += number_rules(["hourly_rate", "daily_rate"], {"hourly_rate": ~absent("hourly_rate"), "daily_rate": ~absent("daily_rate")})
    typed = [
        strip_space(field_text("name")).alias("name"),
        money_value(F.col("_num_hourly_rate")).alias("hourly_rate"),
        money_value(F.col("_num_daily_rate")).alias("daily_rate"),
    ]
    return _finish(with_numbers(requests, ["hourly_rate", "daily_rate"]), first_failure(rules), typed)


def _check_purchases(requests: DataFrame, as_of_date: str) -> DataFrame:
    """Purchase create/update requests: required fields, numbers, date not after as_of."""
    required = F.when(
        F.col("action") == "update", missing_message(PURCHASE_UPDATE_REQUIRED)
    ).otherwise(missing_message(REQUIRED["material_purchases"]))
    delivery_given = field("delivery_cost").isNotNull()
    purchase_date = F.col("_purchase_date")
    rules = [(F.lit(True), required)]
    rules += number_rules(["unit_cost", "quantity"])
    rules += number_rules(["delivery_cost"], {"delivery_cost": delivery_given})
    rules += [
        (purchase_date.isNull(), F.lit("purchase_date must be YYYY-MM-DD.")),
        (purchase_date > F.lit(as_of_date).cast("date"), F.lit("purchase_date cannot be in the future.")),
    ]
    task_given = ~(field("task_id").isNull() | (field_type("task_id") == "null"))
    prepared = with_numbers(requests, ["unit_cost", "quantity", "delivery_cost"]).withColumn(
        "_purchase_date", date_value("purchase_date")
    )
    unit = money_value(F.col("_num_unit_cost"))
    qty = money_value(F.col("_num_quantity"))
    typed = [
        id_value("project_id").alias("project_id"),
        F.when(task_given, id_value("task_id")).alias("task_id"),
        id_value("vendor_id").alias("vendor_id"),
        field_text("material_description").alias("material_description"),
        unit.alias("unit_cost"),
        qty.alias("quantity"),
        (unit * qty).cast("decimal(37,8)").alias("total_material_cost"),
        F.when(delivery_given, money_value(F.col("_num_delivery_cost"))).otherwise(F.lit(0).cast("decimal(18,4)")).alias(
            "delivery_cost"
        ),
        purchase_date.alias("purchase_date"),
        task_given.alias("task_given"),
    ]
    return _finish(prepared, _missing_first(rules), typed)


ENTRY_FIELDS = ("laborer_id", "clock_in_time", "clock_out_time")


def _entry_error(e: Column, i: Column) -> Column:
    """The first problem of one entry (a typed field map, NULL when not an object)."""
    position = (i + 1).cast("string")

    def required(name: str) -> Column:
        f = e[name]
        return f.isNull() | (f["t"] == "null") | ((f["t"] == "string") & (f["v"] == ""))

    def bad_time(name: str) -> Column:
        f = e[name]
        return ~((f["t"] == "string") & f["v"].rlike(TIME_PATTERN))

    checks = [(e.isNull(), F.lit("entries must contain objects."))]
    checks += [
        (required(n), F.concat(F.lit("Entry "), position, F.lit(f": {n} is required."))) for n in ENTRY_FIELDS
    ]
    checks += [
        (bad_time("clock_in_time"), F.lit("clock_in_time must be HH:MM or HH:MM:SS.")),
        (bad_time("clock_out_time"), F.lit("clock_out_time must be HH:MM or HH:MM:SS.")),
        (
            ~(seconds_of_day(e["clock_out_time"]["v"]) > seconds_of_day(e["clock_in_time"]["v"])),
            F.lit("clock_out_time must be after clock_in_time."),
        ),
    ]
    return first_failure(checks)


def _check_sessions(requests: DataFrame) -> DataFrame:
    """Work session create/update requests with nested entries; one bad entry rejects the session."""
    entries = F.col("decoded.entries")
    is_list = field_type("entries") == "array"
    requests = requests.withColumns({
        "_entry_error": F.try_element_at(F.array_compact(F.transform(entries, _entry_error)), F.lit(1)),
        "_work_date": date_value("work_date"),
    })
    entry_error = F.col("_entry_error")
    rules = [
        (F.lit(True), missing_message(REQUIRED["work_sessions"])),
        (F.col("_work_date").isNull(), F.lit("work_date must be YYYY-MM-DD.")),
        (~is_list | (F.size(entries) == 0), F.lit("entries must be a non-empty list.")),
        (entry_error.isNotNull(), entry_error),
    ]
    typed = [
        id_value("project_id").alias("project_id"),
        id_value("task_id").alias("task_id"),
        F.col("_work_date").alias("work_date"),
        F.when(
            is_list,
            F.transform(
                entries,
                lambda e: F.struct(
                    _entry_id_value(e).alias("laborer_id"),
                    e["clock_in_time"]["v"].alias("clock_in_time"),
                    e["clock_out_time"]["v"].alias("clock_out_time"),
                ),
            ),
        ).alias("entries"),
    ]
    return _finish(requests, _missing_first(rules), typed)


def _entry_id_value(e: Column) -> Column:
    f = e["laborer_id"]
    dec = F.when(f["t"].isin("number", "string"), F.trim(f["v"]).try_cast("decimal(38,6)"))
    return F.when(dec == F.floor(dec), dec.try_cast("bigint"))


RESOURCES = ("projects", "tasks", "vendors", "laborers", "material_purchases", "work_sessions")


def check_fields(parsed: DataFrame, resource: str, as_of_date: str = DEFAULT_AS_OF_DATE) -> DataFrame:
    """The create and update requests of one resource with their typed row values and the first error that their own fields show.

    Purchases also have `task_given`: whether they name a task, valid or not.
    """
    reqs = parsed.where((F.col("resource") == resource) & F.col("action").isin("create", "update"))
    if resource == "material_purchases":
        return _check_purchases(reqs, as_of_date)
    checks = {
        "projects": _check_projects,
        "tasks": _check_tasks,
        "vendors": _check_vendors,
        "laborers": _check_laborers,
        "work_sessions": _check_sessions,
    }
    if resource not in checks:
        raise ValueError(f"unknown resource {resource!r}")
    return checks[resource](reqs)


def validate(parsed: DataFrame, resource: str, ids: dict[str, DataFrame], as_of_date: str = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Validates the create and update requests of one resource against id sets of the tables.

    `ids` maps a table name to a DataFrame with column `id` (the rows that exist).
    """
    df = check_fields(parsed, resource, as_of_date)
    typed = [c for c in df.columns if c not in ("seq", "resource", "action", "target_id", "error", "task_given")]
    rules = []
    for name, table in PARENTS.get(resource, {}).items():
        df = _existing(df, F.col(name), ids[table], f"_{name}_ok")
        needed = F.col("task_given") if name == "task_id" and "task_given" in df.columns else F.lit(True)
        rules.append((needed & ~F.coalesce(F.col(f"_{name}_ok"), F.lit(False)), parent_missing(name)))
    df = _target_found(df, ids[RESOURCE_TABLES[resource]])
    if resource == "work_sessions":
        # Every laborer that an entry names must exist.
        laborers = df.select("seq", F.explode("entries.laborer_id").alias("laborer_id"))
        known = _lifetimes(ids["laborers"]).withColumnRenamed("id", "laborer_id")
        alive = F.col("born").isNotNull() & (F.col("born") < F.col("seq")) & (F.col("seq") <= F.col("dies"))
        bad = laborers.join(known, "laborer_id", "left").groupBy("seq").agg(F.bool_or(~alive).alias("_laborer_missing"))
        df = df.join(bad, "seq", "left")
        rules.append((F.col("_laborer_missing"), parent_missing("laborer_id")))
    not_found = (F.col("action") == "update") & ~F.coalesce(F.col("_target_found"), F.lit(False))
    error = F.coalesce("error", first_failure(rules), F.when(not_found, F.lit(NOT_FOUND)))
    return df.select("seq", "resource", "action", "target_id", error.alias("error"), *typed)
