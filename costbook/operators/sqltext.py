"""SQL fragments (DuckDB dialect) used to state what the reports return.

They compose the reference SQL constants kept beside each operator; tests run
those statements over the same Parquet tables and compare results.
"""

from __future__ import annotations

_TIME_RE = "'([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?'"


def seconds_of_day(t: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({t}, {_TIME_RE}) THEN "
        f"CAST(substr({t}, 1, 2) AS BIGINT) * 3600 + CAST(substr({t}, 4, 2) AS BIGINT) * 60 "
        f"+ COALESCE(TRY_CAST(substr({t}, 7, 2) AS BIGINT), 0) END)"
    )


def entry_seconds(alias: str = "e") -> str:
    return f"({seconds_of_day(alias + '.clock_out_time')} - {seconds_of_day(alias + '.clock_in_time')})"


def pay_units(secs: str, laborer: str = "l") -> str:
    """Entry pay x 3600 x 10^4 as an integer (HUGEINT)."""
    return (
        f"(CASE WHEN {laborer}.hourly_rate IS NOT NULL THEN CAST({secs} AS HUGEINT) * CAST({laborer}.hourly_rate * 10000 AS HUGEINT) "
        f"WHEN {laborer}.daily_rate IS NOT NULL THEN CAST({laborer}.daily_rate * 10000 AS HUGEINT) * 3600 ELSE 0 END)"
    )


def round_ratio(num: str, den: str, digits: int = 2) -> str:
    """num / den rounded half away from zero on integers, as DOUBLE."""
    scale = 10**digits
    return (
        f"(CASE WHEN ({num}) IS NULL THEN NULL ELSE "
        f"(CASE WHEN ({num}) < 0 THEN -1 ELSE 1 END) * "
        f"((2 * abs(CAST({num} AS HUGEINT)) * {scale} + CAST({den} AS HUGEINT)) // (2 * CAST({den} AS HUGEINT))) / {float(scale)} END)"
    )


def landed(alias: str = "mp") -> str:
    return f"(CAST({alias}.unit_cost AS DECIMAL(19,4)) * {alias}.quantity + {alias}.delivery_cost)"


def micros(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start}))"
