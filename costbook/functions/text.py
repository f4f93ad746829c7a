"""Text normalisation and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, as Python's str.strip() and str.split() see it.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: str | Column) -> Column:
    """Removes surrounding white space (tabs, newlines and Unicode spaces included)."""
    return F.regexp_replace(_c(text), _EDGE_SPACE, "")


def is_blank(text: str | Column) -> Column:
    return strip_space(text) == ""


def material_key(text: str | Column = "material_description") -> Column:
    """Description with surrounding space removed, inner runs made one space, lower-cased."""
    return F.lower(F.regexp_replace(strip_space(text), _INNER_SPACE, " "))


def name_key(text: str | Column) -> Column:
    """Catalog matching key: surrounding space removed, letter case ignored; inner spaces kept."""
    return F.lower(strip_space(text))


def plain_number(value: str | Column) -> Column:
    """A decimal written in shortest form: no trailing zeros and no trailing point (32.5, 420)."""
    s = _c(value).cast("string")
    trimmed = F.when(s.contains("."), F.regexp_replace(s, "0+$", "")).otherwise(s)
    return F.regexp_replace(trimmed, r"\.$", "")


def number_text(value: str | Column) -> Column:
    """A number as users see it: at most 2 decimals, thousands set apart ('1,234.5'), '-' for NULL."""
    rounded = F.round(_c(value).cast("decimal(36,12)"), 2)
    return F.coalesce(F.regexp_replace(F.format_number(rounded, 2), r"\.?0+$", ""), F.lit("-"))


def rate_label(hourly: str | Column = "hourly_rate", daily: str | Column = "daily_rate") -> Column:
    """'$r/hr' for a set, non-zero hourly rate, else '$r/day' for a set, non-zero daily rate, else ''."""
    h, d = _c(hourly), _c(daily)
    return (
        F.when(h.isNotNull() & (h != 0), F.concat(F.lit("$"), plain_number(h), F.lit("/hr")))
        .when(d.isNotNull() & (d != 0), F.concat(F.lit("$"), plain_number(d), F.lit("/day")))
        .otherwise(F.lit(""))
    )


def date_span_label(start: str | Column = "start_date", end: str | Column = "end_date") -> Column:
    """'start -> end', 'start -> Open' without an end, 'No dates' without a start."""
    s, e = _c(start), _c(end)
    fmt_s = F.date_format(s, "yyyy-MM-dd")
    return (
        F.when(s.isNull(), F.lit("No dates"))
        .when(e.isNull(), F.concat(fmt_s, F.lit(" -> Open")))
        .otherwise(F.concat(fmt_s, F.lit(" -> "), F.date_format(e, "yyyy-MM-dd")))
    )
