"""Small numeric and formatting helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_double(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as DOUBLE, 0.0 when den is 0 or null (never raises under ANSI)."""
    n = to_double(num)
    d = to_double(den)
    return F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise(n / d)


def hour_label(hour: Column | str) -> Column:
    """Zero-padded clock label, e.g. 8 -> '08:00'."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return F.format_string("%02d:00", h)


def money_zero() -> Column:
    return F.lit(0).cast("decimal(38,2)")


def money_sum(col: Column | str = "revenue") -> Column:
    """Exact DECIMAL(38,2) sum, 0 (not null) over no rows."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), money_zero()).cast("decimal(38,2)")
