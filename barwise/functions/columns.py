"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Division goes through ``try_divide`` or an explicit guard
because ANSI mode raises on a zero divisor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN marks a missing price in the feed; make it a proper NULL."""
    return F.nanvl(c, F.lit(None).cast("double"))


def symbol_from_path(path: Column) -> Column:
    """The symbol a delivered file names: the file name without ``.csv``.

    Case, punctuation and the exchange suffix are kept as they are, so
    ``stocks_dfs/20240619/B&B-X.QS.csv`` gives ``B&B-X.QS``.
    """
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.csv$", "")


def fetch_day_from_path(path: Column) -> Column:
    """The date spelled by the ``yyyyMMdd`` folder just above the file."""
    digits = F.regexp_extract(path, r"(?:^|/)(\d{8})/[^/]*$", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def ratio_minus_one(num: Column, den: Column) -> Column:
    """``num / den - 1``, NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(num, den) - F.lit(1.0)


def relative_change(later: Column, base: Column) -> Column:
    """``(later - base) / base``, NULL when either side is NULL or ``base`` is 0."""
    return F.try_divide(later - base, base)


def ieee_relative_change(later: Column, base: Column) -> Column:
    """``(later - base) / base`` with IEEE semantics on non-null inputs.

    A zero base gives +/-Infinity for a non-zero numerator and NaN for 0/0,
    as floating point division does outside ANSI mode.
    """
    diff = later - base
    return (
        F.when(base != 0, diff / base)
        .when(diff > 0, F.lit(float("inf")))
        .when(diff < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )


def replace_infinite(c: Column, value: Column | None = None) -> Column:
    """+/-Infinity becomes ``value`` (NULL by default); other values pass through."""
    fill = value if value is not None else F.lit(None).cast("double")
    return F.when(F.abs(c) == F.lit(float("inf")), fill).otherwise(c)


def date_number(c: Column) -> Column:
    """Days since 1970-01-01 as a double, the x-axis unit of date charts."""
    return F.unix_date(c).cast("double")
