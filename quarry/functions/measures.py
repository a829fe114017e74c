"""Exact aggregate measures over money-like double columns.

Trip amounts are stored as doubles holding cent values. Adding doubles in
whatever order the partitions arrive gives sums that wobble in the last bits,
which then round differently from run to run. These measures add whole cents
as 64-bit integers instead (exact, order-free and about as cheap as a double sum),
and round means half-up with integer arithmetic, so a report is the same
whatever the partitioning.

Values that cannot be held as whole cents go through a plain double sum that
is added on top: NaN and infinities (so any NaN makes the result NaN, and a
lone infinity makes it infinite, as in a double sum) and magnitudes of 2^53
cents or more, which no double can store to the cent anyway.

Each measure is written once as Spark SQL text (usable inside query strings)
and wrapped as a Column for the DataFrame API.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return name if name.startswith("`") else f"`{name}`"


def _limit(scale: int) -> float:
    # Below this magnitude a double still resolves every 10**-scale step.
    return float(2**53) / 10**scale


def _small(col: str, scale: int) -> str:
    return f"(abs({_q(col)}) < {_limit(scale)!r})"


def _units_sum_sql(col: str, scale: int) -> str:
    # Sum of the values in units of 10**-scale, as an exact decimal. The upper and lower
    # bits are summed on their own, so neither bigint sum overflows below 10**10 rows.
    units = f"CASE WHEN {_small(col, scale)} THEN CAST(rint({_q(col)} * {10**scale}) AS BIGINT) END"
    upper, lower = f"sum(shiftright({units}, 26))", f"sum({units} & {2**26 - 1}L)"
    return f"(CAST({upper} AS DECIMAL(28, 0)) * {2**26} + {lower})"


def _rest_sum_sql(col: str, scale: int) -> str:
    # Double sum of NaN, infinities and huge values; null when there are none.
    return f"sum(CASE WHEN NOT {_small(col, scale)} THEN {_q(col)} END)"


def exact_sum_sql(col: str, scale: int = 2) -> str:
    """SQL: exact, unrounded sum of a column of `scale`-place values, as a double."""
    units = f"(CAST({_units_sum_sql(col, scale)} AS DOUBLE) / {10**scale})"
    rest = _rest_sum_sql(col, scale)
    return f"coalesce({units} + {rest}, {units}, {rest})"


def exact_sum_rounded_sql(col: str, places: int = 2, scale: int = 2) -> str:
    """SQL: exact sum rounded half-up to `places`, as a double."""
    total = exact_sum_sql(col, scale)
    return total if places >= scale else f"round({total}, {places})"


def exact_mean_sql(col: str, places: int = 2, scale: int = 2) -> str:
    """SQL: exact mean of the non-null values rounded half-up; null when there are none."""
    if places > scale:
        raise ValueError("places must not exceed the stored scale")
    s = _units_sum_sql(col, scale)
    n = f"nullif(count({_q(col)}), 0)"
    d = f"({n} * {10 ** (scale - places)})"
    # Half-up (away from zero) rounding of s / d in integers, then back to `places` decimals.
    q = f"((2 * abs({s}) + {d}) div (2 * {d}))"
    exact = f"(CAST(CASE WHEN {s} < 0 THEN -{q} ELSE {q} END AS DOUBLE) / {10**places})"
    rest = _rest_sum_sql(col, scale)
    approx = f"round((coalesce(CAST({s} AS DOUBLE) / {10**scale}, 0D) + {rest}) / {n}, {places})"
    return f"CASE WHEN {rest} IS NULL THEN {exact} ELSE {approx} END"


def is_finite(col: str | Column) -> Column:
    """True for ordinary numbers, false for NaN and infinities, null for null."""
    c = F.col(col) if isinstance(col, str) else col
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def exact_sum(col: str, scale: int = 2) -> Column:
    """Exact, unrounded sum of a column of `scale`-place values, as a double."""
    return F.expr(exact_sum_sql(col, scale))


def exact_sum_rounded(col: str, places: int = 2, scale: int = 2) -> Column:
    """Exact sum rounded half-up to `places`, as a double."""
    return F.expr(exact_sum_rounded_sql(col, places, scale))


def exact_mean(col: str, places: int = 2, scale: int = 2) -> Column:
    """Exact mean of the non-null values, rounded half-up; NaN propagates."""
    return F.expr(exact_mean_sql(col, places, scale))


def percentage(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """part / whole * 100 for counts, in decimal, rounded half-up; null when whole is 0."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    ratio = part.cast("decimal(20,0)") * F.lit(100) / F.nullif(whole, F.lit(0)).cast("decimal(20,0)")
    return F.round(ratio, places).cast("double")
