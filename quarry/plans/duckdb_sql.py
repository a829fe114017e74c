"""Building blocks for the DuckDB check queries that test the jobs.

The check queries restate each job's result in DuckDB's SQL dialect over
the same Parquet tables, so tests can compare two engines. These helpers give
DuckDB the same arithmetic as the jobs: sums in whole cents, half-up rounding
of exact quotients, and Spark's rounding of a double through its decimal text.
"""

from __future__ import annotations


def cents(x: str) -> str:
    """The cent value of a money-like double, as an exact integer."""
    return f"CAST(round({x} * 100) AS HUGEINT)"


def sum2(x: str) -> str:
    """Exact unrounded sum of cent values, as a double."""
    return f"(CAST(sum({cents(x)}) AS DOUBLE) / 100)"


def mean2(x: str) -> str:
    """Exact mean of cent values rounded half-up (away from zero) to 2 places."""
    s = f"sum({cents(x)})"
    n = f"NULLIF(count({x}), 0)"
    return f"(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DOUBLE) / 100)"


def pct(part: str, whole: str, places: int = 2) -> str:
    """part / whole * 100 for non-negative counts, rounded half-up; null when whole is 0."""
    scale = 10**places
    w = f"NULLIF({whole}, 0)"
    return f"(CAST((2 * {100 * scale} * ({part}) + {w}) // (2 * {w}) AS DOUBLE) / {scale})"


def round_text(x: str, places: int = 2) -> str:
    """Round a double half-up through its shortest decimal text, as Spark does."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), {places}) AS DOUBLE)"
