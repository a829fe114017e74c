"""Column expressions for trip records: enrichment flags, bands and tiers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and Catalyst can prune or push them like any other column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trip-length bands: (upper bound, label) in ascending order; the fallback
# label takes everything else, including null and NaN distances.
FOUR_BANDS: tuple[tuple[float, str], ...] = ((1, "Short"), (5, "Medium"), (15, "Long"))
FOUR_BANDS_REST = "Very Long"
THREE_BANDS: tuple[tuple[float, str], ...] = ((5, "Short"), (15, "Medium"))
THREE_BANDS_REST = "Long"

# Fare tiers: (upper bound, label); fares at or above the last bound are Premium.
FARE_TIERS: tuple[tuple[float, str], ...] = ((5, "Low"), (15, "Standard"), (30, "High"))
FARE_TIERS_REST = "Premium"

# Zone ids of the two airports in the trip feed's zone lookup.
AIRPORT_ZONE_IDS = (132, 138)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(
    value: str | Column,
    bands: Sequence[tuple[float, str]],
    rest: str,
    missing: str | None = None,
) -> Column:
    """Label `value` with the first band whose bound it is below.

    Values that fall below no bound get `rest`; so do null and NaN, unless a
    `missing` label is given for them.
    """
    v = _col(value)
    expr = None
    if missing is not None:
        expr = F.when(v.isNull() | F.isnan(v), F.lit(missing))
    for bound, label in bands:
        cond = v < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(rest))


def distance_band4(distance: str | Column = "trip_distance") -> Column:
    """Four trip lengths: below 1 Short, below 5 Medium, below 15 Long, else Very Long."""
    return band(distance, FOUR_BANDS, FOUR_BANDS_REST)


def distance_band3(distance: str | Column = "trip_distance") -> Column:
    """Three trip lengths: below 5 Short, below 15 Medium, else Long."""
    return band(distance, THREE_BANDS, THREE_BANDS_REST)


def fare_tier(fare: str | Column = "fare_amount", missing: str | None = None) -> Column:
    """Fare tier: below 5 Low, below 15 Standard, below 30 High, else Premium.

    Without `missing`, null and NaN fares fall through every comparison to Premium.
    """
    return band(fare, FARE_TIERS, FARE_TIERS_REST, missing)


def tip_pct(tip: str | Column = "tip_amount", fare: str | Column = "fare_amount") -> Column:
    """Tip as a percentage of the fare, rounded half-up to 2 places.

    The division happens first, then the scaling by 100, then the rounding.
    A zero fare gives null instead of failing the query.
    """
    return F.round(F.try_divide(_col(tip), _col(fare)) * F.lit(100), 2)


def pickup_hour(ts: str | Column = "tpep_pickup_datetime") -> Column:
    """Hour of day 0-23 of a wall-clock timestamp."""
    return F.hour(_col(ts))


def is_weekend(ts: str | Column = "tpep_pickup_datetime") -> Column:
    """True when the timestamp falls on a Saturday or Sunday."""
    return F.dayofweek(_col(ts)).isin(1, 7)


def is_airport_trip(
    pickup: str | Column = "PULocationID",
    dropoff: str | Column = "DOLocationID",
    ids: Iterable[int] = AIRPORT_ZONE_IDS,
) -> Column:
    """Either end of the trip lies in an airport zone (three-valued on nulls)."""
    ids = list(ids)
    return _col(pickup).isin(ids) | _col(dropoff).isin(ids)


def binary_label(c: str | Column, positive: str = ">50K") -> Column:
    """1 on an exact match with `positive`, 0 on any other text, null on null."""
    return (_col(c) == F.lit(positive)).cast("int")


def modulo_key(c: str | Column, n: int = 100) -> Column:
    """Remainder of `c` divided by `n`, keeping the dividend's sign, as bigint."""
    return (_col(c) % F.lit(n)).cast("bigint")
