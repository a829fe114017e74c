"""The fare-tier rule as user-defined functions.

These show how a user plugs a Python rule into a query. The built-in
``quarry.functions.trips.fare_tier`` is the fast path; the row-at-a-time UDF
pays a pickling round trip per row, and the vectorized one moves Arrow batches
and labels them with NumPy.

The bounds are passed in rather than imported inside the function bodies, so
executors need not import this package.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.functions.trips import FARE_TIERS, FARE_TIERS_REST


def _tier_rule(bounds, rest, missing):
    def rule(fare):
        if fare is None:
            return missing
        for bound, label in bounds:
            if fare < bound:
                return label
        # NaN fails every comparison and lands here, as in the built-in rule.
        return rest

    return rule


def fare_tier_udf(fare: str | Column = "fare_amount", missing: str = "Unknown") -> Column:
    """Row-at-a-time Python UDF: null gives `missing`, NaN gives Premium."""
    rule = _tier_rule(tuple(FARE_TIERS), FARE_TIERS_REST, missing)
    return F.udf(rule, StringType())(fare)


def fare_tier_pandas(fare: str | Column = "fare_amount", missing: str = "Unknown") -> Column:
    """Vectorized pandas UDF: null and NaN both give `missing`."""
    bounds = tuple(FARE_TIERS)
    rest = FARE_TIERS_REST

    def label(fares: pd.Series) -> pd.Series:
        import numpy as np

        values = fares.to_numpy(dtype="float64", na_value=np.nan)
        conditions = [np.isnan(values)] + [values < b for b, _ in bounds]
        choices = [missing] + [name for _, name in bounds]
        return pd.Series(np.select(conditions, choices, default=rest), index=fares.index)

    return F.pandas_udf(label, StringType())(fare)
