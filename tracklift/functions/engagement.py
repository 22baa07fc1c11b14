"""Business metrics for tracks and promotions."""

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from tracklift.functions.basics import ColumnOrName, as_column
from tracklift.functions.numeric import nan_to_null, coalesce_zero

# Weight of each engagement type relative to one stream.
ENGAGEMENT_WEIGHTS = {"streams": 1.0, "saves": 5.0, "likes": 2.0, "shares": 8.0}

# Quality score inputs, mapped to (weight, default used when the column is absent).
QUALITY_TERMS = {
    "completion_rate": (0.4, 0.5),
    "save_rate": (0.3, 0.05),
    "artist_popularity_score": (0.3, 0.5),
}


def engagement_index() -> Column:
    """Return the weighted sum of a row's ``streams``, ``saves``, ``likes`` and ``shares``."""
    return reduce(
        operator.add,
        (weight * col(name) for name, weight in ENGAGEMENT_WEIGHTS.items()),
    )


def engagement_prediction() -> Column:
    """Return a naive baseline forecast from ``engagement_index`` and ``streams``."""
    return 0.9 * col("engagement_index") + 0.1 * col("streams")


def track_quality(columns: Collection[str]) -> Column:
    """Compute the quality score, with defaults for inputs not in ``columns``. Null if any input is null or NaN."""
    terms = [
        weight * (nan_to_null(name) if name in columns else lit(default))
        for name, (weight, default) in QUALITY_TERMS.items()
    ]
    return reduce(operator.add, terms)


def budget(columns: Collection[str]) -> Column:
    """Return the promotion budget, or 0 if it is null, NaN or absent from ``columns``."""
    return (
        coalesce_zero(nan_to_null("promotion_budget_usd"))
        if "promotion_budget_usd" in columns
        else lit(0.0)
    )


def per_dollar(gain: ColumnOrName, spend: ColumnOrName) -> Column:
    """Return the gain per dollar spent, or 0 if nothing was spent."""
    spend = as_column(spend)
    return when(spend > 0, as_column(gain) / spend).otherwise(0.0)


def meets_min_lift(lift: ColumnOrName, min_lift: Column | float) -> Column:
    """Check that ``lift`` meets a positive ``min_lift``. Any other threshold accepts all lifts, even negative ones."""
    min_lift = nan_to_null(lit(min_lift))
    return when(min_lift > 0, as_column(lift) >= min_lift).otherwise(True)
