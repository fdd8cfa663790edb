"""Column expressions for edge weights and tie strengths. Strength is a cost: 1 is the strongest tie, 5 the weakest."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    expr,
    floor,
    greatest,
    isnan,
    lit,
    log2,
    raise_error,
    when,
)

STRONGEST_STRENGTH = 1
WEAKEST_STRENGTH = 5
VALID_STRENGTH = f"strength BETWEEN {STRONGEST_STRENGTH} AND {WEAKEST_STRENGTH}"


def is_finite(value: Column) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_positive_weight(weight: Column) -> Column:
    """Check that a weight is positive and finite, and so usable in a weighted mean or proportion."""
    return (weight > 0) & is_finite(weight)


def validate_cost(cost: Column | str) -> Column:
    """Return ``cost`` (a Column or SQL expression), failing the job on negative or NaN values that break searches."""
    cost = expr(cost) if isinstance(cost, str) else cost
    return when(
        (cost < 0) | isnan(cost), raise_error("edge costs must not be negative or NaN")
    ).otherwise(cost)


def decayed_strength(
    strength: Column, confirmed_on: Column, as_of: datetime.date, half_life_days: float
) -> Column:
    """Decay a strength exponentially towards the weakest value. A null ``confirmed_on`` gives the weakest value."""
    age_days = greatest(datediff(lit(as_of), confirmed_on), lit(0))
    decayed = WEAKEST_STRENGTH - (WEAKEST_STRENGTH - strength) * F.pow(
        lit(0.5), age_days / half_life_days
    )
    return when(confirmed_on.isNull(), float(WEAKEST_STRENGTH)).otherwise(decayed)


def hub_penalty(degree: Column, degree_threshold: int) -> Column:
    """Return the extra cost of traversing a hub: 1 for each doubling of ``degree`` beyond ``degree_threshold``."""
    return log2(degree / degree_threshold)


def strength_from_probability(probability: Column) -> Column:
    """Convert the probability that a tie agrees to an introduction into a strength from 1 to 5."""
    return greatest(
        WEAKEST_STRENGTH - floor(WEAKEST_STRENGTH * probability),
        lit(STRONGEST_STRENGTH),
    ).cast("int")
