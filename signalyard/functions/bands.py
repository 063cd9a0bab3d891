"""Colour bands of the stat panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stat panel steps as (lower bound, colour); the first colour applies below the
# first bound. A value equal to a bound takes the upper colour.
REQUESTS_PER_SEC_BANDS = [(None, "blue"), (0.1, "green")]
ERROR_RATE_PCT_BANDS = [(None, "green"), (5.0, "yellow"), (15.0, "red")]
P95_LATENCY_BANDS = [(None, "green"), (100.0, "yellow"), (500.0, "red")]
EVENT_LOOP_P99_BANDS = [(None, "green"), (10.0, "yellow"), (50.0, "red")]


def band(value: Column, steps: Sequence[tuple[float | None, str]]) -> Column:
    """Colour of the highest step ``value`` reaches; null for null or NaN."""
    expr = F.when(value.isNull() | F.isnan(value), F.lit(None).cast("string"))
    for bound, colour in reversed(steps[1:]):
        expr = expr.when(value >= F.lit(bound), F.lit(colour))
    return expr.otherwise(F.lit(steps[0][1]))
