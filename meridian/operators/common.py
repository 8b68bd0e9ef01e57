"""Helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import functions as F

def ratio(numerator, denominator):
    """``numerator / denominator`` as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
