"""Numeric column expressions for audio features and scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    greatest,
    isnan,
    lit,
    log1p,
    nanvl,
    when,
)

from segue.defaults import TIE_DECIMALS


def bucketize_level(value: Column, low: float = 0.4, high: float = 0.7) -> Column:
    """Bucket a value as `low`, `medium` or `high`.

    The thresholds are inclusive upper bounds. Null and NaN map to `high`.
    """
    return when(value <= low, "low").when(value <= high, "medium").otherwise("high")


def is_missing(value: Column) -> Column:
    """Return whether a value is null or NaN."""
    return value.isNull() | isnan(value)


def is_finite(value: Column) -> Column:
    """Return whether a value is finite. NaN is excluded because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def desc_rounded(score: Column | str) -> Column:
    """Return a descending sort expression, rounding scores to ignore floating-point noise."""
    return F.round(score, TIE_DECIMALS).desc()


def log_sum_exp(values: Column) -> Column:
    """Compute `log(sum(exp(values)))` over an array without overflow."""

    def log_add_exp(acc: Column, value: Column) -> Column:
        neg_abs_diff = nanvl(-F.abs(acc - value), lit(0.0))
        return greatest(acc, value) + log1p(exp(neg_abs_diff))

    return aggregate(values, lit(float("-inf")), log_add_exp)
