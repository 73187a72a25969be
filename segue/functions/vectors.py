"""Vector arithmetic on `array<double>` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)


def zeros(width: int) -> Column:
    """Return a zero vector with `width` elements."""
    return array_repeat(lit(0.0), width)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two vectors."""
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm of a vector."""
    return sqrt(dot(vector, vector))


def divide(vector: Column | str, divisor: Column | float) -> Column:
    """Divide each element by `divisor`."""
    return transform(vector, lambda x: x / divisor)


def unit(vector: Column | str) -> Column:
    """L2-normalize a vector, leaving the zero vector unchanged."""
    return aggregate(
        vector,
        lit(0.0),
        lambda sum_sq, x: sum_sq + x * x,
        lambda sum_sq: divide(vector, when(sum_sq > 0, sqrt(sum_sq)).otherwise(1.0)),
    )
