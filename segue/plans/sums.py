"""Vector sums by key, using built-in functions for partial aggregation before the shuffle."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat,
    expr,
    flatten,
    sort_array,
    struct,
)

# Spark's codegen handles this many aggregate columns well; hundreds run several times slower.
_MAX_SLICE = 25


def sum_vectors(
    df: DataFrame,
    keys: Sequence[str],
    widths: Mapping[str, int],
    weight_column: str,
    already_weighted: bool = False,
) -> DataFrame:
    """Compute the total weight and the weighted sum of each vector column in `widths`, per key.

    Null vectors contribute nothing. Long vectors are summed in slices and then reassembled.
    """
    total_width = max(sum(widths.values()), 1)
    slice_size = math.ceil(total_width / math.ceil(total_width / _MAX_SLICE))
    sum_exprs = [
        f"coalesce(sum(_weight * get(_vector, _start + {i})), 0d)"
        for i in range(slice_size)
    ]
    totals_df = (
        df.select(*keys, weight_column, concat(*widths).alias("_vector"))
        .selectExpr(
            "*",
            (
                "1d AS _weight"
                if already_weighted
                else f"double(`{weight_column}`) AS _weight"
            ),
            f"explode(sequence(0, {total_width - 1}, {slice_size})) AS _start",
        )
        .groupBy(*keys, "_start")
        .agg(
            F.sum(weight_column).alias(weight_column),
            expr(f"array({', '.join(sum_exprs)})").alias("_sums"),
        )
    )
    if slice_size < total_width:
        sorted_slices = sort_array(collect_list(struct("_start", "_sums")))["_sums"]
        merged_sums = flatten(sorted_slices).alias("_sums")
        totals_df = totals_df.groupBy(*keys).agg(
            F.max(weight_column).alias(weight_column), merged_sums
        )
    starts = accumulate(widths.values(), initial=1)
    vectors = [
        F.slice("_sums", start, widths[name]).alias(name)
        for name, start in zip(widths, starts)
    ]
    return totals_df.select(*keys, weight_column, *vectors)
