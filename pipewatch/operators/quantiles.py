"""Exact quantiles of durations for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, ceil, col, expr, floor, when

from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import SECOND, to_micros
from pipewatch.operators.groups import apply_by_group_size
from pipewatch.operators.joins import lookup


def compute_exact_stats(
    durations: DataFrame, keys: Sequence[str], column: str, **probabilities: float
) -> DataFrame:
    """Compute per-key ``count``, ``mean``, ``max`` and named quantiles of a microsecond column.

    Quantiles are linearly interpolated between adjacent values.
    """
    percentile_expr = f"percentile(value, array({', '.join(f'{p}D' for p in probabilities.values())}))"
    quantile_exprs = {
        name: f"{percentile_expr}[{index}]" for index, name in enumerate(probabilities)
    }
    aggregations = alias_columns(
        count="count(*)", mean="avg(value)", max="max(value)", **quantile_exprs
    )
    return apply_by_group_size(
        durations.selectExpr(*keys, f"{column} AS value"),
        keys,
        whole=lambda values: values.repartition(*keys)
        .groupBy(*keys)
        .agg(*aggregations),
        split=lambda values: _compute_distributed_stats(values, keys, probabilities),
    )


def _contains_rank(rank: Column) -> Column:
    """Check whether a 0-based rank falls in the bucket's rank range ``[below, below + rows)``."""
    return rank.between(col("below"), expr("below + rows - 1"))


def _compute_distributed_stats(
    values: DataFrame, keys: Sequence[str], probabilities: dict[str, float]
) -> DataFrame:
    """Compute exact statistics for groups too large for Spark's in-memory ``percentile``.

    Counts each distinct value, locates the target ranks in a histogram of one-second buckets, and
    sorts only the buckets that contain those ranks. A bucket has at most a million distinct values.
    """
    positions = {name: expr("count - 1") * p for name, p in probabilities.items()}
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (floor, ceil)
    ]
    value_counts = (
        values.groupBy(*keys, "value")
        .agg(*alias_columns(rows="count(*)"))
        .withColumn("second", floor(col("value") / to_micros(SECOND)))
    )

    group_window = Window.partitionBy(*keys)
    target_buckets = (
        value_counts.groupBy(*keys, "second")
        .agg(
            *alias_columns(
                total="sum(double(value) * rows)", top="max(value)", rows="sum(rows)"
            )
        )
        .withColumns(
            {
                "below": F.sum("rows").over(group_window.orderBy("second"))
                - col("rows"),
                "count": F.sum("rows").over(group_window),
                "mean": F.sum("total").over(group_window)
                / F.sum("rows").over(group_window),
                "max": F.max("top").over(group_window),
            }
        )
        .filter(array_contains(array(*map(_contains_rank, ranks)), True))
        .drop("rows", "total", "top")
    )
    bucket_window = Window.partitionBy(*keys, "second").orderBy("value")
    ranked = lookup(value_counts, target_buckets, [*keys, "second"]).withColumn(
        "below", expr("below - rows") + F.sum("rows").over(bucket_window)
    )

    def interpolate_quantile(position: Column) -> Column:
        lower = F.max(when(_contains_rank(floor(position)), col("value")))
        upper = F.max(when(_contains_rank(ceil(position)), col("value")))
        return lower + (upper - lower) * F.max(position - floor(position))

    return ranked.groupBy(*keys).agg(
        *alias_columns(count="max(count)", mean="max(mean)", max="max(max)"),
        *alias_columns(
            **{
                name: interpolate_quantile(position)
                for name, position in positions.items()
            }
        ),
    )
