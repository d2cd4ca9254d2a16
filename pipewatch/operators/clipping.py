"""Sigma clipping: iteratively remove each group's outliers until convergence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    greatest,
    least,
    sort_array,
    sqrt,
    struct,
    when,
)

from pipewatch.folders import materialize
from pipewatch.functions.columns import alias_columns
from pipewatch.operators.groups import apply_by_group_size
from pipewatch.operators.joins import lookup, union_by_name

# Prevents floating-point error from dropping a value that lies exactly on a clipping bound.
_RELATIVE_TOLERANCE = 1e-12


def clip_outliers(
    df: DataFrame, keys: Sequence[str], column: str, sigma: float = 3.0
) -> DataFrame:
    """Return per-key ``kept`` and ``dropped`` counts, and the ``mean`` and ``max`` after clipping.

    Each iteration drops values strictly more than ``sigma`` population standard deviations from
    the mean of the remaining values, so the retained values always form a contiguous range. Small
    groups run all iterations on an array in a single row. Large groups stay distributed and need
    one aggregation per iteration.
    """
    if sigma < 1:
        raise ValueError("fewer than one deviation could drop every value")
    clipped = apply_by_group_size(
        df.selectExpr(*keys, f"double({column}) AS value"),
        keys,
        whole=lambda values: _clip_in_memory(values, keys, sigma),
        split=lambda values: _clip_distributed(values, keys, sigma),
        balance=False,
    )
    return clipped.selectExpr(
        *keys, "clip.kept", "total - clip.kept AS dropped", "clip.mean", "clip.max"
    )


def _initial_clip_state() -> Column:
    return expr(
        "struct(double('-inf') AS low, double('inf') AS high, 0L AS kept, 0D AS mean, 0D AS max,"
        " false AS settled)"
    )


def _update_clip_state(state: Column, moments: Column, sigma: float) -> Column:
    """Compute the next clipping state from the moments of the values within the current bounds."""
    mean = moments["mean"]
    max_deviation = sqrt(moments["squares"] / moments["count"]) * sigma
    max_deviation += (F.abs(mean) + max_deviation) * _RELATIVE_TOLERANCE
    return struct(
        *alias_columns(
            low=greatest(state["low"], mean - max_deviation),
            high=least(state["high"], mean + max_deviation),
            kept=moments["count"],
            mean=mean,
            max=moments["max"],
            settled=(moments["min"] >= mean - max_deviation)
            & (moments["max"] <= mean + max_deviation),
        )
    )


def _update_moments(moments: Column, value: Column) -> Column:
    """Apply Welford's update, which is numerically stable for large, closely spaced values."""
    count = moments["count"] + 1
    delta = value - moments["mean"]
    return struct(
        *alias_columns(
            count=count,
            mean=moments["mean"] + delta / count,
            squares=moments["squares"] + delta * delta * moments["count"] / count,
            min=least(moments["min"], value),
            max=greatest(moments["max"], value),
        )
    )


def _clip_in_memory(values: DataFrame, keys: Sequence[str], sigma: float) -> DataFrame:
    initial_moments = expr(
        "struct(0L AS count, 0D AS mean, 0D AS squares, double(NULL) AS min, double(NULL) AS max)"
    )

    def run_iteration(state: Column, _: Column) -> Column:
        inliers = F.filter(
            "values", lambda value: value.between(state["low"], state["high"])
        )
        next_state = aggregate(
            inliers,
            initial_moments,
            _update_moments,
            lambda moments: _update_clip_state(state, moments, sigma),
        )
        return when(state["settled"], state).otherwise(next_state)

    # Every iteration but the last drops a value, so one iteration per value guarantees convergence.
    collected = values.groupBy(*keys).agg(
        sort_array(collect_list("value")).alias("values")
    )
    return collected.select(
        *keys,
        *alias_columns(
            total="size(values)",
            clip=aggregate("values", _initial_clip_state(), run_iteration),
        ),
    )


def _clip_distributed(
    values: DataFrame, keys: Sequence[str], sigma: float
) -> DataFrame:
    values = materialize(values, "clipped-values")
    moments = expr(
        "struct(count(*) AS count, avg(value) AS mean, var_pop(value) * count(*) AS squares,"
        " min(value) AS min, max(value) AS max) AS moments"
    )
    unconverged = values.groupBy(*keys).agg(
        *alias_columns(total="count(*)", clip=_initial_clip_state())
    )
    converged = []
    while not unconverged.isEmpty():
        next_state = (
            lookup(values, unconverged, keys)
            .filter("value BETWEEN clip.low AND clip.high")
            .groupBy(*keys, "total", "clip")
            .agg(moments)
            .withColumn("clip", _update_clip_state(col("clip"), col("moments"), sigma))
        )
        state = materialize(next_state.drop("moments"), "clipping-pass")
        converged.append(state.filter("clip.settled"))
        unconverged = state.filter("NOT clip.settled")
    return union_by_name(*converged)
