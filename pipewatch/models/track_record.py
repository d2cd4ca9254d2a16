"""Predict an outcome from the historical means of the groups that a row belongs to.

There are too many DAGs and tasks to fit a coefficient for each. Instead, every grouping is target
encoded as one feature: the group's historical mean, shrunk towards a broader mean for small
samples. A generalised linear model uses the finest grouping's mean as an offset and fits a
correction from all the features. A ridge penalty keeps that correction near zero unless the data
supports it, so the same method works for any sample size. Both steps are aggregations, so they
scale to any number or size of groups.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, greatest, lit, log, pmod, when

from pipewatch.folders import materialize
from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import elapsed_micros, to_micros, to_timestamp_column
from pipewatch.operators.joins import lookup

Family = Literal["gaussian", "binomial"]

_FOLDS = 5
_HOLDOUT_FOLD = -1
_HALF_LIFE = timedelta(days=28)
_MIN_WEIGHT = 0.01
_RATE_EPSILON = 1e-4
_RIDGE_PENALTY = 5.0
_MAX_ITERATIONS = 25
_TOLERANCE = 1e-3


def predict_from_history(
    examples: DataFrame,
    target: Column,
    groupings: Sequence[Sequence[str]],
    learn_before: datetime,
    family: Family,
    prior_weight: float,
) -> DataFrame:
    """Train on examples before ``learn_before`` and return the rest with a ``prediction``.

    ``groupings`` are ordered from coarse to fine. Each group's mean is smoothed with
    ``prior_weight`` pseudo-observations at a prior: the mean of the last coarser grouping that
    contains it, or else the global mean. A group with no history gets the prior. Targets from
    ``learn_before`` onwards are never used.
    """
    keys = sorted({name for grouping in groupings for name in grouping})
    is_training = col("execution_date") < to_timestamp_column(learn_before)
    age = elapsed_micros("execution_date", learn_before) / to_micros(_HALF_LIFE)
    weight = when(is_training, greatest(F.pow(0.5, age), lit(_MIN_WEIGHT))).otherwise(
        0.0
    )
    fold = when(is_training, pmod(F.hash("dag_id", "run_id"), _FOLDS)).otherwise(
        _HOLDOUT_FOLD
    )
    fold_stats = materialize(
        examples.groupBy(*keys, fold.alias("fold")).agg(
            *alias_columns(
                weight=F.sum(weight), total=F.sum(weight * target.cast("double"))
            )
        ),
        "track-record",
    )
    global_mean = fold_stats.agg(
        expr("coalesce(try_divide(sum(total), sum(weight)), 0)")
    ).first()[0]

    encoded = materialize(
        _with_out_of_fold_means(fold_stats, groupings, global_mean, prior_weight),
        "group-means",
    )
    scored = _fit_and_predict(
        encoded,
        [_feature_name(grouping) for grouping in groupings],
        global_mean,
        family,
    )
    predictions = scored.filter(col("fold") == _HOLDOUT_FOLD).select(
        *keys, "prediction"
    )
    return lookup(examples.filter(~is_training), predictions, keys)


def _feature_name(grouping: Sequence[str]) -> str:
    return "mean_by_" + "_".join(grouping)


def _with_out_of_fold_means(
    fold_stats: DataFrame,
    groupings: Sequence[Sequence[str]],
    global_mean: float,
    prior_weight: float,
) -> DataFrame:
    """Add each grouping's smoothed mean, computed out of fold to avoid target leakage."""
    encoded = fold_stats
    for index, grouping in enumerate(groupings):
        group_window = Window.partitionBy(*grouping)
        out_of_fold_stats = (
            fold_stats.groupBy(*grouping, "fold")
            .agg(*alias_columns(weight="sum(weight)", total="sum(total)"))
            .select(
                *grouping,
                "fold",
                (F.sum("weight").over(group_window) - col("weight")).alias(
                    "other_weight"
                ),
                (F.sum("total").over(group_window) - col("total")).alias("other_total"),
            )
        )
        parents = [
            candidate
            for candidate in groupings[:index]
            if set(candidate) < set(grouping)
        ]
        prior = col(_feature_name(parents[-1])) if parents else lit(global_mean)
        smoothed_mean = (col("other_total") + prior * prior_weight) / (
            col("other_weight") + prior_weight
        )
        encoded = (
            lookup(encoded, out_of_fold_stats, [*grouping, "fold"])
            .withColumn(_feature_name(grouping), smoothed_mean)
            .drop("other_weight", "other_total")
        )
    return encoded


def _fit_and_predict(
    encoded: DataFrame, mean_cols: list[str], global_mean: float, family: Family
) -> DataFrame:
    """Fit the GLM and add ``prediction``. Each step of Newton's method runs one aggregation."""
    link = _log_odds if family == "binomial" else lambda mean: mean
    features = [
        lit(1.0),
        *(link(col(name)) - link(lit(global_mean)) for name in mean_cols),
    ]
    encoded = encoded.withColumns(
        {"x": array(*features), "offset": link(col(mean_cols[-1]))}
    )
    variance = "prediction * (1 - prediction)" if family == "binomial" else "1"
    indices = range(len(features))
    gradient_exprs = [f"sum((total - weight * prediction) * x[{i}])" for i in indices]
    hessian_exprs = [
        f"sum(weight * {variance} * x[{i}] * x[{j}])" for i in indices for j in indices
    ]

    def predict(coefficients: np.ndarray) -> DataFrame:
        score = sum(
            (col("x")[i] * float(coefficients[i]) for i in indices), col("offset")
        )
        prediction = 1 / (1 + exp(-score)) if family == "binomial" else score
        return encoded.withColumn("prediction", prediction)

    coefficients, penalty = np.zeros(len(indices)), _RIDGE_PENALTY * np.eye(
        len(indices)
    )
    for _ in range(_MAX_ITERATIONS):
        training = predict(coefficients).filter(col("fold") != _HOLDOUT_FOLD)
        sums = np.array(
            [
                total or 0.0
                for total in training.selectExpr(
                    *gradient_exprs, *hessian_exprs
                ).first()
            ]
        )
        gradient, *hessian = sums.reshape(-1, len(indices))
        step = np.linalg.solve(hessian + penalty, gradient - penalty @ coefficients)
        # Limit the step size, since a full step can overshoot far from the optimum.
        coefficients += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return predict(coefficients)


def _log_odds(rate: Column) -> Column:
    return log((rate + _RATE_EPSILON) / (1 - rate + _RATE_EPSILON))
