"""DAG behaviour clustering and run anomaly detection against per-DAG baselines."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log1p

from pipewatch.folders import materialize
from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import elapsed_minutes, micros_to_minutes
from pipewatch.models.kmeans import fit_kmeans
from pipewatch.operators.joins import lookup, union_by_name
from pipewatch.operators.quantiles import compute_exact_stats
from pipewatch.operators.runs import exclude_backfills
from pipewatch.operators.tasks import (
    filter_succeeded_or_failed,
    deduplicate_failures,
    get_task_sequences,
    compute_task_gaps,
    timed_tasks,
)
from pipewatch.schemas import DAG_KEY, INSTANCE_KEY, RUN_KEY, TASK_KEY
from pipewatch.settings import MAX_GAP_MINUTES
from pipewatch.sources.inputs import Inputs, Source

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# Variance prior for small samples: a pseudo-count and a standard deviation in log minutes.
_PRIOR_OBSERVATIONS = 4
_PRIOR_STDDEV = 0.5
_MIN_STDDEV = 0.05


def dag_behaviour_clusters(
    spark: SparkSession, source: Source, *, clusters: int = 5, restarts: int = 2
) -> DataFrame:
    """Cluster DAGs by run count, run time and failure rate, to choose alert settings per cluster.

    Run count and run time are log-transformed, and all three features are standardised. K-means is
    run ``restarts`` times and the lowest-cost model is used.
    """
    runs = filter_succeeded_or_failed(
        exclude_backfills(Inputs(spark, source).runs)
    ).filter("end_date >= start_date")
    metrics = alias_columns(
        runs="count(*)",
        mean_minutes=avg(elapsed_minutes("start_date", "end_date")),
        failure_rate="count_if(state = 'failed') / count(*)",
    )
    dag_stats = materialize(runs.groupBy(*DAG_KEY).agg(*metrics), "dag-behaviour")
    if dag_stats.isEmpty():
        return dag_stats.withColumn("cluster_id", lit(0))

    features = dag_stats.selectExpr(
        "*", "ln(runs) AS log_runs", "log1p(mean_minutes) AS log_minutes"
    )
    stages = [
        VectorAssembler(
            inputCols=["log_runs", "log_minutes", "failure_rate"], outputCol="point"
        ),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
    ]
    scaled_features = Pipeline(stages=stages).fit(features).transform(features)
    model = fit_kmeans(scaled_features, clusters, "cluster_id", restarts)
    return model.transform(scaled_features).select(*dag_stats.columns, "cluster_id")


def _score_timing_anomalies(timings: DataFrame) -> DataFrame:
    """Score each run and factor by the task whose timing deviates most from its own baseline."""
    group_keys = [*TASK_KEY, "factor"]
    quartiles = dict(lower=0.25, median=0.5, upper=0.75)
    variance = (
        f"(count * pow((upper - lower) / {_IQR_PER_STDDEV}, 2)"
        f" + {_PRIOR_OBSERVATIONS * _PRIOR_STDDEV**2}) / (count + {_PRIOR_OBSERVATIONS})"
    )
    baselines = (
        compute_exact_stats(timings, group_keys, "micros", **quartiles)
        .withColumns({name: log1p(micros_to_minutes(name)) for name in quartiles})
        .selectExpr(
            *group_keys,
            "median",
            f"greatest(sqrt({variance}), {_MIN_STDDEV}) AS spread",
        )
    )
    abs_z_score = F.abs(log1p(micros_to_minutes("micros")) - col("median")) / col(
        "spread"
    )
    # Correct for multiple comparisons: the largest of n z-scores is about sqrt(2 ln n) by chance.
    return (
        lookup(timings, baselines, group_keys)
        .withColumn("distance", abs_z_score)
        .groupBy(*RUN_KEY, "factor")
        .agg(
            *alias_columns(
                score="sqrt(greatest(pow(max(distance), 2) - 2 * ln(count(*)), 0))",
                task_id="max((distance, task_id)).task_id",
                over_limit="bool_or(over_limit)",
            )
        )
    )


def _score_retry_anomalies(runs: DataFrame, failures: DataFrame) -> DataFrame:
    """Score each run's failed attempts above its DAG's mean as a Poisson deviance residual."""
    per_task = deduplicate_failures(failures).groupBy(*INSTANCE_KEY).count()
    per_run = per_task.groupBy(*RUN_KEY).agg(
        *alias_columns(attempts="sum(count)", task_id="max((count, task_id)).task_id")
    )
    failure_counts = (
        runs.selectExpr(*RUN_KEY)
        .join(per_run, list(RUN_KEY), "left")
        .fillna({"attempts": 0})
    )
    baselines = failure_counts.groupBy(*DAG_KEY).agg(
        *alias_columns(usual="avg(attempts)")
    )
    deviance = "greatest(2 * (attempts * ln(attempts / usual) - attempts + usual), 0)"
    return lookup(failure_counts, baselines, DAG_KEY).selectExpr(
        *INSTANCE_KEY,
        "'retries' AS factor",
        f"if(attempts > usual, sqrt({deviance}), 0) AS score",
    )


def run_anomaly_scores(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = 4.0,
    max_gap_minutes: float = MAX_GAP_MINUTES,
) -> DataFrame:
    """Score each run by how far its task durations, gaps or retries deviate from the DAG baseline.

    Scores are in standard deviations. Timing baselines use medians and quartiles, which are robust
    to outliers. ``factor`` and ``task_id`` identify the cause of the highest score. ``is_anomaly``
    is true if that score exceeds ``threshold``, unless the run failed or a gap is over the limit;
    ``breaks_fixed_limit`` flags those two cases. Run-time limits are not checked, so an anomaly may
    also be an overrun.
    """
    inputs = Inputs(spark, source)
    gaps = compute_task_gaps(
        get_task_sequences(inputs.runs, inputs.definitions, inputs.tasks)
    )
    timings = union_by_name(
        timed_tasks(inputs.tasks).selectExpr(
            *INSTANCE_KEY, "'duration' AS factor", "micros"
        ),
        gaps.selectExpr(
            *INSTANCE_KEY,
            "'gap' AS factor",
            "greatest(gap_micros, 0) AS micros",
            f"gap_minutes > {float(max_gap_minutes)} AS over_limit",
        ),
    )
    factor_scores = union_by_name(
        _score_timing_anomalies(materialize(timings, "task-timings")),
        _score_retry_anomalies(inputs.runs, inputs.failures),
    )
    score_exprs = {
        f"{factor}_score": f"max(if(factor = '{factor}', score, 0))"
        for factor in ("duration", "gap", "retries")
    }
    run_scores = factor_scores.groupBy(*RUN_KEY).agg(
        *alias_columns(
            **score_exprs,
            worst="max((score, factor, task_id))",
            over_limit="bool_or(over_limit)",
        )
    )
    breaks_limit = "(over_limit OR state = 'failed') IS TRUE"
    return inputs.runs.join(run_scores, list(RUN_KEY)).select(
        *RUN_KEY,
        *score_exprs,
        *alias_columns(
            score="worst.score",
            factor="if(worst.score > 0, worst.factor, NULL)",
            task_id="if(worst.score > 0, worst.task_id, NULL)",
            breaks_fixed_limit=breaks_limit,
            is_anomaly=f"worst.score > {float(threshold)} AND NOT ({breaks_limit})",
        ),
    )
