"""Test model accuracy on holdout data, absence of leakage, and detection of injected patterns."""

import math
import random
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from pipewatch.functions.columns import alias_columns
from pipewatch.models.behaviour import dag_behaviour_clusters, run_anomaly_scores
from pipewatch.models.forecasts import (
    run_overrun_risk,
    task_duration_forecast,
    task_failure_risk,
)
from pipewatch.models.traces import error_trace_clusters
from pipewatch.models.track_record import predict_from_history
from pipewatch.settings import LAST_WEEK_START
from pipewatch.sources.inputs import Inputs
from tests.support import run_in_parallel, run_named_statement, write_inputs

FORECASTS = {
    "duration": (task_duration_forecast, "predicted_minutes"),
    "overrun": (run_overrun_risk, "risk"),
    "failure": (task_failure_risk, "risk"),
}
OUTCOMES = {
    "duration": "later_durations",
    "overrun": "later_overruns",
    "failure": "later_failures",
}


@pytest.fixture(scope="module")
def sample(samples) -> str:
    return str(samples / "sf0.01")


def perturb_holdout_week(inputs: Inputs) -> dict:
    """Add a day to holdout durations and drop holdout failures, leaving training data unchanged."""
    is_holdout = col("execution_date") >= LAST_WEEK_START
    should_delay = is_holdout & expr("end_date >= start_date")
    end_date = when(should_delay, expr("end_date + INTERVAL 1 DAY")).otherwise(
        col("end_date")
    )
    holdout_tasks_df = inputs.tasks.where(is_holdout)
    return dict(
        dag_config=inputs.config,
        dag_runs=inputs.runs.withColumn("end_date", end_date),
        task_instances=inputs.tasks.withColumn("end_date", end_date),
        task_failures=inputs.failures.join(
            holdout_tasks_df, ["dag_id", "run_id", "task_id"], "anti"
        ),
    )


@pytest.fixture(scope="module")
def forecast(spark, sample, awkward):
    sources = dict(
        sample=sample,
        awkward=awkward,
        altered=perturb_holdout_week(Inputs(spark, sample)),
    )
    jobs = {
        f"{name} {dataset}": partial(job, spark, source)
        for name, (job, _) in FORECASTS.items()
        for dataset, source in sources.items()
    }
    futures = run_in_parallel(spark, jobs, "forecast")
    return lambda name, dataset: sort_by_keys(futures[f"{name} {dataset}"].result())


def sort_by_keys(table) -> pd.DataFrame:
    pdf = table.to_pandas()
    return pdf.sort_values(
        [name for name in pdf if name.endswith("_id")], ignore_index=True
    )


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
@pytest.mark.parametrize("name", FORECASTS)
def test_every_holdout_row_has_label_and_valid_prediction(
    request, forecast, name, dataset
):
    actual = forecast(name, dataset)
    column = FORECASTS[name][1]
    expected = run_named_statement(request.getfixturevalue(dataset), OUTCOMES[name])
    pd.testing.assert_frame_equal(actual.drop(columns=column), sort_by_keys(expected))
    assert actual[column].between(0, 1 if column == "risk" else 1e6).all()


@pytest.mark.parametrize("name", FORECASTS)
def test_holdout_labels_do_not_leak_into_predictions(forecast, name):
    original = forecast(name, "sample")
    perturbed = forecast(name, "altered")
    column = FORECASTS[name][1]
    assert not original.drop(columns=column).equals(perturbed.drop(columns=column))
    np.testing.assert_allclose(original[column], perturbed[column], rtol=1e-6)


def test_duration_forecast_halves_median_baseline_error(forecast, sample):
    durations = run_named_statement(sample, "timed_tasks").to_pandas()
    median = durations.minutes[durations.execution_date < LAST_WEEK_START].median()
    predictions = forecast("duration", "sample")

    def log_mae(predicted) -> float:
        return np.abs(np.log1p(predicted) - np.log1p(predictions.actual_minutes)).mean()

    assert log_mae(predictions.predicted_minutes) <= log_mae(median) / 2


@pytest.mark.parametrize(
    ("name", "outcome"), [("overrun", "overran"), ("failure", "had_failure")]
)
def test_risk_scores_meet_auc_and_calibration_thresholds(forecast, name, outcome):
    predictions = forecast(name, "sample")
    assert compute_roc_auc(predictions.risk, predictions[outcome]) >= 0.65
    assert predictions.risk.mean() == pytest.approx(
        predictions[outcome].mean(), rel=0.3
    )


def test_dag_clusters_explain_over_half_the_variance(spark, sample):
    dags = sort_by_keys(dag_behaviour_clusters(spark, sample).toArrow())
    expected = sort_by_keys(run_named_statement(sample, "dag_measures"))
    pd.testing.assert_frame_equal(dags.drop(columns="cluster_id"), expected)

    features = pd.concat(
        [np.log(dags.runs), np.log1p(dags.mean_minutes), dags.failure_rate], axis=1
    )
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(dags.cluster_id).transform("mean")
    assert set(dags.cluster_id) == set(range(5))
    assert (residuals**2).sum().sum() <= (features**2).sum().sum() / 2


def test_identical_dags_share_one_cluster(spark, tmp_path):
    timestamps = dict.fromkeys(
        ["execution_date", "start_date", "end_date"], LAST_WEEK_START
    )
    run = dict(run_id="r", state="success", is_backfill=False, **timestamps)
    source = write_inputs(
        tmp_path, {"dag_runs": [run | dict(dag_id=dag) for dag in "abc"]}
    )
    assert dag_behaviour_clusters(spark, source).toArrow()[
        "cluster_id"
    ].to_pylist() == [0, 0, 0]


def test_traces_cluster_by_cause_and_unseen_cause_is_flagged_novel(spark, tmp_path):
    # These stack traces are synthetic.
    causes = {
        "lookup": (
            "find_table",
            ["LookupError: no table `a`.`t{}`", "LookupError: {} is gone"],
        ),
        "memory": ("grow_buffer", ["MemoryError: cannot allocate {} MB"]),
        "network": (
            "send_request",
            ["Timeout: host {} is silent", "Timeout: no reply in {} s"],
        ),
        "unseen": ("check_quota", ["QuotaExceeded: {} files too many"]),
    }
    rng, jobs = random.Random(8), []
    for i in range(160):
        is_new = i >= 120
        cause = rng.choice([name for name in causes if is_new or name != "unseen"])
        function_name, messages = causes[cause]
        callers = rng.sample(
            ["main", "run_step", "read_input", "write_output", "retry"], 3
        )
        stack_frames = "".join(
            f"  line {i}, in {name}\n" for name in [*callers, function_name]
        )
        jobs.append(
            dict(dag_id="d", run_id=str(i), task_id=cause)
            | dict(error=f"Traceback:\n{stack_frames}{rng.choice(messages).format(i)}")
            | dict(finished_at=LAST_WEEK_START + timedelta(minutes=i - 120))
        )
    source = write_inputs(tmp_path, {"job_results": jobs + jobs[:9]})

    actual = error_trace_clusters(spark, source).toArrow().to_pandas()
    assert len(actual) == len(jobs) and actual.is_new.sum() == 40
    assert (actual.is_novel == (actual.task_id == "unseen")).all()
    pairs = actual[~actual.is_novel][["task_id", "cluster_id"]].drop_duplicates()
    assert len(pairs) == pairs.task_id.nunique() == pairs.cluster_id.nunique() == 3


def test_injected_anomalies_are_flagged_with_their_cause(spark, tmp_path):
    rng, runs, tasks = random.Random(9), [], []
    for i in range(120):
        current_time = LAST_WEEK_START + timedelta(hours=i)
        run = dict(
            dag_id="d", run_id=str(i), execution_date=current_time, state="success"
        )
        runs.append(run | dict(is_backfill=False))
        for task_id, median_minutes in {"short": 2, "long": 40}.items():
            gap = {(2, "long"): 4.5, (4, "long"): 30}.get(
                (i, task_id), rng.uniform(0.1, 0.2)
            )
            sampled_minutes = median_minutes * math.exp(rng.gauss(0, 0.1))
            minutes = 30 if (i, task_id) == (1, "short") else sampled_minutes
            start = current_time + timedelta(minutes=gap)
            current_time = start + timedelta(minutes=minutes)
            tasks.append(
                run | dict(task_id=task_id, start_date=start, end_date=current_time)
            )
    tables = dict(
        dag_definitions=[dict(dag_id="d", task_ids=["short", "long"])],
        dag_runs=runs,
        task_instances=tasks,
        task_failures=[
            runs[3] | dict(task_id="long", attempt=attempt) for attempt in (1, 2, 3, 4)
        ],
    )

    scores = (
        run_anomaly_scores(spark, write_inputs(tmp_path, tables)).toArrow().to_pandas()
    )
    assert len(scores) == len(runs)
    anomalies = scores[scores.is_anomaly].sort_values("run_id")[
        ["run_id", "factor", "task_id"]
    ]
    assert anomalies.values.tolist() == [
        ["1", "duration", "short"],
        ["2", "gap", "long"],
        ["3", "retries", "long"],
    ]
    assert scores[scores.breaks_fixed_limit].run_id.tolist() == ["4"]


def test_predictions_are_stable_when_one_training_example_is_added(spark):
    def predict(train_size: int) -> np.ndarray:
        run_date = when(col("id") < 0, LAST_WEEK_START).otherwise(
            LAST_WEEK_START - timedelta(1)
        )
        id_cols = alias_columns(
            dag_id="pmod(id, 4)", task_id="pmod(id, 40)", run_id="id"
        )
        examples_df = spark.range(-40, train_size).select(
            "id", *id_cols, run_date.alias("execution_date")
        )
        label = expr("pmod(hash(id), 5) < dag_id")
        groupings = [["dag_id"], ["task_id"]]
        predictions_df = predict_from_history(
            examples_df, label, groupings, LAST_WEEK_START, "binomial", prior_weight=4
        )
        return predictions_df.orderBy("id").toPandas().prediction.to_numpy()

    assert np.abs(predict(199) - predict(200)).mean() < 0.01
    assert np.isfinite(predict(0)).all() and np.isfinite(predict(1)).all()


def test_is_novel_is_null_without_historical_failures(spark, awkward):
    clusters_df = error_trace_clusters(
        spark, awkward, learn_before=LAST_WEEK_START - timedelta(999)
    )
    assert clusters_df.select("is_new", "is_novel").distinct().collect() == [
        (True, None)
    ]
