"""Tests for every job's results and execution on sample, edge-case, skewed and empty inputs."""

import re
from functools import partial

import pytest

from pipewatch.jobs import discover_jobs
from pipewatch.operators.groups import MAX_GROUP_ROWS_CONF
from pipewatch.statements import has_statement
from tests import brute_force
from tests.skewed import HOT_ROWS, write_skewed_inputs
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_in_parallel,
    run_named_statement,
    write_inputs,
)

JOBS = discover_jobs()
SQL_JOBS = [name for name in JOBS if has_statement(name)]
DATASETS = ["sample", "awkward", "skewed", "empty"]

# Lower the thresholds so the skewed inputs count as large: disable broadcasts and split hot keys.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    MAX_GROUP_ROWS_CONF: str(HOT_ROWS // 10),
}


@pytest.fixture(scope="module")
def folders(samples, awkward, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(samples / "sf0.001"),
        "awkward": awkward,
        "skewed": write_skewed_inputs(
            samples / "sf0.001", tmp_path_factory.mktemp("skewed")
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def result_of(spark, folders, request):
    """Return a cached result lookup that runs all selected jobs on a dataset on first access."""
    selected_jobs = {
        item.callspec.params.get("name")
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    }
    results = {}

    def get_result(dataset: str, name: str):
        if dataset not in results:
            session = spark.newSession()
            for key, value in (
                LARGE_DATA_SETTINGS.items() if dataset == "skewed" else ()
            ):
                session.conf.set(key, value)
            actions = {
                n: partial(JOBS[n], session, folders[dataset])
                for n in JOBS
                if n in selected_jobs
            }
            results[dataset] = run_in_parallel(spark, actions, dataset)
        return results[dataset][name].result()

    return get_result


@pytest.fixture(scope="module")
def activity_of(spark, event_log, result_of):
    metrics_by_job = {}

    def get_metrics(name: str):
        result_of("skewed", name)
        if not metrics_by_job:
            metrics_by_job.update(event_log.activities(spark))
        return metrics_by_job[f"skewed:{name}"]

    return get_metrics


@pytest.mark.parametrize("name", SQL_JOBS)
@pytest.mark.parametrize("dataset", DATASETS)
def test_result_matches_reference_sql(result_of, folders, dataset, name):
    assert_same_table(
        result_of(dataset, name), run_named_statement(folders[dataset], name)
    )


@pytest.mark.parametrize("name", ["task_duration_baselines", "failure_incidents"])
@pytest.mark.parametrize("dataset", DATASETS)
def test_result_matches_brute_force(result_of, folders, dataset, name):
    assert_same_rows(
        result_of(dataset, name), getattr(brute_force, name)(folders[dataset])
    )


@pytest.mark.parametrize("name", ["render_alerts"])
@pytest.mark.parametrize("dataset", DATASETS)
def test_outbox_contains_alerts_from_all_checks(result_of, folders, dataset, name):
    actual = result_of(dataset, name)
    expected = run_named_statement(folders[dataset], "addressed_alerts")
    assert_same_table(actual.select(expected.column_names), expected)
    assert len(actual["alert_id"].unique()) == actual.num_rows
    assert actual["subject"].null_count == actual["html_content"].null_count == 0


@pytest.mark.parametrize("name", JOBS)
def test_edge_case_inputs_produce_rows_and_empty_inputs_preserve_schema(
    result_of, name
):
    populated = result_of("awkward", name)
    empty = result_of("empty", name)
    assert populated.num_rows > 0
    assert (empty.schema.names, empty.schema.types) == (
        populated.schema.names,
        populated.schema.types,
    )


@pytest.mark.parametrize("name", JOBS)
def test_hot_keys_do_not_cause_task_skew(activity_of, name):
    for stage, row_counts in activity_of(name).rows_read.items():
        is_skewed = (
            max(row_counts) > 0.7 * HOT_ROWS and max(row_counts) > sum(row_counts) / 4
        )
        assert not is_skewed, f"the tasks of stage {stage} read {row_counts} rows"


@pytest.mark.parametrize("name", JOBS)
def test_plans_have_no_cross_join_python_udf_or_unpartitioned_window(activity_of, name):
    for plan in activity_of(name).plans:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan
        )
        assert not re.search(
            r"windowspecdefinition\((specified|[^,]* (ASC|DESC) NULLS)", plan
        )
