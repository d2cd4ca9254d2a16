"""Test reports against reference SQL and on a corpus with hot keys and invalid UTF-8."""

import re
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pipewatch.llm import queries
from tests.llm.corpus import apply_random_edits, generate_text
from tests.support import assert_same_table, run_in_parallel, run_sql

HOT_ROWS = 2_000
NATIVE_REPORTS = ["exact_dedup", "secret_scan", "source_mixture"]
REPORTS = [
    *NATIVE_REPORTS,
    "bpe_round_trip",
    "jaccard_groups",
    "license_scan",
    "pii_surrogates",
    "quality_votes",
    "substring_dedup",
    "url_verdicts",
]

# Lower the thresholds so that Spark treats the test corpus as a large dataset.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    queries.SURROGATE_SECRET_CONF: "key of the test",
}


@pytest.mark.parametrize("name", ["exact_dedup", "substring_dedup", "jaccard_groups"])
def test_result_matches_reference_sql(spark, corpus, name):
    actual = getattr(queries, name)(spark, corpus).toArrow()
    assert_same_table(actual, run_sql(corpus, queries.get_reference_sql(name)))


@pytest.fixture(scope="module")
def activities(spark, event_log, tmp_path_factory):
    """Run every report on a skewed corpus and return the logged plans and task metrics.

    A third of the documents are exact duplicates of one text, another third are its
    near duplicates, and all share a common passage.
    """
    # The email address and credential are synthetic test data.
    passage = f"{generate_text(1, 40)} nobody@example.org user=bob token=madeup All rights reserved."
    base_text = f"{generate_text(2, 60)} {passage}"
    texts = [
        text.encode()
        for n in range(HOT_ROWS)
        for text in (
            base_text,
            apply_random_edits(base_text, n, 1),
            f"{generate_text(n + 3, 60)} {passage}",
        )
    ]
    texts[-1] += b" not \xff UTF-8 \xc3"
    ids = range(len(texts))
    sources = [f"cold{n}" if n % 3 else "hot" for n in ids]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": pa.array(texts).view(pa.string()),
            "source": sources,
        },
        "pages": {
            "page_id": ids,
            "url": [f"http://{sources[n]}.example.net/{n}" for n in ids],
        },
        "labels": {
            "doc_id": ids,
            "quality": [n % 2 for n in ids],
            "toxic": [0] * len(ids),
        },
    }
    corpus_dir = tmp_path_factory.mktemp("hot")
    session = spark.newSession()
    for name, columns in tables.items():
        write_options = dict(max_rows_per_file=750, row_group_size=750)
        pq.write_to_dataset(
            pa.table(columns), corpus_dir / f"{name}.parquet", **write_options
        )
    for setting, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(setting, value)

    jobs = {
        name: partial(getattr(queries, name), session, str(corpus_dir))
        for name in REPORTS
    }
    for future in run_in_parallel(spark, jobs, "hot").values():
        assert future.result().num_rows > 0.9 * len(texts)
    return event_log.activities(spark)


@pytest.mark.parametrize("name", REPORTS)
def test_hot_keys_do_not_cause_task_skew(activities, name):
    for stage, rows_per_task in activities[f"hot:{name}"].rows_read.items():
        is_skewed = max(rows_per_task) > 0.9 * HOT_ROWS and max(
            rows_per_task
        ) > 0.3 * sum(rows_per_task)
        assert not is_skewed, f"the tasks of stage {stage} read {rows_per_task} rows"


@pytest.mark.parametrize("name", REPORTS)
def test_plans_avoid_cross_joins_and_unnecessary_python_udfs(activities, name):
    forbidden_pattern = (
        "CartesianProduct|NestedLoopJoin|EvalPython"
        + "|InArrow|InPandas" * (name in NATIVE_REPORTS)
    )
    assert not any(
        re.search(forbidden_pattern, plan) for plan in activities[f"hot:{name}"].plans
    )
