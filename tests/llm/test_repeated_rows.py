from collections import Counter

import pytest
from pyspark.sql.functions import lit

from pipewatch.folders import materialize
from pipewatch.llm import jaccard, mixing, substrings
from pipewatch.llm.repeated_rows import collapse_duplicates, expand_duplicates
from tests.event_log import SUBJECT_PROPERTY
from tests.llm.corpus import collect_multiset, frame, generate_text

N_COPIES = 6_000
HOT_TEXT = generate_text(0, 35)

# Simulate a large corpus: disable automatic broadcast joins and split skewed join partitions.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def spread_result(spark, event_log, request):
    """Return a helper that runs an operator and asserts that there is no task skew.

    The input table consists mostly of duplicates of a single row.
    """
    session = spark.newSession()
    for setting, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(setting, value)
    rows = [(0, HOT_TEXT)] * N_COPIES + [
        (1, f"{HOT_TEXT} more"),
        (2, generate_text(2, 40)),
    ]
    docs = materialize(frame(session, rows).withColumn("source", lit("web")), "hot")

    def run_and_check_skew(operator, *columns: str) -> Counter:
        spark.sparkContext.setLocalProperty(SUBJECT_PROPERTY, request.node.name)
        result = collect_multiset(operator(docs), *columns)
        task_row_counts = event_log.activities(spark)[
            request.node.name
        ].rows_read.values()
        assert max(map(max, task_row_counts)) < N_COPIES * 2 / 3
        return result

    return run_and_check_skew


def test_collapse_and_expand_duplicates_round_trip(spark):
    row_counts = {1: 1, 2: 2, 3: 9, 4: 10, 5: 500}
    rows = [
        (doc, f"text {doc}") for doc, count in row_counts.items() for _ in range(count)
    ]
    docs = frame(spark, rows, clashing=False).toDF("doc", "text")
    collapsed_df = materialize(collapse_duplicates(docs, docs.select("doc")), "counted")
    assert collect_multiset(collapsed_df, "doc", "n_rows") == Counter(
        row_counts.items()
    )
    expected = [
        (doc, f"text {doc}", copy_index)
        for doc, count in row_counts.items()
        for copy_index in range(count)
    ]
    assert collect_multiset(
        expand_duplicates(collapsed_df), "doc", "text", "copy"
    ) == Counter(expected)


def test_jaccard_join_avoids_skew_from_duplicate_rows(spread_result):
    actual = spread_result(
        jaccard.similar_groups, "doc_id", "component_id", "component_size"
    )
    assert actual == {
        (0, 0, N_COPIES + 1): N_COPIES,
        (1, 0, N_COPIES + 1): 1,
        (2, 2, 1): 1,
    }


def test_substring_dedup_avoids_skew_from_duplicate_rows(spread_result):
    actual = spread_result(substrings.remove_repeats, "doc_id", "n_words", "n_removed")
    assert actual == {(0, 35, 35): N_COPIES, (1, 36, 35): 1, (2, 40, 0): 1}


def test_mixing_avoids_skew_from_duplicate_rows(spread_result):
    config = mixing.MixtureConfig(block_tokens=1_000)
    actual = spread_result(lambda docs: mixing.mix(docs, config), "doc_id")
    assert actual == {(0,): N_COPIES, (1,): 1, (2,): 1}
