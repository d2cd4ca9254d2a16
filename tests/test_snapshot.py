"""Test snapshot load I/O and the reported counts for null, duplicate and invalid rows."""

from functools import partial

from pipewatch.functions.times import DAY
from pipewatch.plans.snapshot import metadata_snapshot_load
from pipewatch.settings import EXPORT_TIME
from tests.support import to_sorted_tuples, write_inputs

COUNT_COLUMNS = ("rows_read", "rows_repeated", "rows_rejected", "rows_stored")


def failure(task_id, attempt=1, days_ago=0, **overrides) -> dict:
    attempt_key = dict(dag_id="d", run_id="r", task_id=task_id, attempt=attempt)
    return (
        attempt_key
        | dict(duration=1.0, failed_at=EXPORT_TIME - days_ago * DAY)
        | overrides
    )


def test_load_writes_rows_once_without_scanning_other_partitions(
    spark, measure, tmp_path
):
    def load_snapshot(days_ago: int):
        rows = [failure(str(i), i % 100, days_ago) for i in range(2000)]
        source = write_inputs(tmp_path / str(days_ago), dict(task_failures=rows))
        return metadata_snapshot_load(spark, source, store=str(tmp_path / "store"))

    for metrics in measure(partial(load_snapshot, 1), partial(load_snapshot, 0)):
        assert metrics.rows_scanned < 3.1 * 2000
        assert metrics.rows_written < 1.1 * 2000


def test_load_counts_nulls_duplicates_and_fully_rejected_partitions(spark, tmp_path):
    rows = [failure("copied")] * 3 + [
        failure("copied", duration=2.0),
        failure(None, None),
    ]
    rows += [failure("bad", 0)] * 2 + [failure("bad", 0, duration=None)]
    rows += [failure(None, days_ago=1, duration=-1.0)]
    rows += [{}, {}, failure("undated", 0, failed_at=None)]
    source = write_inputs(tmp_path / "in", dict(task_failures=rows))
    store = str(tmp_path / "store")
    previous_source = write_inputs(
        tmp_path / "earlier", dict(task_failures=[failure("gone", days_ago=1)])
    )
    metadata_snapshot_load(spark, previous_source, store=store)
    for _ in range(2):
        assert to_sorted_tuples(
            metadata_snapshot_load(spark, source, store=store), "day", *COUNT_COLUMNS
        ) == [
            (EXPORT_TIME.date() - DAY, 1, 0, 1, 0),
            (EXPORT_TIME.date(), 8, 3, 2, 3),
            (None, 3, 1, 1, 1),
        ]
    stored_df = spark.read.parquet(f"{store}/task_failures.parquet")
    expected = [(None, 1), (None, 2), ("copied", 1), ("copied", 3)]
    assert to_sorted_tuples(stored_df, "task_id", "copies") == expected
    quarantine_df = spark.read.parquet(f"{store}/task_failures_quarantine.parquet")
    assert set(
        to_sorted_tuples(quarantine_df, "task_id", "duration", "reason", "copies")
    ) == {
        (None, -1.0, "negative_duration", 1),
        ("bad", 1.0, "attempt_below_one", 2),
        ("bad", None, "attempt_below_one", 1),
        ("undated", 1.0, "attempt_below_one", 1),
    }
