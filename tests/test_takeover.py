"""Test scan volume and join edge cases for the history table cutover."""

import json
from datetime import date
from functools import partial

from pipewatch.schemas import RUN_PAYLOADS, TASK_PAYLOADS
from pipewatch.streaming.takeover import task_history_takeover
from tests.support import utc, to_sorted_tuples, write_inputs
from tests.test_streaming import write_landing_file

CUTOVER_DAY = date(2024, 4, 3)
EARLY = utc("2024-04-02 08:00")
LATE = utc("2024-04-06 08:00")


# All responses are synthetic test data.
def make_poll(poll_id, run_id, fetched_at) -> dict:
    payload = json.dumps({"dag_runs": [{"dag_run_id": run_id}]})
    return dict(poll_id=poll_id, dag_id="d", fetched_at=fetched_at, payload=payload)


def make_response(poll_id, run_id, *task_ids) -> dict:
    payload = json.dumps([{"task_id": task_id} for task_id in task_ids])
    return dict(
        poll_id=poll_id, dag_id="d", run_id=run_id, fetched_at=LATE, payload=payload
    )


def test_cutover_has_bounded_read_amplification(spark, measure, tmp_path):
    polls = [
        make_poll(poll_id, "r", EARLY if poll_id < 750 else LATE)
        for poll_id in range(1000)
    ]
    responses = [make_response(poll_id, "r", "t") for poll_id in range(1000)]
    source = write_inputs(
        tmp_path / "inputs", dict(run_payloads=polls, task_payloads=responses)
    )
    table_path = str(tmp_path / "history")
    (metrics,) = measure(
        lambda: task_history_takeover(
            spark, source, switch_day=CUTOVER_DAY, table=table_path
        ).columns
    )
    daily_counts_df = spark.read.parquet(table_path).groupBy("date").count()
    assert to_sorted_tuples(daily_counts_df, "*") == [
        (date(2024, 4, 1), 750),
        (date(2024, 4, 5), 250),
    ]
    assert metrics.rows_scanned < 5.5 * (len(polls) + len(responses))


def test_join_handles_nulls_duplicates_and_reused_poll_ids_across_batches(
    spark, tmp_path
):
    table_path = str(tmp_path / "history")
    run_job = partial(
        task_history_takeover,
        spark,
        str(tmp_path),
        switch_day=CUTOVER_DAY,
        table=table_path,
    )
    polls = [
        make_poll(1, "a", EARLY),
        make_poll(2, "a", LATE),
        make_poll(3, "a", None),
        make_poll(4, "a", EARLY),
    ]
    polls += [
        make_poll(None, "a", LATE),
        make_poll(5, "a", LATE) | dict(payload=None),
        make_poll(6, "a", LATE),
    ]
    responses = [
        make_response(1, "a", "twin", "twin"),
        make_response(1, "b", "other run"),
        make_response(2, "a", "late"),
    ]
    responses += [
        make_response(2, None, "no run"),
        make_response(None, "a", "no poll"),
        make_response(3, "a", "undated"),
    ]
    responses += [
        make_response(5, "a", "blank poll"),
        make_response(6, "a") | dict(payload=None),
    ]
    write_landing_file(tmp_path, RUN_PAYLOADS, 0, polls * 2)
    write_landing_file(tmp_path, TASK_PAYLOADS, 0, responses * 2)
    initial_rows = [
        ("late", "2024-04-05"),
        *[("twin", "2024-04-01")] * 2,
        ("undated", None),
    ]
    assert to_sorted_tuples(run_job(), "task_id", "date") == initial_rows

    write_landing_file(
        tmp_path, RUN_PAYLOADS, 1, [make_poll(1, "b", LATE), make_poll(2, "a", EARLY)]
    )
    write_landing_file(
        tmp_path,
        TASK_PAYLOADS,
        1,
        [make_response(2, "a", "changed"), make_response(4, "a", "awaited")],
    )
    new_rows = [("awaited", "2024-04-01"), ("other run", "2024-04-05")]
    assert to_sorted_tuples(run_job(), "task_id", "date") == sorted(
        initial_rows + new_rows
    )
