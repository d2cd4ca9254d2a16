"""Test the cost of multi-pass outbox merges and which pass alerts on edge-case failures."""

from datetime import timedelta, timezone
from functools import partial

from pipewatch.functions.times import DAY, HOUR
from pipewatch.plans.alerts import alert_outbox_merge
from pipewatch.settings import EXPORT_TIME
from tests.support import to_sorted_tuples, write_inputs

FIRST, SECOND, THIRD = (EXPORT_TIME - days * DAY for days in (2, 1, 0))


# The error messages are synthetic.
def make_failed_job(task_id, finished_at, error="broken") -> dict:
    return dict(
        dag_id="d", run_id="r", task_id=task_id, error=error, finished_at=finished_at
    )


def test_later_passes_do_not_reshuffle_earlier_failures(spark, measure, tmp_path):
    initial_jobs = [make_failed_job(str(i), FIRST) for i in range(2000)]
    jobs = [
        *initial_jobs,
        make_failed_job("second", SECOND),
        make_failed_job("third", THIRD),
    ]
    source = write_inputs(tmp_path / "in", dict(job_results=jobs))
    outbox = str(tmp_path / "outbox")
    (metrics,) = measure(partial(alert_outbox_merge, spark, source, outbox=outbox))
    counts_df = spark.read.parquet(outbox).groupBy("raised_at").count()
    assert to_sorted_tuples(counts_df, "*") == [
        (FIRST, len(initial_jobs)),
        (SECOND, 1),
        (THIRD, 1),
    ]
    # Each failure is shuffled once for deduplication, and its ID once for the sorted ledger write.
    assert sum(map(sum, metrics.rows_read.values())) < 3 * len(jobs)


def test_dag_config_is_scanned_once_across_passes(spark, measure, tmp_path):
    config = [dict(dag_id=str(i)) for i in range(2000)]
    jobs = [
        make_failed_job(str(timestamp), timestamp)
        for timestamp in (FIRST, SECOND, THIRD)
    ]
    source = write_inputs(tmp_path, dict(dag_config=config, job_results=jobs))
    (metrics,) = measure(partial(alert_outbox_merge, spark, source))
    assert metrics.rows_scanned < 1.5 * len(config)


def test_first_matching_pass_sets_raised_at_for_out_of_order_passes(spark, tmp_path):
    jobs = [make_failed_job("copied", FIRST)] * 2 + [
        make_failed_job("unfinished", None)
    ]
    jobs += [
        make_failed_job("again", SECOND),
        make_failed_job("again", THIRD, "broken anew"),
    ]
    jobs += [
        make_failed_job(None, SECOND + HOUR, ""),
        make_failed_job("passed", FIRST, None),
    ]
    outbox = str(tmp_path / "outbox")
    non_utc_tz = timezone(timedelta(hours=9))
    passes = [SECOND.astimezone(non_utc_tz), FIRST.replace(tzinfo=None), THIRD, THIRD]
    source = write_inputs(tmp_path / "first", dict(job_results=jobs))
    assert alert_outbox_merge(spark, source, passes=[], outbox=outbox).isEmpty()
    outbox_df = alert_outbox_merge(spark, source, passes=passes, outbox=outbox)
    expected = [(None, THIRD), ("again", SECOND), ("copied", SECOND)]
    assert to_sorted_tuples(outbox_df, "task_id", "raised_at") == expected

    jobs.append(make_failed_job("recorded late", FIRST))
    source = write_inputs(tmp_path / "second", dict(job_results=jobs))
    outbox_df = alert_outbox_merge(spark, source, passes=[THIRD], outbox=outbox)
    assert to_sorted_tuples(outbox_df, "task_id", "raised_at") == [
        *expected,
        ("recorded late", THIRD),
    ]
