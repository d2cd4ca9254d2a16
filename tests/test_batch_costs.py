"""Tests that the cost of a small batch is independent of the amount of stored data."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql.functions import col, date_add, expr, lit

from pipewatch import schemas
from pipewatch.functions.columns import alias_columns
from pipewatch.settings import EXPORT_TIME
from pipewatch.storage.outbox import Outbox
from pipewatch.storage.tables import open_table
from pipewatch.storage.upsert import KeyedTable
from pipewatch.streaming.alerts import stream_monitor_alerts
from tests.support import to_sorted_tuples
from tests.test_storage import READINGS
from tests.test_streaming import write_landing_file, update

SIZES = (20_000, 200_000)


def test_upsert_does_not_scan_or_rewrite_table(spark, measure, tmp_path):
    def make_readings(count: int, value: int):
        day = date_add(lit(date(2024, 1, 1)), (col("id") % 3).cast("int"))
        return spark.range(count).select(
            *alias_columns(name="md5(string(id))", value=f"{value}L", day=day)
        )

    merge_exprs = alias_columns(value="max(value)")
    tables = [
        KeyedTable(open_table(spark, READINGS, f"{tmp_path}/{n}"), merge_exprs)
        for n in SIZES
    ]
    for table, size in zip(tables, SIZES):
        table.upsert(make_readings(size, 1))
    small_metrics, large_metrics = measure(
        *(partial(table.upsert, make_readings(3, 2)) for table in tables)
    )
    assert small_metrics.rows_written == large_metrics.rows_written == 3
    assert small_metrics.rows_scanned == large_metrics.rows_scanned <= 3

    expected = [(1, SIZES[0] - 3), (2, 3)]
    assert to_sorted_tuples(tables[0].read().groupBy("value").count(), "*") == expected
    tables[0].compact()
    assert (
        to_sorted_tuples(tables[0].table.read().groupBy("value").count(), "*")
        == expected
    )


def test_send_once_deduplicates_old_alerts_with_bounded_scan(spark, measure, tmp_path):
    def send_alerts(outbox: Outbox, start: int, end: int, raised_at) -> None:
        findings_df = spark.range(start, end).selectExpr(
            "*", "'custom' alert_type", "id AS run_id"
        )
        outbox.send(findings_df, None, raised_at, once=True)

    outboxes = [Outbox(spark, f"{tmp_path}/{size}") for size in SIZES]
    for outbox, size in zip(outboxes, SIZES):
        send_alerts(outbox, 0, size, expr("timestamp_seconds(id % 5 * 86400)"))
        send_alerts(outbox, -9, -8, EXPORT_TIME - timedelta(minutes=10))
        send_alerts(outbox, -8, -7, EXPORT_TIME - timedelta(minutes=5))
    small_metrics, large_metrics = measure(
        *(partial(send_alerts, outbox, -1, 2, EXPORT_TIME) for outbox in outboxes)
    )
    assert small_metrics.rows_written == large_metrics.rows_written == 1
    # Each of the three ID lookups scans one 500-row page in each of the ledger's two large files.
    assert large_metrics.rows_scanned <= small_metrics.rows_scanned < 3_100


def test_monitor_does_not_scan_archive_for_new_runs(spark, measure, tmp_path):
    write_landing_file(tmp_path, schemas.DAG_CONFIG, 0, [dict(dag_id="d")])
    run_stream = partial(
        stream_monitor_alerts, spark, str(tmp_path), outbox=str(tmp_path / "outbox")
    )

    def write_run_updates(batch_id: int) -> None:
        run_times = [f"{hour:02}:00" for hour in range(4 * batch_id, 4 * batch_id + 4)]
        updates = [update(int(t[:2]), t, "d", f"scheduled__{t}", t) for t in run_times]
        write_landing_file(tmp_path, schemas.STATE_UPDATES, batch_id, updates)

    for batch_id in range(2):
        write_run_updates(batch_id)
        run_stream()
    write_run_updates(2)
    (metrics,) = measure(run_stream)
    scans = [
        line
        for plan in metrics.plans
        for line in plan.splitlines()
        if "Location:" in line
    ]
    assert any("retired/bounds" in line for line in scans)
    assert not any("retired/standings" in line for line in scans)
