"""Test batch job output tables, idempotent reruns and failure recovery."""

import logging
from datetime import date, timedelta

import pytest
from pipewatch.plans import alerts, availability, payloads, resolutions, snapshot
from pipewatch.schemas import PLAIN_AVAILABILITY, TASK_INSTANCES
from pipewatch.settings import EXPORT_TIME
from pipewatch.storage.tables import Table
from pipewatch.streaming.payloads import stream_task_history
from tests.support import (
    assert_same_rows,
    frame,
    to_records,
    run_sql,
    run_named_statement,
    to_sorted_tuples,
    write_inputs,
)

MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)
POLL = dict(poll_id=1, dag_id="d", run_id="r", fetched_at=EXPORT_TIME)


def test_quarantine_is_idempotent_and_preserves_raw_payloads(spark, awkward, tmp_path):
    for _ in range(2):
        summary_df = payloads.payload_quarantine(spark, awkward, table=str(tmp_path))
    assert_same_rows(summary_df, run_named_statement(awkward, "payload_quarantine"))
    quarantine_df = spark.read.parquet(str(tmp_path))
    quarantined_rows = to_sorted_tuples(
        quarantine_df.filter("source = 'run'"), "poll_id", "payload"
    )
    source_rows = to_records(
        run_sql(awkward, "SELECT poll_id, payload FROM run_payloads")
    )
    assert set(quarantined_rows) <= {tuple(row.values()) for row in source_rows}


def test_reports_are_appended_and_backfill_is_idempotent(spark, awkward, tmp_path):
    table = str(tmp_path)
    for as_of in (EXPORT_TIME - timedelta(minutes=15), EXPORT_TIME):
        stored_df = availability.table_availability_report(
            spark, awkward, databases=["a", "a"], as_of=as_of, table=table
        )
    assert to_sorted_tuples(stored_df.groupBy("database_name").count(), "*") == [
        ("a", 6)
    ]
    for _ in range(2):
        backfilled_df = availability.availability_backfill(spark, awkward, table=table)
        assert_same_rows(
            backfilled_df, run_named_statement(awkward, "availability_backfill")
        )


def write_probe_inputs(folder, *outcomes: tuple[int, bool]) -> str:
    """Write inputs for one table, with a probe per ``(minutes before export, ok)`` pair."""
    table = dict(database_name="db", table_name="t")
    probes = [
        table | dict(probed_at=EXPORT_TIME - minutes_ago * MINUTE, ok=ok)
        for minutes_ago, ok in outcomes
    ]
    tables = dict(
        monitored_databases=[table], catalog_tables=[table], catalog_probes=probes
    )
    return write_inputs(folder, tables)


def test_backfill_overwrites_matching_reports_and_preserves_others(spark, tmp_path):
    table = str(tmp_path / "table")
    source = write_probe_inputs(tmp_path / "first", (10, False))
    availability.table_availability_report(
        spark, source, as_of=EXPORT_TIME - MINUTE, table=table
    )
    availability.availability_backfill(spark, source, table=table)
    source = write_probe_inputs(tmp_path / "second", (10, False), (5, True))
    stored_df = availability.availability_backfill(spark, source, table=table)
    expected = [("AVAILABLE", EXPORT_TIME), ("UNAVAILABLE", EXPORT_TIME - MINUTE)]
    assert to_sorted_tuples(stored_df, "status", "timestamp") == expected


def test_status_changes_alert_once_with_four_column_schema(spark, tmp_path):
    old_report = dict(
        database_name="db", table_name="t", timestamp=EXPORT_TIME - 90 * DAY
    )
    frame(
        spark, PLAIN_AVAILABILITY, old_report | dict(status="AVAILABLE")
    ).write.saveAsTable("plain")
    source = write_probe_inputs(tmp_path / "inputs", (35, False), (5, True))
    outbox = str(tmp_path / "outbox")
    for minutes_ago in (30, 15, 0, 0):
        stored_df = availability.availability_change_alerts(
            spark,
            source,
            as_of=EXPORT_TIME - minutes_ago * MINUTE,
            table="catalog:plain",
            outbox=outbox,
        )
    alert_types = [
        alert_type
        for _, alert_type in to_sorted_tuples(stored_df, "timestamp", "alert_type")
    ]
    assert alert_types == [None, "table_down", None, "table_back"]
    assert spark.table("plain").columns == list(PLAIN_AVAILABILITY.columns)
    assert to_sorted_tuples(spark.read.parquet(outbox), "html_content") == [
        ("<p>The table `db`.`t` is now AVAILABLE.</p>",),
        ("<p>The table `db`.`t` is now UNAVAILABLE.</p>",),
    ]


def test_archive_retry_does_not_double_count_reports(spark, tmp_path, monkeypatch):
    source = write_probe_inputs(
        tmp_path / "in", (125, True), (110, True), (50, True), (35, False), (5, False)
    )
    tables = dict(table=str(tmp_path / "table"), archive=str(tmp_path / "archive"))
    availability.availability_backfill(spark, source, table=tables["table"])
    cutoffs = [EXPORT_TIME - 60 * MINUTE, EXPORT_TIME]
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Table, "rewrite", None)
        availability.availability_archive(spark, source, cutoffs=cutoffs, **tables)
    combined_df = availability.availability_archive(
        spark, source, cutoffs=cutoffs, **tables
    )
    assert to_sorted_tuples(
        combined_df, "first_at", "last_at", "status", "reports", "archived"
    ) == [
        (EXPORT_TIME - 120 * MINUTE, EXPORT_TIME - 45 * MINUTE, "AVAILABLE", 3, True),
        (EXPORT_TIME - 30 * MINUTE, EXPORT_TIME - 30 * MINUTE, "UNAVAILABLE", 1, True),
        (EXPORT_TIME, EXPORT_TIME, "UNAVAILABLE", 1, False),
    ]
    with pytest.raises(ValueError, match="together"):
        availability.availability_archive(
            spark, source, cutoffs=cutoffs, table=tables["table"]
        )


def test_updated_export_overwrites_partitions_even_with_empty_output(spark, tmp_path):
    run = dict(
        dag_id="d", run_id="r", execution_date=EXPORT_TIME, start_date=EXPORT_TIME
    )
    store = str(tmp_path / "store")
    for i, num_rejected in enumerate([0, 1, 0]):
        runs = [run | dict(end_date=EXPORT_TIME - num_rejected * MINUTE)]
        source = write_inputs(tmp_path / str(i), dict(dag_runs=runs))
        report_df = snapshot.metadata_snapshot_load(spark, source, store=store)
        counts = to_sorted_tuples(
            report_df, "rows_read", "rows_rejected", "rows_stored"
        )
        assert counts == [(1, num_rejected, 1 - num_rejected)]
    assert spark.read.parquet(f"{store}/dag_runs_quarantine.parquet").isEmpty()


def test_pending_start_alerts_are_raised_and_resolved_only_once(
    spark, awkward, tmp_path
):
    outbox = str(tmp_path / "outbox")
    table = str(tmp_path / "closings")
    raised_alerts = to_records(
        alerts.pending_start_alerts(spark, awkward, outbox=outbox)
    )
    assert any(alert["pending"] for alert in raised_alerts)
    assert alerts.pending_start_alerts(
        spark, awkward, outbox=outbox, once=True
    ).isEmpty()
    for _ in range(2):
        resolutions_df = resolutions.alert_resolutions(
            spark, awkward, outbox=outbox, table=table
        )
    assert (
        resolutions_df.count()
        == spark.read.parquet(outbox).count()
        == len(raised_alerts)
    )
    assert (
        spark.read.parquet(table).count()
        == resolutions_df.filter("resolution <> 'open'").count()
    )
