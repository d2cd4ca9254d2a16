"""Tests that rows per write task stay bounded as a daily partition grows."""

from datetime import timedelta
from functools import partial

from pipewatch.plans.availability import availability_backfill
from tests.support import run_in_parallel, to_records, utc, write_inputs

TABLES, SWEEPS = 22_000, 95


def test_backfill_splits_large_daily_partition_across_tasks(spark, event_log, tmp_path):
    catalog_rows = [
        dict(database_name="db", table_name=f"t{index}") for index in range(TABLES)
    ]
    probe_times = [
        utc("2024-04-07") + index * timedelta(minutes=15) for index in range(SWEEPS)
    ]
    probes = [
        table | dict(probed_at=ts, ok=True)
        for table, ts in zip(catalog_rows, probe_times)
    ]
    tables = dict(
        monitored_databases=catalog_rows[:1],
        catalog_tables=catalog_rows,
        catalog_probes=probes,
    )
    input_dir = write_inputs(tmp_path / "inputs", tables)
    run_backfill = partial(
        availability_backfill, spark, input_dir, table=str(tmp_path / "table")
    )

    def count_by_status():
        return run_backfill().groupBy("status").count().orderBy("status")

    for run_label in ("first", "again"):
        status_counts = run_in_parallel(
            spark, {run_label: count_by_status}, "large day"
        )[run_label].result()
        assert to_records(status_counts) == [
            dict(status="AVAILABLE", count=SWEEPS),
            dict(status="UNAVAILABLE", count=(TABLES - 1) * SWEEPS),
        ]
        rows_read_by_stage = event_log.activities(spark)[
            f"large day:{run_label}"
        ].rows_read
        assert max(map(max, rows_read_by_stage.values())) <= 1_000_000
