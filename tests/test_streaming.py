"""Streams give the same result however their input is cut up, and wherever they are stopped."""

import os
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pipewatch import schemas
from pipewatch.jobs import discover_jobs
from pipewatch.streaming.alerts import (
    stream_deadline_alerts,
    stream_monitor_alerts,
    stream_stall_alerts,
)
from pipewatch.streaming.failures import stream_failure_windows
from pipewatch.streaming.probes import stream_availability
from pipewatch.streaming.runner import Streaming
from tests.awkward import make_edge_case_tables
from tests.support import (
    INPUT_RELATIONS,
    arrow,
    assert_same_table,
    run_in_parallel,
    run_named_statement,
    utc,
    to_sorted_tuples,
    write_inputs,
)

STREAMING_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "stream" in (job.__kwdefaults__ or {})
}
LANDING_RELATIONS = (
    schemas.RUN_PAYLOADS,
    schemas.TASK_PAYLOADS,
    schemas.TASK_FAILURES,
    schemas.CATALOG_PROBES,
    schemas.STATE_UPDATES,
)
N_PARTS = 3


@dataclass(frozen=True)
class CrashBeforeCommit(Streaming):
    """Stops a stream at the worst moment: after a batch is written, before Spark notes that."""

    def run(self, stream, sink, checkpoint):
        def write_and_die(batch, batch_id):
            sink(batch, batch_id)
            if batch_id == 1:
                raise OSError("stopped for the test")

        super().run(stream, write_and_die, checkpoint)


def write_landing_file(
    folder: Path, relation: schemas.Relation, number: int, rows: list[dict]
) -> None:
    path = folder / f"{relation.name}.parquet" / f"{number}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow(relation, rows), path)
    os.utime(path, (number + 1, number + 1))


@pytest.fixture(scope="module")
def arrivals() -> dict[str, list[dict]]:
    """The change feed in order of receipt, and everything else in no order at all."""
    tables = make_edge_case_tables(seed=7)
    for rows in tables.values():
        random.Random(7).shuffle(rows)
    tables["state_updates"].sort(key=lambda update: update["received_at"])
    return tables


@pytest.fixture(scope="module")
def whole(arrivals, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("whole"), arrivals)


@pytest.fixture(scope="module")
def replays(spark, arrivals, whole, tmp_path_factory):
    def replay(job, folder: Path):
        def land_part(number: int) -> None:
            for relation in LANDING_RELATIONS:
                rows = arrivals[relation.name]
                part = rows[
                    len(rows) * number // N_PARTS : len(rows) * (number + 1) // N_PARTS
                ]
                write_landing_file(folder, relation, number, part)

        for relation in set(INPUT_RELATIONS) - set(LANDING_RELATIONS):
            shutil.copy(f"{whole}/{relation.name}.parquet", folder)
        target = {
            "outbox" if job.__name__.endswith("_alerts") else "table": str(
                folder / "target"
            )
        }
        if "switch_day" in job.__kwdefaults__:
            target["switch_day"] = date(2024, 4, 3)
        land_part(0)
        land_part(1)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job(
                spark,
                str(folder),
                stream=CrashBeforeCommit(files_per_batch=1),
                **target,
            )
        job(spark, str(folder), **target)
        land_part(2)
        if "feed_ended" in job.__kwdefaults__:
            target["feed_ended"] = True
        return job(spark, str(folder), stream=Streaming(files_per_batch=1), **target)

    runs = {
        n: partial(replay, job, tmp_path_factory.mktemp(n))
        for n, job in STREAMING_JOBS.items()
    }
    return run_in_parallel(spark, runs, "replay")


def update(
    number: int, clock: str, dag_id: str, run_id: str, due: str, **others
) -> dict:
    observed_at = utc(f"2024-04-06 {clock}")
    return (
        dict(
            update_id=number,
            dag_id=dag_id,
            run_id=run_id,
            run_state="running",
            is_backfill=False,
        )
        | dict(execution_date=utc(f"2024-04-06 {due}"))
        | dict(observed_at=observed_at, received_at=observed_at)
        | others
    )


def test_a_silent_run_overruns_and_superseded_runs_are_set_aside(spark, tmp_path):
    write_landing_file(
        tmp_path,
        schemas.DAG_CONFIG,
        0,
        [dict(dag_id="quiet", max_execution_minutes=60)],
    )
    outbox = tmp_path / "outbox"

    def after(number: int, *updates: dict) -> list[tuple]:
        write_landing_file(tmp_path, schemas.STATE_UPDATES, number, list(updates))
        alerts = stream_monitor_alerts(spark, str(tmp_path), outbox=str(outbox))
        return to_sorted_tuples(alerts, "alert_type", "run_id", "raised_at")

    not_yet_settled = after(
        0,
        update(1, "00:30", "quiet", "old", "00:30"),
        update(2, "01:00", "quiet", "new", "01:00"),
        update(3, "02:15", "unwatched", "r", "02:00"),
    )
    assert not_yet_settled == []
    settled = after(1, update(4, "02:15:01", "unwatched", "r", "02:00"))
    assert settled == [("runtime", "new", utc("2024-04-06 02:05"))]
    carried = max(outbox.glob("_checkpoints/*/standings/*"))
    assert to_sorted_tuples(spark.read.parquet(str(carried)), "run_id") == [("new",)]


def task(
    number: int, clock: str, run_id: str, task_id: str, state: str, **others
) -> dict:
    return update(
        number, clock, "d", run_id, "00:30", task_id=task_id, state=state, **others
    )


def at(clock: str):
    return utc(f"2024-04-06 {clock}")


def make_watermark_update(clock: str, **others) -> dict:
    return update(900 + int(clock[:2]), clock, "unwatched", "r", "00:00", **others)


# Each case is a job, the files of its feed, and its whole result.
FEED_CASES = {
    "the newer run turns out to be a backfill": (
        stream_monitor_alerts,
        [
            [
                update(1, "00:30", "d", "old", "00:30"),
                update(2, "00:40", "d", "new", "00:40"),
            ],
            [make_watermark_update("01:00")],
            [
                update(3, "01:05", "d", "new", "00:40", is_backfill=True),
                make_watermark_update("03:00"),
            ],
        ],
        [("runtime", "d", "old", None, at("01:35"))],
    ),
    "an old run is dated later": (
        stream_deadline_alerts,
        [
            [
                task(1, "00:30", "old", "a", "running"),
                update(2, "00:40", "d", "new", "00:40"),
            ],
            [make_watermark_update("10:00")],
            [make_watermark_update("11:00")],
            [update(3, "12:00", "d", "old", "00:50")],
            [
                make_watermark_update(
                    "13:00",
                    **dict.fromkeys(["observed_at", "received_at"], utc("2024-04-08")),
                )
            ],
        ],
        [("d", utc("2024-04-07 09:00"), "old", 1)],
    ),
    "an update from the future settles nothing": (
        stream_monitor_alerts,
        [
            [
                update(1, "01:00", "d", "r", "01:00"),
                make_watermark_update("03:00", received_at=at("01:05")),
            ],
            [update(2, "01:30", "d", "r", "01:00", run_state="success")],
        ],
        [],
    ),
    "a task never shows up, and another is queued again hours later": (
        stream_stall_alerts,
        [
            [
                task(1, "01:00", "silent", "a", "success", end_date=at("01:00")),
                task(2, "01:00", "cleared", "a", "success", end_date=at("01:00")),
                task(3, "01:10", "cleared", "b", "running"),
            ],
            [make_watermark_update("12:00")],
            [make_watermark_update("13:00")],
            [
                task(4, "13:58", "cleared", "b", "queued"),
                make_watermark_update("15:00"),
            ],
        ],
        [
            ("d", "cleared", "b", "a", at("14:00"), 780.0),
            ("d", "silent", "b", "a", at("01:10"), 10.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def feed_results(spark, tmp_path_factory):
    def run_case(name: str, restarts: bool, folder: Path) -> list[tuple]:
        job, files, _ = FEED_CASES[name]
        write_landing_file(
            folder, schemas.DAG_CONFIG, 0, [dict(dag_id="d", max_execution_minutes=60)]
        )
        write_landing_file(
            folder, schemas.DAG_DEFINITIONS, 0, [dict(dag_id="d", task_ids=["a", "b"])]
        )
        start = partial(job, spark, str(folder), outbox=str(folder / "outbox"))
        for number, updates in enumerate(files):
            write_landing_file(folder, schemas.STATE_UPDATES, number, updates)
            if restarts:
                start()
        return to_sorted_tuples(start(feed_ended=True), "*")

    runs = {
        f"{name} {restarts}": partial(
            run_case, name, restarts, tmp_path_factory.mktemp("feed")
        )
        for name in FEED_CASES
        for restarts in (True, False)
    }
    return run_in_parallel(spark, runs, "feed")


@pytest.mark.parametrize("restarts", [False, True])
@pytest.mark.parametrize("name", FEED_CASES)
def test_hand_worked_feeds_in_one_batch_and_across_restarts(
    feed_results, name, restarts
):
    assert feed_results[f"{name} {restarts}"].result() == FEED_CASES[name][2]


def test_feed_checks_in_many_small_batches(spark, arrivals, whole, tmp_path):
    updates = arrivals["state_updates"]
    for number, start in enumerate(range(0, len(updates), 350)):
        write_landing_file(
            tmp_path, schemas.STATE_UPDATES, number, updates[start : start + 350]
        )
    for name in ("dag_config", "dag_definitions"):
        shutil.copy(f"{whole}/{name}.parquet", tmp_path)
    jobs = (stream_monitor_alerts, stream_deadline_alerts, stream_stall_alerts)
    stream = Streaming(files_per_batch=1)
    runs = {
        job.__name__: partial(job, spark, str(tmp_path), stream=stream) for job in jobs
    }
    for name, result in run_in_parallel(spark, runs, "batches").items():
        assert_same_table(result.result(), run_named_statement(whole, name))


def test_failure_windows_count_a_file_that_lands_days_late(spark, tmp_path):
    later = dict.fromkeys(["observed_at", "received_at"], utc("2024-04-09"))
    first = task(1, "00:01", "r", "a", "failed")
    second = task(2, "00:06", "r", "b", "success")
    files = [
        [first, task(3, "00:00", "r", "c", "failed", **later)],
        [first],
        [second, second],
    ]
    for number, updates in enumerate(files):
        write_landing_file(tmp_path, schemas.STATE_UPDATES, number, updates)
    windows = stream_failure_windows(
        spark, str(tmp_path), stream=Streaming(files_per_batch=1)
    )
    assert to_sorted_tuples(windows, "window_start", "succeeded", "failed")[:5] == [
        (utc("2024-04-05 23:50"), 0, 1),
        (utc("2024-04-05 23:55"), 1, 1),
        (at("00:00"), 1, 1),
        (at("00:05"), 1, 0),
        (utc("2024-04-08 23:50"), 0, 1),
    ]


def test_a_stream_can_keep_running(spark, tmp_path):
    probe = dict(
        database_name="a", table_name="t", ok=True, probed_at=utc("2024-04-06 00:00")
    )
    write_landing_file(tmp_path, schemas.CATALOG_PROBES, 0, [probe])
    session = spark.newSession()
    table = tmp_path / "table"
    options = dict(
        databases=["a"], table=str(table), stream=Streaming(every=timedelta(seconds=1))
    )
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(stream_availability, session, str(tmp_path), **options)
        while not running.done() and not list(table.glob("_checkpoints/*/commits/0")):
            time.sleep(0.2)
        (query,) = session.streams.active
        try:
            later = [probe, probe | dict(table_name="u")]
            write_landing_file(tmp_path / "elsewhere", schemas.CATALOG_PROBES, 1, later)
            name = "catalog_probes.parquet/1.parquet"
            (tmp_path / name).hardlink_to(tmp_path / "elsewhere" / name)
            query.processAllAvailable()
        finally:
            query.stop()
    assert to_sorted_tuples(running.result(), "table_name") == [("t",), ("u",)]
