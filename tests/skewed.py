"""Generate skewed test inputs by adding synthetic rows for a few hot keys."""

import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from pipewatch.settings import LAST_WEEK_START
from tests.support import INPUT_RELATIONS, arrow

HOT_ROWS = 3000
N_FILES = 8


def _make_hot_key_rows(
    rng: random.Random, database: str, num_rows: int
) -> dict[str, list[dict]]:
    def make_rows(row_factory: Callable[[int], dict]) -> list[dict]:
        return [row_factory(index) for index in range(num_rows)]

    def make_timestamp(index: int) -> datetime:
        return LAST_WEEK_START + timedelta(hours=8) * (index / num_rows - 0.5)

    def make_record(index: int) -> dict:
        """Build one run of the hot DAG, with the columns of all run-related relations."""
        execution_date = make_timestamp(index)
        end_date = execution_date + timedelta(minutes=rng.lognormvariate(0, 0.3))
        return dict(
            dag_id="hot",
            run_id=f"scheduled__{index}",
            task_id="load",
            execution_date=execution_date,
            is_backfill=False,
            state=rng.choices(["success", "failed", "running"], [90, 7, 3])[0],
            start_date=execution_date,
            end_date=end_date,
            max_retries=0,
            log_filepath="/logs",
            attempt=1,
            duration=1.0,
            error=f"Missing: `{database}`.`hot`",
            poll_id=-index,
            update_id=-index,
            task_index=0,
            **dict.fromkeys(["failed_at", "finished_at", "fetched_at"], execution_date),
            **dict.fromkeys(["observed_at", "received_at"], execution_date),
        )

    def make_poll(index: int) -> dict:
        payload = json.dumps({"dag_runs": [{"dag_run_id": f"scheduled__{index}"}]})
        return make_record(index) | dict(payload=payload)

    def make_probe(index: int) -> dict:
        ok = rng.random() < 0.5
        probed_at = make_timestamp(index)
        return dict(
            database_name=database, table_name="hot", ok=ok, probed_at=probed_at
        )

    dag_rows = make_rows(make_record)
    hot_run = dict(
        run_id=f"scheduled__{num_rows - 1}", execution_date=make_timestamp(num_rows - 1)
    )
    task_payload = dict(payload='[{"dag_id": "hot", "task_id": "load"}]')
    return dict(
        dag_definitions=[dict(dag_id="hot", task_ids=["load", "part_0"])],
        dag_config=[dict(dag_id="hot", max_execution_minutes=60)],
        dag_runs=dag_rows,
        task_instances=dag_rows
        + make_rows(lambda n: make_record(n) | hot_run | dict(task_id=f"part_{n}")),
        task_failures=dag_rows + dag_rows[:1] * num_rows,
        job_results=dag_rows + dag_rows[:1] * num_rows,
        run_payloads=make_rows(make_poll) + [make_poll(0)] * num_rows,
        task_payloads=[
            row | task_payload for row in dag_rows + dag_rows[:1] * num_rows
        ],
        state_updates=[
            row | dict(task_id=None) for row in dag_rows + dag_rows[:1] * num_rows
        ]
        + make_rows(lambda n: make_record(n) | hot_run | dict(update_id=-num_rows - n)),
        catalog_tables=[make_probe(0)] * num_rows,
        catalog_probes=(probes := make_rows(make_probe)) + probes[:1] * num_rows,
    )


def write_skewed_inputs(
    sample_dir: Path, output_dir: Path, hot_rows: int = HOT_ROWS
) -> str:
    """Write a sample export plus ``hot_rows`` rows per hot key, split across several files.

    The hot keys are one DAG and task, one run, one task instance's updates, one catalog table, and
    one repeated row in every relation that allows duplicates.
    """
    rng = random.Random(0)
    tables = {
        r.name: pq.read_table(sample_dir / f"{r.name}.parquet").to_pylist()
        for r in INPUT_RELATIONS
    }
    skewed_rows = _make_hot_key_rows(
        rng, tables["monitored_databases"][0]["database_name"], hot_rows
    )
    for relation in INPUT_RELATIONS:
        rows = tables[relation.name] + skewed_rows.get(relation.name, [])
        rng.shuffle(rows)
        table_dir = output_dir / f"{relation.name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(N_FILES):
            pq.write_table(
                arrow(relation, rows[part::N_FILES]), table_dir / f"{part}.parquet"
            )
    return str(output_dir)
