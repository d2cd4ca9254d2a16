"""Small random inputs covering the edge cases that the schemas allow. All data is synthetic.

Timestamps fall on a coarse grid or one microsecond off it, so ties and boundary values are common.
Only the keys are consistent: any optional value may be null, and tables contradict each other.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from pipewatch.settings import EXPORT_TIME

HOT_DAG = "intake"
DAGS = [
    HOT_DAG,
    "Intake",
    "a&b <c>",
    "50% + ü~*",
    "～",
    "\U0001f600",
    "it's",
    "",
    *"pqrstuvw",
]
TASKS = [
    "extract",
    "Extract",
    "load <eu>",
    "日次",
    "～",
    "\U0001f600",
    "check_dag_status",
]
RUN_STATES = ["success", "success", "failed", "failed", "running", "Success", None]
DECIDED_STATES = ["success"] * 5 + ["failed"] * 3
TASK_STATES = [
    "queued",
    "running",
    "up_for_retry",
    "upstream_failed",
    None,
    *DECIDED_STATES,
]
LOG_PATHS = ["/srv/flow/logs//a/srv/flow/logs/b", "//SRV/flow/logs/c", ""]
TABLES = [
    ("a_b", "c"),
    ("a", "b_c"),
    ("a", "B_c"),
    ("a", "o'hara"),
    ("A", "b_c"),
    ("other", "c"),
]

# Responses that are deliberately malformed or have an unexpected structure.
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "<html>Bad gateway</html>",
    '{"status": 404}',
    '{"dag_runs": [], "task_instances": []}',
    '{"dag_runs": null, "task_instances": null}',
    '{"dag_runs": {"dag_run_id": "r0"}, "task_instances": {"task_id": "t"}}',
    '{"dag_runs": [3, {"dag_run_id": "r0"}], "task_instances": [3, null, {"task_id": "t"}]}',
    '{"dag_runs": [{"dag_run_id": "r0"}], "task_instances": [{"task_id": "t"}]} tail',
    '{"dag_runs": [{"dag_run_id": "r0"}], "task_instances": [{"task_id": "t"}]}, {}',
    '{"dag_runs": [{"dag_run_id": "r0"}], "task_instances": [{"task_id": "t"}], "cut',
    "{'dag_runs': [{'dag_run_id': 'r0'}], 'task_instances': [{'task_id': 't'}]}",
    '[{"dag_run_id": "r0", "task_id": "t"}]',
    '[{"dag_run_id": "r0", "task_id": "t"}]]',
    '[{"task_id": "t"}, {"task_',
]


class EdgeCaseGenerator(random.Random):
    def time(
        self, before_hours: float, after_hours: float = 0, grid: int = 5
    ) -> datetime:
        steps = self.randint(
            int(-before_hours * 60 / grid), int(after_hours * 60 / grid)
        )
        return self.near(EXPORT_TIME, [steps * grid])

    def near(self, timestamp: datetime, minute_offsets: list[int]) -> datetime:
        return timestamp + timedelta(
            minutes=self.choice(minute_offsets),
            microseconds=self.choice([0, 0, 0, 0, 1, -1]),
        )

    def maybe(self, value, probability: float = 0.85):
        return value if self.random() < probability else None

    def dag(self) -> str:
        return HOT_DAG if self.random() < 1 / 3 else self.choice(DAGS)

    def with_repeats(self, rows: list[dict], *key_columns: str) -> list[dict]:
        unique = list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )
        return unique + self.choices(unique, k=len(unique) // 5)

    def runs(self) -> list[dict]:
        runs = []
        for index in range(400):
            execution_date = self.time(self.choice([6, 60, 300]), 1, grid=30)
            runs.append(
                dict(
                    dag_id=self.dag(),
                    run_id=f"{self.choice(['scheduled__', 'scheduled__', 'scheduledXY'])}{index}",
                    execution_date=execution_date,
                    state=self.choice(RUN_STATES),
                    is_backfill=self.random() < 0.15,
                    start_date=self.maybe(self.near(execution_date, [0, 5])),
                    end_date=self.maybe(
                        self.near(execution_date, [0, 30, 60, 120, 180, 240])
                    ),
                )
            )
        return runs

    def task(self, run: dict, task_id: str) -> dict:
        start = self.near(run["execution_date"], [0, 1, 5, 10, 15, 30])
        return dict(
            dag_id=run["dag_id"],
            run_id=run["run_id"],
            task_id=task_id,
            execution_date=run["execution_date"],
            start_date=self.maybe(start),
            end_date=self.maybe(self.near(start, [-5, 0, 2, 5, 5, 10, 30, 150])),
            state=self.choice(TASK_STATES),
            max_retries=self.randint(0, 2),
            log_filepath=self.choice(LOG_PATHS),
        )

    def failure(self, task: dict) -> dict:
        return task | dict(
            attempt=self.randint(0, 3),
            duration=self.choice([None, -1.0, 0.0, 1.0, 2.0, 30.5]),
            failed_at=self.time(self.choice([4, 50, 220]), 1, grid=30),
        )

    def trace(self) -> str:
        table_names = ["`{}`.`{}`".format(*self.choice(TABLES)) for _ in range(2)]
        message = self.choice(
            [
                f"Missing: {table_names[0]} after {self.randint(1, 99)} ms",
                f"Conflict: {table_names[0]} & {table_names[1]}",
                f"Missing: `catalog`.{table_names[0]}",
                "Odd: ``.`c` and `lone 7",
                'Rule: "x < 1" &amp; größe > ٣',
                *["Cancelled"] * 6,
            ]
        )
        suffix = self.choice(["", "\n", " \r\n\t\r\n"])
        return self.choice(
            ["", " \n", *[f"Traceback\r\n  in <module>\n \t{message}{suffix}"] * 8]
        )

    def iso(self, timestamp: datetime | None) -> str | None:
        if timestamp is None:
            return self.choice([None, "", "soon", "2024", "2024-02-30T00:00:00Z"])
        naive_iso = timestamp.replace(tzinfo=None).isoformat()
        offset_iso = timestamp.astimezone(
            timezone(timedelta(hours=5, minutes=30))
        ).isoformat()
        return self.choice(
            [naive_iso, naive_iso + "Z", timestamp.isoformat(), offset_iso]
        )

    def payload(self, value: object) -> str | None:
        if self.random() < 0.3:
            return self.choice(EDGE_CASE_PAYLOADS)
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        return self.choice(["", "\n "]) + text + self.choice(["", " \n"])

    def entry(self, run: dict) -> dict:
        task = self.task(run, self.choice(TASKS))
        fields = {name: task[name] for name in ("dag_id", "task_id", "state")}
        fields |= {name: self.iso(task[name]) for name in ("start_date", "end_date")}
        return {
            name: value for name, value in fields.items() if self.random() < 0.9
        } | {"x": [{}]}

    def polls(self) -> tuple[list[dict], list[dict]]:
        polls, responses = [], []
        for poll_id in range(250):
            poll = dict(
                poll_id=poll_id, dag_id=self.dag(), fetched_at=self.time(220, grid=30)
            )
            run_ids = self.sample(["r0", "r1", "ü"], self.randint(1, 3))
            run_entries = [
                {"dag_run_id": self.maybe(run_id, 0.9)} for run_id in run_ids
            ]
            polls.append(poll | dict(payload=self.payload({"dag_runs": run_entries})))
            for run_id in self.sample(["r0", "r1", "ü"], 2):
                run = poll | dict(run_id=run_id, execution_date=poll["fetched_at"])
                task_entries = [
                    self.entry(run) for _ in range(self.randint(0, 4))
                ] * self.randint(1, 2)
                payload = self.payload(
                    self.choice([task_entries, {"task_instances": task_entries}])
                )
                fetched_at = self.near(poll["fetched_at"], [0, 0, 5, 10])
                responses.append(run | dict(fetched_at=fetched_at, payload=payload))
        return polls, responses

    def updates(self, runs: list[dict]) -> list[dict]:
        """Generate state updates that may change a run's execution date and backfill flag.

        Some have a ``received_at`` earlier than their ``observed_at``.
        """
        recent_runs = [
            run
            for run in runs
            if run["execution_date"] > EXPORT_TIME - timedelta(hours=60)
        ]
        updates = []
        for update_id in range(3000):
            run = self.choice(recent_runs)
            if self.random() < 0.2:
                run = run | dict(
                    execution_date=self.time(60), is_backfill=self.random() < 0.3
                )
            observed_at = self.near(
                run["execution_date"], [0, 2, 5, 10, 30, 60, 125, 200, 1500]
            )
            update = {
                name: run[name] for name in ("dag_id", "run_id", "execution_date")
            }
            if self.random() < 0.75:
                update = self.task(run, self.choice(TASKS)) | dict(
                    task_index=self.maybe(self.randint(0, 2)),
                    attempt=self.maybe(self.randint(1, 3)),
                    max_retries=self.maybe(self.randint(0, 2)),
                )
            received_at = self.near(observed_at, [-20, 0, 0, 1, 1, 10, 10, 90])
            updates.append(
                update
                | dict(
                    update_id=update_id,
                    run_state=None if "task_id" in update else self.choice(RUN_STATES),
                    is_backfill=run["is_backfill"],
                    observed_at=observed_at,
                    received_at=received_at,
                )
            )
        return updates

    def probe(self) -> dict:
        database, table = self.choice(TABLES)
        is_stale = table == "o'hara"
        return dict(
            database_name=database,
            table_name=table,
            ok=self.choice([True, True, False, None]),
            probed_at=(
                self.time(12, -2)
                if is_stale
                else self.time(self.choice([1, 12, 36]), 0.5)
            ),
        )


def _make_slowing_task_rows() -> list[dict]:
    """Build rows for a task whose duration grows daily, which random data would rarely produce."""
    task = dict(
        dag_id=HOT_DAG,
        task_id="slowing",
        state="success",
        max_retries=0,
        log_filepath="",
    )
    return [
        task
        | dict(run_id=f"day {day}", execution_date=start, start_date=start)
        | dict(end_date=start + timedelta(minutes=day))
        for day in range(12)
        for start in [EXPORT_TIME - timedelta(days=12 - day)]
    ]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input relation, keyed by relation name."""
    gen = EdgeCaseGenerator(seed)
    runs = gen.runs()
    tasks = [
        gen.task(run, name)
        for run in runs
        for name in gen.sample(TASKS, gen.randint(0, 7))
    ]
    jobs = [
        task
        | dict(error=gen.maybe(gen.trace()), finished_at=gen.time(hours, grid=grid))
        for task in gen.sample(tasks, 160)
        for hours, grid in [gen.choice([(40, 5), (900, 720)])]
    ]
    polls, responses = gen.polls()
    task_id_lists = [
        None,
        [],
        *(gen.sample(TASKS, gen.randint(4, 7)) for _ in range(12)),
    ]
    recipient_lists = [
        None,
        [],
        [" "],
        [None, "A@ops.example", " a@ops.example"],
        ["b@ops.example"],
    ]
    catalog_rows = [
        dict(database_name=database, table_name=table) for database, table in TABLES[1:]
    ]
    failures = [gen.failure(task) for task in gen.choices(tasks, k=1200)]
    return dict(
        dag_definitions=[
            dict(dag_id=dag, task_ids=task_ids)
            for dag, task_ids in zip(DAGS, reversed(task_id_lists), strict=False)
        ],
        dag_config=[
            dict(
                dag_id=dag,
                max_execution_minutes=gen.choice([None, 0, -5, 60, 60, 120]),
                recipients=gen.choice(recipient_lists),
            )
            for dag in [*DAGS[:8], *DAGS[10:], "retired"]
        ],
        dag_runs=runs[15:],
        task_instances=[task for task in tasks if gen.random() < 0.95]
        + _make_slowing_task_rows(),
        task_failures=gen.with_repeats(
            failures, "dag_id", "run_id", "task_id", "attempt"
        ),
        job_results=gen.with_repeats(jobs, "dag_id", "run_id", "task_id"),
        run_payloads=gen.with_repeats(polls, "poll_id"),
        task_payloads=gen.with_repeats(responses, "poll_id", "run_id"),
        state_updates=gen.with_repeats(gen.updates(runs), "update_id"),
        monitored_databases=[
            dict(database_name=name) for name in ("a", "a_b", "empty")
        ],
        catalog_tables=[
            *catalog_rows,
            *catalog_rows[:2],
            dict(database_name="a_b", table_name="unprobed"),
        ],
        catalog_probes=gen.with_repeats(
            [gen.probe() for _ in range(700)],
            "database_name",
            "table_name",
            "probed_at",
        ),
    )
