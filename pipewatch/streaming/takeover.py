"""Backfill a task history table in batch, then cut over to streaming."""

from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pipewatch.folders import Folder, cached
from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import DAY, add_duration, to_utc_date
from pipewatch.operators.history import task_history_rows
from pipewatch.operators.joins import prefiltered_semi_join, union_by_name
from pipewatch.schemas import (
    DATE,
    LONG,
    RESPONSE_KEY,
    RUN_PAYLOADS,
    STRING,
    TASK_HISTORY,
    TASK_PAYLOADS,
    Relation,
)
from pipewatch.sources.inputs import Inputs, Source
from pipewatch.sources.payloads import (
    decode_run_payloads,
    decode_task_payloads,
    first_listed_run,
    listed_tasks,
)
from pipewatch.storage.receipts import append_once
from pipewatch.storage.tables import Table, open_table
from pipewatch.streaming.runner import AVAILABLE_NOW, Streaming

# Staging tables for polls and their task responses. ``step`` records when a row first arrived.
_POLLS = Relation(
    "polls",
    dict(poll_id=LONG, run_id=STRING, step=LONG, day=DATE),
    RESPONSE_KEY,
    partition="day",
)
_RESPONSES = Relation(
    "answers",
    dict(**TASK_PAYLOADS.columns, step=LONG, day=DATE),
    RESPONSE_KEY,
    partition="day",
)

# Step id of the batch load. Streaming steps use their micro-batch ids, which start at 0.
_BATCH_STEP = -1


def task_history_takeover(
    spark: SparkSession,
    source: Source,
    *,
    switch_day: date | None = None,
    logical_lag: timedelta = DAY,
    table: str | None = None,
    stream: Streaming = AVAILABLE_NOW,
) -> DataFrame:
    """Backfill a history table in one batch load, then keep it up to date by streaming.

    Tasks are partitioned by their poll's logical date, the UTC date ``logical_lag`` before the
    poll. The batch loads the logical dates before ``switch_day``. The stream then reads both inputs
    from the beginning and appends each remaining poll once both of its responses have arrived, in
    either order and with any delay. The table schema is unchanged: processed polls are tracked
    alongside the checkpoint. Returns the table.
    """
    history = open_table(spark, TASK_HISTORY, table)
    checkpoint = stream.checkpoint_of("history_takeover", history)
    writer = _PollHistoryWriter(history, checkpoint / "recorded")

    def with_logical_date(polls: DataFrame) -> DataFrame:
        return polls.withColumn(
            "day", to_utc_date(add_duration("fetched_at", -logical_lag))
        )

    def write_step(polls: DataFrame, task_responses: DataFrame, step: int) -> None:
        writer.record(
            with_logical_date(first_listed_run(polls)).select(*RESPONSE_KEY, "day"),
            task_responses,
            step,
        )

    # Without a switch day the batch is empty, but it still completes an interrupted batch load.
    inputs = Inputs(spark, source)
    backfill_payloads = with_logical_date(inputs.run_payloads).filter(
        col("day") < lit(switch_day)
    )
    # The polls are used three times, but only the first run that each lists needs to be cached.
    polls = decode_run_payloads(backfill_payloads).withColumn(
        "entries", F.slice("entries", 1, 1)
    )
    with cached(polls.drop("payload")) as polls:
        write_step(
            polls,
            prefiltered_semi_join(inputs.task_payloads, polls, ["poll_id"]),
            _BATCH_STEP,
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_step(
            decode_run_payloads(batch.filter("NOT is_answer")),
            batch.filter("is_answer"),
            batch_id,
        )

    responses = union_by_name(
        stream.read(spark, source, RUN_PAYLOADS).selectExpr("*", "false AS is_answer"),
        stream.read(spark, source, TASK_PAYLOADS).selectExpr("*", "true AS is_answer"),
    )
    stream.run(responses, write_batch, checkpoint)
    return history.read()


@dataclass
class _PollHistoryWriter:
    """Writes each poll exactly once, in the first step where it and its task response exist."""

    history: Table
    folder: Folder

    @cached_property
    def polls(self) -> Table:
        return open_table(self.history.spark, _POLLS, (self.folder / "polls").path)

    @cached_property
    def answers(self) -> Table:
        return open_table(
            self.history.spark, _RESPONSES, (self.folder / "answers").path
        )

    def record(self, polls: DataFrame, task_responses: DataFrame, step: int) -> None:
        def stage_and_build_rows() -> DataFrame:
            self._note(polls, task_responses, step)
            return _build_history_rows(*self._touched_in(step, cache_stack))

        with ExitStack() as cache_stack:
            append_once(
                self.history,
                self.folder / "receipts" / f"step{step}",
                stage_and_build_rows,
            )

    def _note(self, polls: DataFrame, task_responses: DataFrame, step: int) -> None:
        step_columns = alias_columns(step=f"{step}L")
        self.polls.append_new(polls.select("*", *step_columns))
        task_responses = task_responses.dropDuplicates(list(RESPONSE_KEY)).withColumn(
            "day", to_utc_date("fetched_at")
        )
        self.answers.append_new(task_responses.select("*", *step_columns))

    def _touched_in(self, step: int, cache_stack: ExitStack) -> list[DataFrame]:
        """Return the staged polls and responses for keys where either side arrived in ``step``."""
        staging_tables = self.polls, self.answers
        if step == _BATCH_STEP:
            # The batch load is the first step, so all staged rows belong to it.
            return [table.read() for table in staging_tables]
        new_keys = union_by_name(
            *(
                table.read().filter(f"step = {step}").select(*RESPONSE_KEY)
                for table in staging_tables
            )
        )
        cache_stack.enter_context(cached(new_keys))
        return [
            prefiltered_semi_join(
                table.read_key_range_of(new_keys), new_keys, RESPONSE_KEY
            )
            for table in staging_tables
        ]


def _build_history_rows(polls: DataFrame, task_responses: DataFrame) -> DataFrame:
    """Join polls to their task responses and return one row per task, with the poll's date."""
    # Without the hint Spark might broadcast the payloads, which look small when compressed.
    joined = task_responses.drop("day").join(
        polls.drop("step").hint("merge"), list(RESPONSE_KEY)
    )
    tasks = listed_tasks(decode_task_payloads(joined), keep=["day"])
    return task_history_rows(tasks, "fetched_at").withColumn(
        "date", col("day").cast("string")
    )
