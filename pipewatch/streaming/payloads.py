"""Streaming jobs over polled API responses."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import add_duration, to_utc_date
from pipewatch.operators.history import task_history_rows
from pipewatch.operators.joins import union_by_name
from pipewatch.schemas import (
    DATE,
    INT,
    LONG,
    RESPONSE_KEY,
    RUN_PAYLOADS,
    STRING,
    TASK_HISTORY,
    TASK_PAYLOADS,
    TIMESTAMP,
    Relation,
)
from pipewatch.sources.inputs import Source
from pipewatch.sources.payloads import (
    decode_run_payloads,
    decode_task_payloads,
    first_listed_run,
    listed_tasks,
)
from pipewatch.storage.receipts import append_once
from pipewatch.storage.tables import open_table
from pipewatch.storage.upsert import KeyedTable
from pipewatch.streaming.runner import AVAILABLE_NOW, Streaming

# Task history with lineage columns, which are used to detect duplicate responses.
TRACED_HISTORY = Relation(
    "traced_task_history",
    dict(poll_id=LONG, run_id=STRING, task_index=INT, **TASK_HISTORY.columns),
    key=(*RESPONSE_KEY, "task_index", "date"),
    partition="date",
)

SEEN_RESPONSES = Relation(
    "seen_responses",
    dict(poll_id=LONG, run_id=STRING, batch=LONG, day=DATE),
    key=(*RESPONSE_KEY, "day"),
    partition="day",
)

POLL_MATCHES = Relation(
    "poll_matches",
    dict(
        poll_id=LONG,
        run_id=STRING,
        dag_id=STRING,
        polled_at=TIMESTAMP,
        answered_at=TIMESTAMP,
        day=DATE,
    ),
    key=RESPONSE_KEY,
    partition="day",
)


def stream_task_history(
    spark: SparkSession,
    source: Source,
    *,
    table: str | None = None,
    stream: Streaming = AVAILABLE_NOW,
) -> DataFrame:
    """Append incoming task responses to the task history table and return the table.

    Responses are deduplicated no matter how late they or their duplicates arrive. Deduplication
    uses lineage columns in the table itself, so the stream needs neither a watermark nor unbounded
    state. An existing catalog table with only the batch jobs' columns keeps its schema, and the
    response keys are then tracked alongside the checkpoint.
    """
    history = open_table(spark, TRACED_HISTORY, table, also=TASK_HISTORY)
    checkpoint = stream.checkpoint_of("task_history", history)

    def to_history_rows(responses: DataFrame) -> DataFrame:
        return task_history_rows(
            listed_tasks(decode_task_payloads(responses)), "fetched_at"
        )

    def filter_new_responses(batch: DataFrame, batch_id: int) -> DataFrame:
        seen = open_table(spark, SEEN_RESPONSES, (checkpoint / "seen").path)
        batch_keys = batch.select(
            *RESPONSE_KEY,
            *alias_columns(batch=f"{batch_id}L", day=to_utc_date("fetched_at")),
        )
        seen.append_new(batch_keys.distinct())
        new_keys = seen.read_key_range_of(batch_keys).filter(col("batch") == batch_id)
        return batch.join(new_keys, list(RESPONSE_KEY), "left_semi")

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if history.relation is TRACED_HISTORY:
            history.append_new(to_history_rows(batch))
        else:
            receipt = checkpoint / "receipts" / f"batch{batch_id}"
            append_once(
                history,
                receipt,
                lambda: to_history_rows(filter_new_responses(batch, batch_id)),
            )

    stream.run(stream.read(spark, source, TASK_PAYLOADS), append_batch, checkpoint)
    return history.read().selectExpr(*TASK_HISTORY.columns)


def stream_unanswered_polls(
    spark: SparkSession,
    source: Source,
    *,
    timeout: timedelta = timedelta(minutes=5),
    table: str | None = None,
    stream: Streaming = AVAILABLE_NOW,
) -> DataFrame:
    """Match polls to their task responses and return those not answered within ``timeout``.

    Unanswered polls leave gaps in the history. Both streams are upserted into one row per poll, so
    they can arrive in either order with any delay; a stream-stream join would have to drop matches
    that arrive after the watermark.
    """
    merge_aggs = alias_columns(
        dag_id="max(dag_id)", polled_at="max(polled_at)", answered_at="max(answered_at)"
    )
    matches = KeyedTable(open_table(spark, POLL_MATCHES, table), merge_aggs)

    def upsert_batch(batch: DataFrame, _: int) -> None:
        polls = first_listed_run(decode_run_payloads(batch.filter("NOT is_answer")))
        task_responses = batch.filter("is_answer").selectExpr(
            *RESPONSE_KEY, "fetched_at"
        )
        updates = union_by_name(
            polls.selectExpr("*", "fetched_at AS polled_at"),
            task_responses.selectExpr("*", "fetched_at AS answered_at"),
        )
        matches.upsert(updates.withColumn("day", to_utc_date("fetched_at")))

    responses = union_by_name(
        stream.read(spark, source, RUN_PAYLOADS).selectExpr("*", "false AS is_answer"),
        stream.read(spark, source, TASK_PAYLOADS).selectExpr(
            *RESPONSE_KEY, "fetched_at", "true AS is_answer"
        ),
    )
    stream.run(
        responses, upsert_batch, stream.checkpoint_of("unanswered_polls", matches.table)
    )
    is_on_time = col("answered_at").between(
        col("polled_at"), add_duration("polled_at", timeout)
    )
    unanswered = matches.read().filter(
        col("polled_at").isNotNull() & ~is_on_time.eqNullSafe(True)
    )
    return unanswered.selectExpr(
        "poll_id", "dag_id", "run_id", "polled_at AS fetched_at"
    )
