"""Maintain a current-state table of task instances from the change feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import to_timestamp_column, to_utc_date
from pipewatch.schemas import (
    DATE,
    INSTANCE_KEY,
    LONG,
    STATE_UPDATES,
    STRING,
    TIMESTAMP,
    Relation,
)
from pipewatch.settings import EXPORT_TIME
from pipewatch.sources.inputs import Inputs, Source
from pipewatch.storage.tables import open_table
from pipewatch.storage.upsert import KeyedTable, latest_value_aggs
from pipewatch.streaming.runner import AVAILABLE_NOW, Streaming

TASK_STATES = Relation(
    "task_states",
    dict(
        dag_id=STRING,
        run_id=STRING,
        task_id=STRING,
        state=STRING,
        start_date=TIMESTAMP,
        end_date=TIMESTAMP,
        updated_at=TIMESTAMP,
        update_id=LONG,
        day=DATE,
    ),
    key=INSTANCE_KEY,
    partition="day",
)


def _load_export(states: KeyedTable, tasks: DataFrame, as_of: datetime) -> None:
    """Merge an export into the table, unless a marker file shows it has already been loaded."""
    marker = f"_EXPORT_{as_of:%Y%m%dT%H%M%S}"
    if marker in states.table.folder.names():
        return
    day = to_utc_date("execution_date")
    metadata_columns = alias_columns(
        updated_at=to_timestamp_column(as_of), update_id="bigint(NULL)", day=day
    )
    # An export has one row per task, so the initial load can append instead of upserting.
    load = states.table.append if states.table.is_empty() else states.upsert
    load(tasks.select("*", *metadata_columns))
    states.table.folder.mark(marker)


def stream_task_state_upsert(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = EXPORT_TIME,
    table: str | None = None,
    stream: Streaming = AVAILABLE_NOW,
) -> DataFrame:
    """Bootstrap a table from the export taken at ``as_of``, then upsert later task updates.

    Late updates are accepted with any delay, but never overwrite newer ones. Rows are never
    deleted. Returns the table.
    """
    order_by = ("updated_at", "update_id")
    merge_aggs = latest_value_aggs(
        ("state", "start_date", "end_date", *order_by), order_by
    )
    states = KeyedTable(open_table(spark, TASK_STATES, table), merge_aggs)
    _load_export(states, Inputs(spark, source).tasks, as_of)

    changes = (
        stream.read(spark, source, STATE_UPDATES)
        .filter(
            col("task_id").isNotNull()
            & (col("observed_at") > to_timestamp_column(as_of))
        )
        .withColumns(
            {"updated_at": col("observed_at"), "day": to_utc_date("execution_date")}
        )
        .selectExpr(*TASK_STATES.columns)
    )
    checkpoint = stream.checkpoint_of("task_states", states.table)
    stream.run(changes, lambda batch, _: states.upsert(batch), checkpoint)
    return states.read().drop("update_id", "day")
