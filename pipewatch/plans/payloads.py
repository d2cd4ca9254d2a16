"""Jobs that decode and validate polled API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import to_utc_date
from pipewatch.operators.joins import union_by_name
from pipewatch.schemas import DATE, LONG, STRING, TIMESTAMP, Relation
from pipewatch.sources import payloads
from pipewatch.sources.inputs import Inputs, Source
from pipewatch.storage.tables import open_table

PAYLOAD_QUARANTINE = Relation(
    "payload_quarantine",
    dict(
        response_id=STRING,
        source=STRING,
        poll_id=LONG,
        run_id=STRING,
        dag_id=STRING,
        reason=STRING,
        fetched_at=TIMESTAMP,
        payload=STRING,
        day=DATE,
    ),
    key=("response_id", "day"),
    partition="day",
)


def parse_run_payloads(spark: SparkSession, source: Source) -> DataFrame:
    """Parse run-list responses into one row per run, with its position in the list.

    Entries without a run ID keep their position. Invalid responses produce no rows.
    """
    return payloads.listed_runs(
        payloads.decode_run_payloads(Inputs(spark, source).run_payloads)
    )


def first_listed_run(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first listed run of each poll, whose tasks are loaded into the history."""
    polls = payloads.decode_run_payloads(Inputs(spark, source).run_payloads)
    return payloads.first_listed_run(polls)


def parse_task_payloads(spark: SparkSession, source: Source) -> DataFrame:
    """Parse task responses (top-level or wrapped arrays) into one typed row per task.

    Missing fields and unparseable timestamps become null. Invalid responses produce no rows.
    """
    responses = payloads.decode_task_payloads(Inputs(spark, source).task_payloads)
    return payloads.listed_tasks(responses).drop("polled_dag_id", "fetched_at")


def payload_quarantine(
    spark: SparkSession, source: Source, *, table: str | None = None
) -> DataFrame:
    """Quarantine responses that cannot be loaded into the history, with the raw payload and reason.

    The reason is the first match among ``blank``, ``not_json``, ``wrong_shape`` (the expected array
    is missing), ``no_entries`` and, for run lists, ``no_run_id``. Each response is stored only once,
    so reruns are idempotent. Returns a summary of the quarantine table.
    """
    inputs = Inputs(spark, source)
    responses = union_by_name(
        payloads.decode_run_payloads(inputs.run_payloads)
        .drop("entries")
        .withColumn("source", lit("run")),
        payloads.decode_task_payloads(inputs.task_payloads)
        .drop("entries")
        .withColumn("source", lit("task")),
    )
    metadata_cols = alias_columns(
        response_id="concat_ws('/', source, poll_id, run_id)",
        reason="fault",
        day=to_utc_date("fetched_at"),
    )
    quarantine_table = open_table(spark, PAYLOAD_QUARANTINE, table)
    quarantine_table.append_new(
        responses.filter("fault IS NOT NULL").select("*", *metadata_cols)
    )
    return quarantine_table.read().select(
        "source", "poll_id", "run_id", "dag_id", "reason"
    )
