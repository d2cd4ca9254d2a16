"""Streaming jobs over the metadata probes of catalog tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import to_utc_date
from pipewatch.operators.availability import (
    build_availability_report,
    deduplicate_probes,
    filter_by_databases,
    to_probe_status,
)
from pipewatch.schemas import (
    CATALOG_PROBES,
    DATE,
    PLAIN_AVAILABILITY,
    STRING,
    TABLE_KEY,
    TABLE_AVAILABILITY,
    TIMESTAMP,
    Relation,
)
from pipewatch.sources.inputs import Inputs, Source
from pipewatch.storage.tables import open_table
from pipewatch.storage.upsert import KeyedTable
from pipewatch.streaming.runner import AVAILABLE_NOW, Streaming

TABLE_STATUS = Relation(
    "table_status",
    dict(
        database_name=STRING,
        table_name=STRING,
        status=STRING,
        checked_at=TIMESTAMP,
        last_available_at=TIMESTAMP,
        last_unavailable_at=TIMESTAMP,
        day=DATE,
    ),
    key=TABLE_KEY,
    partition="day",
)


def stream_availability(
    spark: SparkSession,
    source: Source,
    *,
    databases: Sequence[str] | None = None,
    table: str | None = None,
    stream: Streaming = AVAILABLE_NOW,
) -> DataFrame:
    """Append one row per incoming probe to the availability table and return the table.

    Probes are deduplicated no matter how late they or their duplicates arrive. The list of
    monitored databases is reloaded for every micro-batch.
    """
    reports = open_table(spark, TABLE_AVAILABILITY, table, also=PLAIN_AVAILABILITY)

    def append_batch(batch: DataFrame, _: int) -> None:
        probes = filter_by_databases(
            deduplicate_probes(batch), Inputs(spark, source).databases(databases)
        )
        statuses = probes.withColumn("status", to_probe_status(col("ok")))
        reports.append_new(build_availability_report(statuses, "probed_at"))

    probe_stream = stream.read(spark, source, CATALOG_PROBES)
    stream.run(
        probe_stream, append_batch, stream.checkpoint_of("availability", reports)
    )
    return reports.read().drop("day")


def stream_table_status_upsert(
    spark: SparkSession,
    source: Source,
    *,
    databases: Sequence[str] | None = None,
    table: str | None = None,
    stream: Streaming = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each monitored table's current status and its last available and unavailable times.

    A late probe can advance those two timestamps, but never overwrites a newer status. Returns the
    status table.
    """
    merge_aggs = alias_columns(
        status=to_probe_status(expr("max_by(status = 'AVAILABLE', checked_at)")),
        checked_at="max(checked_at)",
        last_available_at="max(last_available_at)",
        last_unavailable_at="max(last_unavailable_at)",
    )
    statuses = KeyedTable(open_table(spark, TABLE_STATUS, table), merge_aggs)

    def upsert_batch(batch: DataFrame, _: int) -> None:
        status_columns = alias_columns(
            status=to_probe_status(col("ok")),
            checked_at="probed_at",
            last_available_at="if(ok, probed_at, NULL)",
            last_unavailable_at="if(ok, NULL, probed_at)",
            day=to_utc_date("probed_at"),
        )
        probes = filter_by_databases(batch, Inputs(spark, source).databases(databases))
        statuses.upsert(probes.select(*TABLE_KEY, *status_columns))

    probe_stream = stream.read(spark, source, CATALOG_PROBES)
    stream.run(
        probe_stream, upsert_batch, stream.checkpoint_of("table_status", statuses.table)
    )
    return statuses.read().drop("day")
