"""Jobs that report catalog table availability.

They cover the monitored databases by default. Pass ``databases`` to override the selection.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    format_string,
    lit,
    replace,
)

from pipewatch.folders import materialize
from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import (
    DAY,
    floor_to_tick,
    to_timestamp_column,
    add_duration,
    tick_to_timestamp,
    to_utc_date,
)
from pipewatch.operators import availability
from pipewatch.operators.groups import get_shuffle_partitions
from pipewatch.operators.joins import lookup, prefiltered_semi_join, union_by_name
from pipewatch.operators.ordering import newest
from pipewatch.schemas import (
    DATE,
    LONG,
    PLAIN_AVAILABILITY,
    STRING,
    TABLE_KEY,
    TABLE_AVAILABILITY,
    TIMESTAMP,
    Relation,
)
from pipewatch.settings import (
    EXPORT_TIME,
    DEFAULT_EMAIL_CONFIG,
    SWEEP_INTERVAL,
    EmailConfig,
)
from pipewatch.sources.inputs import Inputs, Source
from pipewatch.storage.outbox import Outbox
from pipewatch.storage.tables import Table, open_table
from pipewatch.storage.upsert import KeyedTable

STATUS_PERIODS = Relation(
    "status_periods",
    dict(
        database_name=STRING,
        table_name=STRING,
        status=STRING,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        reports=LONG,
        day=DATE,
    ),
    key=(*TABLE_KEY, "first_at"),
    partition="day",
)


def catalog_inventory(
    spark: SparkSession, source: Source, *, databases: Sequence[str] | None = None
) -> DataFrame:
    """List the tables that the availability report covers."""
    return _load_inventory(Inputs(spark, source), databases)


def _load_inventory(inputs: Inputs, databases: Sequence[str] | None) -> DataFrame:
    return availability.list_catalog_tables(inputs.listing, inputs.databases(databases))


def _build_report(
    inputs: Inputs,
    databases: Sequence[str] | None,
    as_of: datetime,
    interval: timedelta,
) -> DataFrame:
    probes = availability.get_latest_sweep(inputs.probes, as_of, interval)
    statuses = availability.table_status(_load_inventory(inputs, databases), probes)
    return availability.build_availability_report(statuses, as_of)


def table_availability_report(
    spark: SparkSession,
    source: Source,
    *,
    databases: Sequence[str] | None = None,
    as_of: datetime = EXPORT_TIME,
    interval: timedelta = SWEEP_INTERVAL,
    table: str | None = None,
) -> DataFrame:
    """Append the status of every listed table to the availability table, and return its contents.

    A table is available if its latest probe in the ``interval`` before ``as_of`` succeeded.
    """
    report_table = open_table(spark, TABLE_AVAILABILITY, table, also=PLAIN_AVAILABILITY)
    report = _build_report(Inputs(spark, source), databases, as_of, interval)
    report_table.append(report, single_partition=True)
    return report_table.read().drop("day")


def availability_change_alerts(
    spark: SparkSession,
    source: Source,
    *,
    databases: Sequence[str] | None = None,
    as_of: datetime = EXPORT_TIME,
    interval: timedelta = SWEEP_INTERVAL,
    table: str | None = None,
    outbox: str | None = None,
    mailing: EmailConfig = DEFAULT_EMAIL_CONFIG,
) -> DataFrame:
    """Append the availability report, and alert on tables that became unavailable or recovered.

    Each status is compared with the table's previous stored status, regardless of age. Tables with
    no previous status raise no alert. Reruns with the same ``as_of`` are idempotent for both rows
    and alerts. Returns all stored rows, each with the ``alert_type`` it raised, if any.
    """
    report_table = open_table(spark, TABLE_AVAILABILITY, table, also=PLAIN_AVAILABILITY)
    alert_outbox = Outbox(spark, outbox, mailing)
    report = materialize(
        _build_report(Inputs(spark, source), databases, as_of, interval), "report"
    )
    changes = (
        report.join(
            _get_previous_statuses(report_table, report, as_of), list(TABLE_KEY)
        )
        .filter("status <> earlier AND earlier IN ('AVAILABLE', 'UNAVAILABLE')")
        .withColumn(
            "alert_type", expr("if(status = 'AVAILABLE', 'table_back', 'table_down')")
        )
        .withColumn("detail", _quoted_table_name())
    )
    alert_outbox.send(
        changes, None, as_of, once=True, distinguish=["detail", "raised_at"]
    )
    report_table.append_new(report)

    alerts = alert_outbox.of_types("table_down", "table_back")
    alerts = alerts.selectExpr("detail", "raised_at AS timestamp", "alert_type")
    history = report_table.read().withColumn("detail", _quoted_table_name())
    history_with_alerts = lookup(history, alerts, ["detail", "timestamp"], "left")
    return history_with_alerts.select(*PLAIN_AVAILABILITY.columns, "alert_type")


def _quoted_table_name() -> Column:
    return format_string(
        "`%s`.`%s`", *(replace(col_name, lit("`"), lit("``")) for col_name in TABLE_KEY)
    )


def _get_previous_statuses(
    report_table: Table, tables: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each table's latest status before ``as_of``.

    The past day's reports cover most tables, so older reports are read only if some are unmatched.
    """

    def get_latest_statuses(df: DataFrame) -> DataFrame:
        return df.groupBy(*TABLE_KEY).agg(
            *alias_columns(earlier="max((timestamp, status)).status")
        )

    history = report_table.read().filter(col("timestamp") < to_timestamp_column(as_of))
    is_recent = col("timestamp") >= add_duration(as_of, -DAY)
    recent = get_latest_statuses(history.filter(is_recent))
    unmatched = tables.join(recent, list(TABLE_KEY), "left_anti")
    if unmatched.isEmpty():
        return recent
    return union_by_name(
        recent,
        get_latest_statuses(
            prefiltered_semi_join(history.filter(~is_recent), unmatched, TABLE_KEY)
        ),
    )


def availability_backfill(
    spark: SparkSession,
    source: Source,
    *,
    databases: Sequence[str] | None = None,
    interval: timedelta = SWEEP_INTERVAL,
    table: str | None = None,
) -> DataFrame:
    """Rebuild the report for every past sweep from the probe log, and return the stored table.

    Each report is timestamped at the end of its interval. Intervals with no probes are skipped.
    Rebuilt reports overwrite stored reports with the same timestamp, picking up late-arriving
    probes. Rows for other timestamps or for databases outside ``databases`` are preserved.
    """
    report_table = open_table(spark, TABLE_AVAILABILITY, table)
    _rebuild_reports(report_table, Inputs(spark, source), databases, interval)
    return report_table.read().drop("day")


def _rebuild_reports(
    report_table: Table,
    inputs: Inputs,
    databases: Sequence[str] | None,
    interval: timedelta,
) -> None:
    # One sweep index per interval in the history, regardless of probe volume.
    sweeps = inputs.probes.select(
        floor_to_tick("probed_at", interval).alias("sweep")
    ).distinct()
    # Repartition first, because the explode expands each table to one row per sweep.
    statuses = (
        _load_inventory(inputs, databases)
        .repartition(get_shuffle_partitions(inputs.spark), *TABLE_KEY)
        .withColumn("sweep", explode(sweeps.agg(collect_list("sweep")).scalar()))
        .join(
            availability.get_sweep_outcomes(inputs.probes, interval),
            [*TABLE_KEY, "sweep"],
            "left",
        )
        .withColumn("status", availability.to_probe_status(col("ok")))
    )
    sweep_end = tick_to_timestamp(col("sweep") + 1, interval)
    rebuilt = availability.build_availability_report(statuses, sweep_end)

    # Rewrite even if the table is empty: staged rows are cheap to count and split evenly.
    partitions = report_table.partitions_of(
        sweeps.dropna().select(to_utc_date(sweep_end).alias("day"))
    )
    rebuilt_times = sweeps.select(
        *alias_columns(timestamp=sweep_end, is_rebuilt="true")
    )
    is_in_scope = (
        lit(True) if databases is None else col("database_name").isin(list(databases))
    )
    existing = lookup(
        report_table.read_partitions(partitions), rebuilt_times, ["timestamp"], "left"
    )
    report_table.rewrite(
        partitions,
        union_by_name(
            rebuilt, existing.filter(col("is_rebuilt").isNull() | ~is_in_scope)
        ),
    )


def availability_archive(
    spark: SparkSession,
    source: Source,
    *,
    cutoffs: Sequence[datetime] | None = None,
    as_of: datetime = EXPORT_TIME,
    table: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Compact old reports into periods of unchanged status to keep the availability table small.

    For each of the ``cutoffs``, earlier reports are merged into ``archive`` and deleted from
    ``table``. Reports at or before the end of their table's latest period are treated as already
    archived, so an interrupted job is safe to rerun. Returns the periods and the remaining reports.

    A dry run (no ``table`` or ``archive``) rebuilds all reports from the probes. Its default
    cutoffs are noon on the day before ``as_of`` and the following midnight, both in UTC.
    """
    if (table or archive) and not (table and archive and cutoffs):
        raise ValueError("name the table, the archive and the cutoffs together")
    report_table = open_table(spark, TABLE_AVAILABILITY, table)
    # Periods are only ever extended, so max() selects the latest values.
    merge_exprs = alias_columns(
        status="max(status)", last_at="max(last_at)", reports="max(reports)"
    )
    archive_table = KeyedTable(open_table(spark, STATUS_PERIODS, archive), merge_exprs)
    if table is None:
        _rebuild_reports(report_table, Inputs(spark, source), None, SWEEP_INTERVAL)
    midnight = datetime.combine(as_of.date(), time(), UTC)

    for cutoff in cutoffs or (midnight - DAY / 2, midnight):
        is_expired = col("timestamp") < to_timestamp_column(cutoff)
        expired_reports = report_table.read().filter(
            is_expired & (col("day") <= to_utc_date(cutoff))
        )
        if partitions := report_table.partitions_of(expired_reports):
            latest_periods = newest(
                archive_table.read().drop("day"), TABLE_KEY, ["first_at"]
            )
            updated_periods = availability.status_periods(
                expired_reports, latest_periods
            )
            archive_table.upsert(
                updated_periods.withColumn("day", to_utc_date("first_at"))
            )
            archive_table.compact()
            report_table.rewrite(
                partitions, report_table.read_partitions(partitions).filter(~is_expired)
            )

    period_cols = alias_columns(
        first_at="timestamp", last_at="timestamp", reports="1L", archived="false"
    )
    archived = archive_table.read().withColumn("archived", lit(True)).drop("day")
    return union_by_name(
        archived, report_table.read().select(*TABLE_KEY, "status", *period_cols)
    )
