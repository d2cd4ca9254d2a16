"""Table availability from metadata probes. A *sweep* is one periodic pass over all tables."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from pipewatch.folders import materialize
from pipewatch.functions.times import (
    TimestampLike,
    floor_to_tick,
    to_timestamp_column,
    add_duration,
    to_utc_date,
)
from pipewatch.operators.joins import lookup
from pipewatch.operators.ordering import find_streaks, with_neighbours
from pipewatch.schemas import CATALOG_PROBES, TABLE_KEY
from pipewatch.settings import SWEEP_INTERVAL

_MAX_LISTED_DATABASES = 500


def to_probe_status(ok: Column) -> Column:
    """Map a probe result to a status. Errors and missing responses count as unavailable."""
    return when(ok, "AVAILABLE").otherwise("UNAVAILABLE")


def filter_by_databases(df: DataFrame, databases: DataFrame) -> DataFrame:
    """Keep the rows for tables in the given databases.

    Uses a pushed-down IN filter for short database lists and a semi join for longer ones.
    """
    names = [row["database_name"] for row in databases.take(_MAX_LISTED_DATABASES + 1)]
    if len(names) > _MAX_LISTED_DATABASES:
        return lookup(df, databases, ["database_name"], "left_semi")
    return df.filter(col("database_name").isin(names))


def list_catalog_tables(listing: DataFrame, databases: DataFrame) -> DataFrame:
    """Return the distinct catalog tables in the given databases."""
    return filter_by_databases(listing.distinct(), databases)


def deduplicate_probes(probes: DataFrame) -> DataFrame:
    """Return one row per probe, with ``ok`` set to false if the probe got no response."""
    return probes.groupBy(*CATALOG_PROBES.key).agg(expr("bool_or(ok IS TRUE) AS ok"))


def get_latest_sweep(
    probes: DataFrame, as_of: TimestampLike, interval: timedelta = SWEEP_INTERVAL
) -> DataFrame:
    """Return the probes in the half-open interval ``[as_of - interval, as_of)``."""
    probed_at = col("probed_at")
    return probes.filter(
        (probed_at >= add_duration(as_of, -interval))
        & (probed_at < to_timestamp_column(as_of))
    )


def get_sweep_outcomes(
    probes: DataFrame, interval: timedelta = SWEEP_INTERVAL
) -> DataFrame:
    """Bucket probes by ``interval`` and return the latest ``ok`` result per table and ``sweep``."""
    sweep = floor_to_tick("probed_at", interval).alias("sweep")
    return probes.groupBy(*TABLE_KEY, sweep).agg(
        expr("max_by(ok IS TRUE, probed_at) AS ok")
    )


def table_status(inventory: DataFrame, probes: DataFrame) -> DataFrame:
    """Return each table's ``status`` from its latest probe. Unprobed tables are unavailable."""
    outcomes = probes.groupBy(*TABLE_KEY).agg(expr("max_by(ok, probed_at) AS ok"))
    status = to_probe_status(col("ok")).alias("status")
    return inventory.join(outcomes, list(TABLE_KEY), "left").select(*TABLE_KEY, status)


def build_availability_report(statuses: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Build rows for the availability table by adding the check time to each status."""
    time_columns = [
        to_timestamp_column(as_of).alias("timestamp"),
        to_utc_date(as_of).alias("day"),
    ]
    return statuses.select(*TABLE_KEY, "status", *time_columns)


def status_periods(reports: DataFrame, last_periods: DataFrame) -> DataFrame:
    """Merge each table's consecutive reports with the same status into periods.

    Each period has ``first_at``, ``last_at`` and a ``reports`` count. Only reports newer than the
    table's period in ``last_periods`` are processed; they extend it until the status changes.
    """
    known_periods = last_periods.selectExpr(
        *TABLE_KEY, "(status, first_at, last_at, reports) AS known"
    )
    new_reports = (
        lookup(reports, known_periods, TABLE_KEY, "left")
        .filter("known IS NULL OR timestamp > known.last_at")
        .groupBy(*TABLE_KEY, "timestamp")
        .agg(F.max("status").alias("status"))
    )
    # Include ``previous`` in the sort columns so a streak's end time can be read from the next row.
    linked_reports = with_neighbours(
        new_reports, TABLE_KEY, ["timestamp"], ["timestamp"]
    )
    linked_reports = materialize(linked_reports, "linked-reports")
    end_times = linked_reports.filter("next IS NULL").selectExpr(
        *TABLE_KEY, "timestamp AS end"
    )
    streaks = find_streaks(
        linked_reports, TABLE_KEY, ["timestamp", "previous"], ["status"]
    )
    is_continuation = "number = 1 AND status = known.status"
    return lookup(
        lookup(streaks, end_times, TABLE_KEY), known_periods, TABLE_KEY, "left"
    ).selectExpr(
        *TABLE_KEY,
        "status",
        f"if({is_continuation}, known.first_at, first.timestamp) AS first_at",
        "coalesce(next.previous.timestamp, end) AS last_at",
        f"length + if({is_continuation}, known.reports, 0) AS reports",
    )
