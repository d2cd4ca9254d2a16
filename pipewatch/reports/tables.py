"""Reports on outages, uptime and coverage gaps of monitored tables, based on the probe log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, least, sequence, when

from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import (
    DAY,
    ceil_tick,
    effective_end,
    elapsed_micros,
    elapsed_minutes,
    floor_to_tick,
    to_timestamp_column,
    add_duration,
    tick_to_timestamp,
    micros_to_minutes,
    to_utc_date,
)
from pipewatch.operators.availability import filter_by_databases, get_sweep_outcomes
from pipewatch.operators.joins import union_by_name
from pipewatch.operators.ordering import find_streaks, with_neighbours
from pipewatch.schemas import TABLE_KEY
from pipewatch.settings import EXPORT_TIME, SWEEP_INTERVAL
from pipewatch.sources.inputs import Inputs, Source


def _get_probe_outcomes(inputs: Inputs) -> DataFrame:
    """Return the probes of the monitored databases, treating a null result as a failure."""
    return filter_by_databases(inputs.probes, inputs.databases()).withColumn(
        "ok", expr("ok IS TRUE")
    )


def table_outages(
    spark: SparkSession, source: Source, *, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Group each table's consecutive failed probes into outages with a start, end and duration.

    Only a successful probe ends an outage. Ongoing outages are measured up to ``as_of``.
    """
    probes = _get_probe_outcomes(Inputs(spark, source))
    outages = find_streaks(probes, TABLE_KEY, ["probed_at"], ["ok"]).filter("NOT ok")
    return outages.select(
        *TABLE_KEY,
        *alias_columns(
            down_at="first.probed_at",
            up_at="next.probed_at",
            failed_probes="length",
            minutes=elapsed_minutes(
                "first.probed_at", effective_end("next.probed_at", as_of)
            ),
        ),
    )


def table_uptime(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = EXPORT_TIME,
    max_age: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Report time-weighted uptime and status change counts per monitored table and UTC day.

    A probe result is valid until the next probe, for at most ``max_age``. Time not covered by any
    probe is excluded from the uptime calculation.
    """
    probes = _get_probe_outcomes(Inputs(spark, source)).filter(
        col("probed_at") < to_timestamp_column(as_of)
    )
    valid_until = least(
        "next.probed_at", add_duration("probed_at", max_age), to_timestamp_column(as_of)
    )
    days = sequence(floor_to_tick("probed_at", DAY), ceil_tick("until", DAY) - 1)
    daily_intervals = (
        with_neighbours(probes, TABLE_KEY, ["probed_at"], ["probed_at", "ok"])
        .withColumn("until", valid_until)
        .withColumn("tick", explode(days))
        .withColumn("since", greatest("probed_at", tick_to_timestamp("tick", DAY)))
        .withColumn("until", least("until", tick_to_timestamp(col("tick") + 1, DAY)))
        .withColumn("held", elapsed_micros("since", "until"))
    )
    daily_totals = daily_intervals.groupBy(
        *TABLE_KEY, to_utc_date("since").alias("day")
    ).agg(
        *alias_columns(
            covered="sum(held)",
            available="sum(if(ok, held, 0))",
            flips="count_if(since = probed_at AND ok <> previous.ok)",
        )
    )
    return daily_totals.select(
        *TABLE_KEY,
        "day",
        *alias_columns(
            covered_minutes=micros_to_minutes("covered"),
            available_minutes=micros_to_minutes("available"),
            uptime="available / covered",
        ),
        "flips",
    )


def database_outages(
    spark: SparkSession, source: Source, *, interval: timedelta = SWEEP_INTERVAL
) -> DataFrame:
    """Find periods of consecutive sweeps in which most of a database's probed tables were down."""
    inputs = Inputs(spark, source)
    outage_sweeps = (
        get_sweep_outcomes(inputs.probes, interval)
        .groupBy("database_name", "sweep")
        .agg(*alias_columns(probed="count(*)", down="count_if(NOT ok)"))
        .filter("2 * down > probed")
    )
    # Gaps and islands: the sweep number minus the row number is constant across consecutive sweeps.
    row_number = F.row_number().over(
        Window.partitionBy("database_name").orderBy("sweep")
    )
    return (
        filter_by_databases(outage_sweeps, inputs.databases())
        .withColumn("stretch", col("sweep") - row_number)
        .groupBy("database_name", "stretch")
        .agg(
            *alias_columns(
                down_from=tick_to_timestamp(F.min("sweep"), interval),
                down_until=tick_to_timestamp(F.max("sweep") + 1, interval),
                peak_tables_down="max(down)",
            )
        )
        .drop("stretch")
    )


def catalog_drift(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = EXPORT_TIME,
    max_age: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Compare the catalog listing with the probe log to find dropped and unmonitored tables.

    A table is ``unlisted`` if it is probed but no longer listed, ``never_probed`` if it is listed
    but has no probes, and ``stale`` if it is listed and its last probe is older than ``max_age``.
    """
    inputs = Inputs(spark, source)
    tables = (
        union_by_name(inputs.listing, inputs.probes)
        .groupBy(*TABLE_KEY)
        .agg(
            *alias_columns(
                listed="bool_or(probed_at IS NULL)", last_probed_at="max(probed_at)"
            )
        )
    )
    finding = (
        when(~col("listed"), "unlisted")
        .when(col("last_probed_at").isNull(), "never_probed")
        .when(col("last_probed_at") < to_timestamp_column(as_of - max_age), "stale")
    )
    classified_tables = tables.select(
        *TABLE_KEY, finding.alias("finding"), "last_probed_at"
    )
    return filter_by_databases(
        classified_tables.filter("finding IS NOT NULL"), inputs.databases()
    )
