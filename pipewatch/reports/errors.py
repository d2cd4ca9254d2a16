"""Group and correlate failed cluster jobs using their stack traces."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    explode,
    inline,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)

from pipewatch.folders import materialize
from pipewatch.functions.columns import alias_columns
from pipewatch.functions.text import error_message, mask_particulars, named_tables
from pipewatch.functions.times import DAY, floor_to_tick, add_duration
from pipewatch.operators.availability import to_probe_status
from pipewatch.operators.components import connected_components
from pipewatch.operators.joins import lookup, bitmap_prefilter
from pipewatch.operators.ordering import as_of_join, sessionize
from pipewatch.operators.tasks import filter_failed_jobs
from pipewatch.reports.tables import table_outages
from pipewatch.schemas import INSTANCE_KEY, TABLE_KEY
from pipewatch.sources.inputs import Inputs, Source


def error_signatures(spark: SparkSession, source: Source) -> DataFrame:
    """Group failed jobs by error message, with names and numbers masked, to find recurring errors.

    The message is the last non-blank line of the stack trace.
    """
    signature = mask_particulars(error_message("error")).alias("signature")
    jobs = filter_failed_jobs(Inputs(spark, source).job_results)
    return (
        jobs.select(*INSTANCE_KEY, "finished_at", signature)
        .distinct()
        .groupBy("signature")
        .agg(
            *alias_columns(
                failures="count(*)",
                dags="count(DISTINCT dag_id)",
                first_seen_at="min(finished_at)",
                last_seen_at="max(finished_at)",
            )
        )
    )


def _extract_table_references(job_results: DataFrame) -> DataFrame:
    """Return one row per failed job and referenced table, materialized so traces are parsed once."""
    table_cols = inline(named_tables("error"))
    table_refs = filter_failed_jobs(job_results).select(
        *INSTANCE_KEY, "finished_at", table_cols
    )
    return materialize(table_refs.distinct(), "table-mentions")


def job_failures_table_status(
    spark: SparkSession, source: Source, *, max_age: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Report whether each table referenced in a job's stack trace was available when the job failed.

    The status comes from the table's latest probe at or before the job's end. It is ``UNKNOWN`` if
    there is no such probe, or if the probe is older than ``max_age``.
    """
    inputs = Inputs(spark, source)
    table_refs = _extract_table_references(inputs.job_results)
    # Few probes are close in time to a failure, so prefilter to avoid sorting the rest.
    tick = floor_to_tick("finished_at", max_age)
    nearby_ticks = table_refs.select(
        *TABLE_KEY, explode(array(tick - 1, tick)).alias("tick")
    )
    probes = inputs.probes.withColumn("tick", floor_to_tick("probed_at", max_age))
    candidates = materialize(
        bitmap_prefilter(probes, nearby_ticks, [*TABLE_KEY, "tick"]).drop("tick"),
        "nearby-probes",
    )
    matched = as_of_join(table_refs, candidates, TABLE_KEY, "finished_at", "probed_at")
    is_fresh = col("event.probed_at") >= add_duration("finished_at", -max_age)
    return matched.select(
        *INSTANCE_KEY,
        *TABLE_KEY,
        *alias_columns(
            status=when(is_fresh, to_probe_status(col("event.ok"))).otherwise(
                "UNKNOWN"
            ),
            probed_at=when(is_fresh, col("event.probed_at")),
        ),
    )


def outage_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the failed jobs and affected DAGs for each table outage.

    A job is attributed to an outage if its stack trace references the table and it failed between
    the outage's first failing probe (inclusive) and the next successful one (exclusive). Outages
    with no failed jobs are omitted.
    """
    outages = table_outages(spark, source).select(*TABLE_KEY, "down_at", "up_at")
    table_refs = _extract_table_references(Inputs(spark, source).job_results)
    return (
        as_of_join(
            table_refs,
            materialize(outages, "outages"),
            TABLE_KEY,
            "finished_at",
            "down_at",
        )
        .filter(
            "event IS NOT NULL AND (event.up_at IS NULL OR finished_at < event.up_at)"
        )
        .groupBy(*TABLE_KEY, "event.down_at", "event.up_at")
        .agg(
            *alias_columns(
                failed_jobs="count(*)",
                dags="count(DISTINCT dag_id)",
                first_failure_at="min(finished_at)",
            )
        )
    )


def failure_incidents(
    spark: SparkSession, source: Source, *, within: timedelta = DAY
) -> DataFrame:
    """Group related job failures into incidents, so that each root cause is handled once.

    Two jobs are linked if they failed at most ``within`` apart and share a DAG or a table referenced
    in their stack traces. An incident is a connected component of these links. Returns one row per
    failed job, with its incident's first job and size.

    To avoid a pairwise join, jobs are sessionized per DAG and per table. Jobs in a session are
    already connected, so each job only adds edges from its DAG session to its table sessions.
    """
    tables = transform(named_tables("error"), lambda table: to_json(table))
    session_keys = array_prepend(tables, to_json(struct("dag_id")))
    keyed_failures = (
        filter_failed_jobs(Inputs(spark, source).job_results)
        .select(
            *INSTANCE_KEY,
            "finished_at",
            posexplode(session_keys).alias("position", "subject"),
        )
        .distinct()
    )
    sessions = materialize(
        sessionize(keyed_failures, ["subject"], "finished_at", within).selectExpr(
            *INSTANCE_KEY,
            "finished_at",
            "position = 0 AS of_dag",
            "(subject, session_start) AS node",
        ),
        "failure-sessions",
    )
    jobs = sessions.filter("of_dag")
    edges = jobs.selectExpr(*INSTANCE_KEY, "node AS a").join(
        sessions.filter("NOT of_dag").selectExpr(*INSTANCE_KEY, "node AS b"),
        list(INSTANCE_KEY),
    )
    job_components = lookup(jobs, connected_components(edges), ["node"], "left")
    incident_jobs = materialize(
        job_components.selectExpr(
            *INSTANCE_KEY, "finished_at", "coalesce(component, node) AS incident"
        ),
        "incident-members",
    )
    incidents = incident_jobs.groupBy("incident").agg(
        *alias_columns(
            first="min((finished_at, dag_id, run_id, task_id))",
            incident_jobs="count(*)",
            incident_dags="count(DISTINCT dag_id)",
        )
    )
    return lookup(incident_jobs, incidents, ["incident"]).selectExpr(
        *INSTANCE_KEY,
        *(f"first.{name} AS first_{name}" for name in INSTANCE_KEY),
        "first.finished_at AS incident_start",
        "incident_jobs",
        "incident_dags",
    )
