"""Test reading from folders, catalog tables and JDBC sources."""

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from pipewatch import schemas
from pipewatch.plans.records import latest_run
from pipewatch.plans.snapshot import metadata_snapshot_load
from pipewatch.sources.inputs import SchemaMismatchError, scan
from tests.support import assert_same_rows, run_sql, run_named_statement

EXPORTED_RELATIONS = (schemas.DAG_RUNS, schemas.TASK_INSTANCES, schemas.TASK_FAILURES)


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.drop("duration"), "duration is missing"),
        (
            lambda df: df.withColumn("attempt", lit("1")),
            "attempt is string, expected int",
        ),
    ],
)
def test_schema_mismatch_raises_before_any_write(
    spark, awkward, tmp_path, damage, complaint
):
    source = {
        relation.name: f"{awkward}/{relation.name}.parquet"
        for relation in EXPORTED_RELATIONS
    }
    source["task_failures"] = str(tmp_path / "damaged")
    damage(scan(spark, awkward, schemas.TASK_FAILURES)).write.parquet(
        source["task_failures"]
    )
    with pytest.raises(SchemaMismatchError, match=complaint):
        metadata_snapshot_load(spark, source, store=str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()


def test_load_rejects_same_source_and_target(spark, tmp_path):
    with pytest.raises(ValueError, match="its own source"):
        metadata_snapshot_load(spark, str(tmp_path), store=str(tmp_path))


def test_load_into_catalog_is_idempotent(spark, awkward):
    spark.sql("CREATE DATABASE records")
    for _ in range(2):
        report_df = metadata_snapshot_load(spark, awkward, store="catalog:records")
        assert_same_rows(
            report_df, run_named_statement(awkward, "metadata_snapshot_load")
        )
    assert_same_rows(
        scan(spark, "catalog:records", schemas.DAG_RUNS),
        run_sql(awkward, "FROM dag_runs WHERE (end_date < start_date) IS NOT TRUE"),
    )
    quarantine_df = spark.table("records.task_failures_quarantine").drop(
        "copies", "day"
    )
    assert_same_rows(quarantine_df, run_named_statement(awkward, "rejected_failures"))


def test_jdbc_source_is_read_in_parallel(spark, awkward):
    # Use an embedded in-memory database in this JVM, so no port is opened.
    url = "jdbc:derby:memory:scheduler"
    runs_df = scan(spark, awkward, schemas.DAG_RUNS)
    runs_df.toDF(*map(str.upper, runs_df.columns)).write.jdbc(
        f"{url};create=true", "dag_runs"
    )
    jdbc_df = scan(spark, url, schemas.DAG_RUNS)
    assert jdbc_df.select(spark_partition_id()).distinct().count() > 8
    assert_same_rows(jdbc_df, runs_df)
    assert_same_rows(latest_run(spark, url), run_named_statement(awkward, "latest_run"))
