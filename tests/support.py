"""Helpers for building small test inputs and comparing results regardless of row order."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pipewatch import schemas
from pipewatch.schemas import Relation
from pipewatch.statements import render_statement
from tests.event_log import SUBJECT_PROPERTY

INPUT_RELATIONS = (
    schemas.DAG_DEFINITIONS,
    schemas.DAG_CONFIG,
    schemas.DAG_RUNS,
    schemas.TASK_INSTANCES,
    schemas.TASK_FAILURES,
    schemas.JOB_RESULTS,
    schemas.RUN_PAYLOADS,
    schemas.TASK_PAYLOADS,
    schemas.STATE_UPDATES,
    schemas.MONITORED_DATABASES,
    schemas.CATALOG_TABLES,
    schemas.CATALOG_PROBES,
)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow(relation: Relation, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the relation's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(relation.schema))


def frame(spark: SparkSession, relation: Relation, *rows: dict) -> DataFrame:
    return spark.createDataFrame(arrow(relation, rows), relation.schema)


def create_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with a schema inferred from the rows."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def write_inputs(output_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write all input relations as Parquet, using empty tables for those not in ``tables``."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for relation in INPUT_RELATIONS:
        table = arrow(relation, tables.get(relation.name, ()))
        pq.write_table(table, output_dir / f"{relation.name}.parquet")
    return str(output_dir)


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_named_statement(input_dir: str, name: str) -> pa.Table:
    """Run the named SQL statement in DuckDB and return its result."""
    return run_sql(input_dir, render_statement(name))


def run_in_parallel(
    spark: SparkSession, actions: Mapping[str, Callable[[], object]], label: str
) -> dict[str, Future]:
    """Run actions concurrently, since query planning dominates the runtime of small jobs."""

    def run_action(name: str) -> object:
        spark.sparkContext.setLocalProperty(SUBJECT_PROPERTY, f"{label}:{name}")
        result = actions[name]()
        return result.toArrow() if isinstance(result, DataFrame) else result

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_action, name) for name in actions}


def to_records(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as a sorted list of tuples."""
    rows = (tuple(row.values()) for row in to_records(df.select(*columns)))
    return sorted(rows, key=_sort_key)


def _sort_key(values: Iterable) -> tuple:
    """Build a sort key with floats last, so that rounding error can only affect ties."""
    values = [
        value.astimezone(UTC) if isinstance(value, datetime) else value
        for value in values
    ]
    floats = [value for value in values if isinstance(value, float)]
    return [str(value) for value in values if not isinstance(value, float)], floats


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(
            to_records(result),
            key=lambda row: _sort_key(row[name] for name in sorted(row)),
        )
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            _values_equal(actual_row[k], expected_row[k]) for k in actual_row
        )
        assert (
            rows_match
        ), f"{len(actual)} rows for {len(expected)}; found {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same rows and the same column names, order and types."""

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [(field.name, field.type.id) for field in table.schema]

    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert_same_rows(actual, expected)
