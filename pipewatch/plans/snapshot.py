"""Load a scheduler metadata export into validated tables."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, when
from pyspark.sql.types import DataType

from pipewatch.folders import materialize, create_scratch_folder
from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import to_utc_date
from pipewatch.operators.joins import union_by_name
from pipewatch.schemas import (
    DAG_RUNS,
    DATE,
    LONG,
    STRING,
    TASK_FAILURES,
    TASK_INSTANCES,
    Relation,
)
from pipewatch.sources.inputs import Source, scan
from pipewatch.storage.tables import Table, get_table_location, open_table


@dataclass(frozen=True)
class _ExportSpec:
    """An exported relation, its partitioning timestamp column, and SQL for the rejection reason."""

    relation: Relation
    dated_by: str
    rejection: str

    def table(
        self,
        spark: SparkSession,
        store: str,
        suffix: str = "",
        **extra_columns: DataType,
    ) -> Table:
        name = self.relation.name + suffix
        columns = {
            **self.relation.columns,
            **extra_columns,
            "copies": LONG,
            "day": DATE,
        }
        relation = Relation(name, columns, self.relation.key, partition="day")
        return open_table(spark, relation, get_table_location(store, name))


_ENDS_BEFORE_START = "CASE WHEN end_date < start_date THEN 'ends_before_start' END"

_EXPORT_SPECS = (
    _ExportSpec(DAG_RUNS, "execution_date", _ENDS_BEFORE_START),
    _ExportSpec(TASK_INSTANCES, "execution_date", _ENDS_BEFORE_START),
    _ExportSpec(
        TASK_FAILURES,
        "failed_at",
        "CASE WHEN attempt < 1 THEN 'attempt_below_one'"
        " WHEN duration < 0 THEN 'negative_duration' END",
    ),
)


def _deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(*alias_columns(copies="count(*)"))


def _load_relation(export: _ExportSpec, rows: DataFrame, store: str) -> DataFrame:
    """Write a relation's valid and quarantined rows, and return row counts per day.

    Each stored row records its source row count in ``copies`` for reconciliation with the source.
    """
    spark = rows.sparkSession
    is_rejected = col("reason").isNotNull()
    validated = rows.select(
        "*", *alias_columns(reason=export.rejection, day=to_utc_date(export.dated_by))
    )
    # Null out valid rows so they aggregate to one row per day; rejected rows keep their values.
    masked = validated.withColumns(
        {name: when(is_rejected, col(name)) for name in rows.columns}
    )
    row_counts = materialize(_deduplicate_with_counts(masked), "export-tally")
    all_rejected = dict(row_counts.groupBy("day").agg(every(is_rejected)).collect())
    days = list(all_rejected)

    target_table = export.table(spark, store)
    valid_rows = validated.filter(~is_rejected).drop("reason")
    target_table.replace_partitions(
        _deduplicate_with_counts(valid_rows),
        also=[day for day in days if all_rejected[day]],
    )
    quarantine_table = export.table(spark, store, "_quarantine", reason=STRING)
    quarantine_table.replace_partitions(row_counts.filter(is_rejected), also=days)

    is_loaded = (
        col("day").cast("string").isin(list(map(str, days))) | col("day").isNull()
    )
    stored_counts = (
        target_table.read()
        .filter(is_loaded)
        .selectExpr("day", "copies AS stored_copies")
    )
    metrics = alias_columns(
        rows_read="coalesce(sum(copies), 0)",
        rows_repeated="sum(if(reason IS NULL, stored_copies, copies) - 1)",
        rows_rejected="count(reason)",
        rows_stored="count(stored_copies)",
    )
    report = union_by_name(row_counts, stored_counts).groupBy("day").agg(*metrics)
    return report.filter("rows_read > 0").selectExpr(
        f"'{export.relation.name}' AS relation", "*"
    )


def metadata_snapshot_load(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Load exported run, task and failure records into validated tables, and return daily counts.

    ``store`` is a folder or ``catalog:<database>``, from which the checks can read the three
    relations. Rows are deduplicated, and invalid ones go to ``<relation>_quarantine`` with the
    rejection reason. Each exported day overwrites its partition in both tables, even if that leaves
    it empty, so loads are idempotent and a corrected export repairs the day. If any source has a
    missing or mistyped column, nothing is written.
    """
    if store == source:
        raise ValueError("a load would overwrite its own source")
    source_dfs = [
        scan(spark, source, export.relation, verify=True) for export in _EXPORT_SPECS
    ]
    store = store or create_scratch_folder(spark, "snapshot").path
    with ThreadPoolExecutor(len(_EXPORT_SPECS)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(_load_relation), export, df, store
            )
            for export, df in zip(_EXPORT_SPECS, source_dfs, strict=True)
        ]
    return union_by_name(*(future.result() for future in futures))
