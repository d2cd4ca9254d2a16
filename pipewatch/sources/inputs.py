"""Batch and streaming readers that apply the declared schemas to input relations."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from pipewatch import schemas
from pipewatch.folders import Folder
from pipewatch.schemas import Relation
from pipewatch.sources.jdbc import JDBC_PREFIX, scan_jdbc
from pipewatch.storage.tables import CATALOG_PREFIX, get_table_location

# A folder of ``<relation>.parquet`` files or folders, ``catalog:<database>``, a JDBC URL, or a
# mapping from relation names to DataFrames or individual table locations.
Source = str | Mapping[str, DataFrame | str]


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source or has a different data type."""


def enforce_schema(df: DataFrame, relation: Relation) -> DataFrame:
    """Validate and select the declared columns. Extra columns are dropped; types are never cast."""
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {data_type.simpleString()}"
        for name, data_type in relation.columns.items()
        if actual_types.get(name) != data_type.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{relation.name}: {'; '.join(mismatches)}")
    return df.select(*relation.columns)


def _resolve_source(source: Source, relation: Relation) -> DataFrame | str:
    if isinstance(source, Mapping):
        return source[relation.name]
    base_location = str(source)
    return (
        base_location
        if base_location.startswith(JDBC_PREFIX)
        else get_table_location(base_location, relation.name)
    )


def scan(
    spark: SparkSession, source: Source, relation: Relation, *, verify: bool = False
) -> DataFrame:
    """Read an input relation without deduplicating it.

    Tables and DataFrames are always validated against the declared schema. Validating files
    triggers a Spark job, so it only happens when ``verify`` is set.
    """
    location = _resolve_source(source, relation)
    if isinstance(location, DataFrame):
        return enforce_schema(location, relation)
    if location.startswith(JDBC_PREFIX):
        return enforce_schema(scan_jdbc(spark, location, relation), relation)
    if location.startswith(CATALOG_PREFIX):
        return enforce_schema(
            spark.table(location.removeprefix(CATALOG_PREFIX)), relation
        )
    if verify:
        return enforce_schema(spark.read.parquet(location, mergeSchema=True), relation)
    return (
        spark.read.schema(relation.schema)
        .parquet(location)
        .selectExpr(*relation.columns)
    )


def scan_stream(
    spark: SparkSession,
    source: Source,
    relation: Relation,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input relation from Parquet files, a catalog table or a streaming DataFrame."""
    location = _resolve_source(source, relation)
    if isinstance(location, DataFrame):
        return enforce_schema(location, relation)
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if location.startswith(CATALOG_PREFIX):
        return enforce_schema(
            reader.table(location.removeprefix(CATALOG_PREFIX)), relation
        )
    if Folder(spark, location).is_file():
        # The file source accepts a directory or a glob pattern, but not a single file path.
        parent, separator, filename = location.rpartition("/")
        location = f"{parent}{separator}{{{filename}}}"
    return (
        reader.schema(relation.schema).parquet(location).selectExpr(*relation.columns)
    )


def _lazy_input(relation: Relation) -> cached_property:
    return cached_property(lambda inputs: scan(inputs.spark, inputs.source, relation))


class Inputs:
    """The input relations of a source, each loaded lazily on first access."""

    definitions = _lazy_input(schemas.DAG_DEFINITIONS)
    config = _lazy_input(schemas.DAG_CONFIG)
    runs = _lazy_input(schemas.DAG_RUNS)
    tasks = _lazy_input(schemas.TASK_INSTANCES)
    failures = _lazy_input(schemas.TASK_FAILURES)
    job_results = _lazy_input(schemas.JOB_RESULTS)
    run_payloads = _lazy_input(schemas.RUN_PAYLOADS)
    task_payloads = _lazy_input(schemas.TASK_PAYLOADS)
    updates = _lazy_input(schemas.STATE_UPDATES)
    listing = _lazy_input(schemas.CATALOG_TABLES)
    probes = _lazy_input(schemas.CATALOG_PROBES)

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.source = source

    def databases(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return a DataFrame of the given database names, defaulting to the monitored databases."""
        if names is None:
            return scan(self.spark, self.source, schemas.MONITORED_DATABASES)
        distinct_names = lit(sorted(set(names))).cast(schemas.STRING_ARRAY)
        return self.spark.range(0, 1, 1, 1).select(
            explode(distinct_names).alias("database_name")
        )
