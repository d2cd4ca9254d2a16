"""JDBC reader for the scheduler's database."""

from pyspark.sql import DataFrame, SparkSession

from pipewatch.schemas import TIMESTAMP, Relation

JDBC_PREFIX = "jdbc:"


def scan_jdbc(
    spark: SparkSession,
    url: str,
    relation: Relation,
    *,
    table: str | None = None,
    connections: int = 16,
    **options: str,
) -> DataFrame:
    """Read a table or view over parallel JDBC connections, partitioned by time range.

    The partition column is the relation's first timestamp column. The bounds only control
    partitioning: rows outside them, such as concurrent inserts, are still read. ``options`` are
    passed to Spark's JDBC reader.
    """
    table = table or relation.name

    def load(**overrides: str | int) -> DataFrame:
        reader_options = {"url": url, "fetchsize": 10_000, **options, **overrides}
        return spark.read.format("jdbc").options(**reader_options).load()

    partition_column = next(
        (
            name
            for name, data_type in relation.columns.items()
            if data_type == TIMESTAMP
        ),
        None,
    )
    if partition_column is None:
        return load(dbtable=table)
    bounds = load(
        query=f"SELECT MIN({partition_column}) AS earliest, MAX({partition_column}) AS latest FROM {table}"
    )
    lower_bound, upper_bound = bounds.selectExpr(
        "string(earliest)", "string(latest)"
    ).first()
    if lower_bound is None:
        return load(dbtable=table)
    return load(
        dbtable=table,
        partitionColumn=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=connections,
    )
