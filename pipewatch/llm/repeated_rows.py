"""Skew handling for duplicate rows with the same id and text, such as those from a rerun load.

These rows hash identically, so a shuffle would send them all to one task. Operators therefore
process a single row with its count ``n_rows`` and restore the duplicates afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, first, lit

from pipewatch.llm.frames import stored
from pipewatch.operators.groups import get_shuffle_partitions
from pipewatch.operators.joins import bitmap_prefilter


def collapse_duplicates(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str] = ("doc",)
) -> DataFrame:
    """Deduplicate to one row per key, recording the original row count in ``n_rows``.

    ``keys_df`` is a narrow table with the keys of every row, used to find duplicate keys. Only rows
    with those keys need to be shuffled, after map-side partial aggregation.
    """
    duplicate_keys = stored(
        keys_df.groupBy(*keys).count().filter("count > 1"), "repeated-rows"
    )
    with_count = df.withColumn("n_rows", lit(1).cast("long"))
    if duplicate_keys.isEmpty():
        return with_count
    first_values = (first(name).alias(name) for name in df.drop(*keys).columns)
    collapsed = (
        bitmap_prefilter(df, duplicate_keys, keys)
        .groupBy(*keys)
        .agg(*first_values, count("*").alias("n_rows"))
    )
    return bitmap_prefilter(with_count, duplicate_keys, keys, keep=False).unionByName(
        collapsed
    )


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row ``n_rows`` times, adding a zero-based ``copy`` index.

    Expects materialised input with a ``doc`` column. Rows are exploded to sqrt(``n_rows``) copies,
    repartitioned and exploded again, so no single array or task holds all copies.
    """
    unique_rows = df.filter("n_rows = 1").withColumn("copy", lit(0).cast("long"))
    duplicate_rows = df.filter("n_rows > 1")
    if duplicate_rows.isEmpty():
        return unique_rows
    stride = "ceil(sqrt(n_rows))"
    return unique_rows.unionByName(
        duplicate_rows.withColumn("copy", expr(f"explode(sequence(0, {stride} - 1))"))
        .repartition(get_shuffle_partitions(df.sparkSession), "doc", "copy")
        .withColumn("copy", expr(f"explode(sequence(copy, n_rows - 1, {stride}))"))
    )
