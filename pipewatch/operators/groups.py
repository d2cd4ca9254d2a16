"""Data skew handling: separate groups that fit in one task from those that must be split."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, pmod, xxhash64

from pipewatch.folders import materialize
from pipewatch.operators.joins import lookup, bitmap_prefilter

Transformation = Callable[[DataFrame], DataFrame]

# Session config key for the maximum group size, in rows, that a single task may process.
MAX_GROUP_ROWS_CONF = "spark.pipewatch.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 100_000

# Groups up to this size are not worth splitting, regardless of their share of the rows.
_NEGLIGIBLE_ROWS = 5_000

# Maximum number of large groups to list in an IN filter before falling back to a join.
_MAX_LISTED_GROUPS = 1_000

# With one salt per partition, hash collisions would leave about a third of the partitions empty.
_SALTS_PER_PARTITION = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    whole: Transformation,
    split: Transformation,
    *,
    balance: bool = True,
) -> DataFrame:
    """Apply ``whole`` to groups within the size limit and ``split`` to larger groups.

    Both must produce the same result. ``whole`` processes each group in a single task; ``split``
    needs extra shuffles, so it is used only for hot keys. Detecting those takes one pass over the
    key columns. With ``balance``, a group is also split if it alone would fill more than half of
    an average shuffle partition.

    The two paths scan the input several times, so it is materialized if any group is large and the
    source is read only twice. Drop unneeded columns before calling.
    """
    spark = df.sparkSession
    limit = lit(int(spark.conf.get(MAX_GROUP_ROWS_CONF, str(_DEFAULT_MAX_GROUP_ROWS))))
    # Keys with colliding hashes are counted together, which can only overestimate group sizes.
    hashed = df.withColumn("_group", xxhash64(*keys))
    group_sizes = hashed.groupBy("_group").count()
    if balance:
        half_partition_rows = F.sum("count") / (2 * get_shuffle_partitions(spark))
        limit = least(
            limit,
            greatest(
                group_sizes.agg(half_partition_rows).scalar(), lit(_NEGLIGIBLE_ROWS)
            ),
        )
    large_groups = group_sizes.filter(col("count") > limit).select("_group")

    large_group_hashes = [
        str(row[0]) for row in large_groups.take(_MAX_LISTED_GROUPS + 1)
    ]
    if not large_group_hashes:
        return whole(df)
    hashed = materialize(hashed, "grouped-rows")
    if len(large_group_hashes) <= _MAX_LISTED_GROUPS:
        is_large = expr(f"_group IN ({', '.join(large_group_hashes)})")
        small_df = hashed.filter(~is_large)
        large_df = hashed.filter(is_large)
    else:
        large_groups = materialize(large_groups, "large-groups")
        small_df, large_df = (
            lookup(hashed, large_groups, ["_group"], how) for how in ("anti", "semi")
        )
    return whole(small_df.drop("_group")).unionByName(split(large_df.drop("_group")))


def salted_join(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a salted inner ``lookup`` on distinct rows that fan out downstream, e.g. in an explode.

    Spark detects skew from the join's input size, so it does not account for the fan-out. Salting
    spreads each hot key across all partitions and replicates its lookup row for every salt.
    """

    def join_hot_keys(large_df: DataFrame) -> DataFrame:
        num_partitions = get_shuffle_partitions(df.sparkSession)
        salted_keys = [*keys, "_salt"]
        num_salts = _SALTS_PER_PARTITION * num_partitions
        salted = large_df.withColumn(
            "_salt", pmod(F.hash(*large_df.columns), num_salts)
        )
        salt_values = expr(f"explode(sequence(0, {num_salts - 1}))")
        replicated = bitmap_prefilter(table, large_df, keys).withColumn(
            "_salt", salt_values
        )
        # Force a sort-merge join: Spark's size estimate ignores replication, so it might broadcast.
        joined = salted.repartition(num_partitions, *salted_keys).join(
            replicated.hint("merge"), salted_keys
        )
        return joined.drop("_salt")

    return apply_by_group_size(
        df, keys, lambda small_df: lookup(small_df, table, keys), join_hot_keys
    )
