"""Joins for skewed keys and tables too large to broadcast, plus union by column name."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

# Maximum number of 64-bit words used by ``bitmap_prefilter``; enough for tens of millions of keys.
_BITMAP_WORDS = 2**21

# Maximum number of keys that ``pushdown_semi_join`` inlines as a filter.
_MAX_PUSHDOWN_KEYS = 256


def _digest(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that hashes the join keys, after checking that their types match on both sides."""
    types, other_types = (
        [dict(df.dtypes)[key] for key in keys] for df in (rows, other)
    )
    if types != other_types:
        raise TypeError(
            f"{keys} are {types} and {other_types}, whose digests would differ"
        )
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one or a few rows per key.

    Lookup tables grow with the number of DAGs, so no broadcast hint is used. Spark broadcasts them
    below the size threshold and splits skewed partitions above it. That skew optimization applies
    only if the join does not share its shuffles with an upstream or downstream aggregation. Adding
    a hash to the join keys ensures that the join gets its own shuffles.
    """
    key_hash = expr(_digest(rows, table, keys))
    left = rows.withColumn("_digest", key_hash)
    right = table.withColumn("_digest", key_hash)
    return left.join(right, ["_digest", *keys], how).drop("_digest")


def bitmap_prefilter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], *, keep: bool = True
) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, plus some false positives, without shuffling ``rows``.

    The key hashes are broadcast as a bitmap and tested during the scan. The bitmap is capped at
    ``_BITMAP_WORDS`` rows of two integers; more keys only raise the false positive rate. With
    ``keep=False``, returns the complement, in which no row has a matching key.
    """
    key_hash = _digest(rows, keys_df, keys)
    word_index = f"pmod(shiftright({key_hash}, 6), {_BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    is_set = expr(f"_word = {word_index} AND (_bits & {bit_mask}) <> 0")
    return rows.join(broadcast(bitmap), is_set, "left_semi" if keep else "left_anti")


def prefiltered_semi_join(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a highly selective semi join with a bitmap prefilter, e.g. for the current runs' tasks.

    A plain semi join would shuffle all rows once ``keys_df`` is too large to broadcast.
    """
    return lookup(bitmap_prefilter(rows, keys_df, keys), keys_df, keys, "left_semi")


def pushdown_semi_join(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a semi join using predicate pushdown, for Parquet files sorted by the join keys.

    A small key set becomes a filter, so the scan reads at most one page per key and file. A large
    key set would touch most pages anyway, so it falls back to ``prefiltered_semi_join``.
    """
    key_rows = keys_df.select(*keys).distinct().take(_MAX_PUSHDOWN_KEYS + 1)
    if len(key_rows) > _MAX_PUSHDOWN_KEYS:
        return prefiltered_semi_join(rows, keys_df, keys)
    return rows.filter(
        _any_of([reduce(and_, (col(k) == row[k] for k in keys)) for row in key_rows])
    )


def _any_of(predicates: list[Column]) -> Column:
    """Build a balanced OR tree. Parquet would prune pages only by an IN list's min and max."""
    if len(predicates) <= 1:
        return predicates[0] if predicates else lit(False)
    return _any_of(predicates[::2]) | _any_of(predicates[1::2])


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
