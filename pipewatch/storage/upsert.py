"""Upserts into a plain partitioned table, with cost proportional to batch size, not table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from pipewatch.operators.joins import (
    prefiltered_semi_join,
    bitmap_prefilter,
    union_by_name,
)
from pipewatch.storage.segments import SegmentStore
from pipewatch.storage.tables import Table

# Pending changes are compacted into the table once they reach this fraction of its size.
_MAX_PENDING_RATIO = 0.25


def latest_value_aggs(columns: Sequence[str], order: Sequence[str]) -> list[Column]:
    """Build aggregates that take ``columns``, including nulls, from the latest version of a row."""
    latest_expr = f"max_by(struct({', '.join(columns)}), struct({', '.join(order)}))"
    return [expr(f"{latest_expr}.{name} AS {name}") for name in columns]


class KeyedTable:
    """A merge-on-read table with one row per key.

    ``merge_aggs`` has one aggregate per column other than the key and partition columns. Each must
    be insensitive to order and duplicates, like ``min``, ``max`` and ``latest_value_aggs``. This
    makes upserts order-independent and idempotent, so an interrupted load is safe to retry.

    An upsert writes its changes alongside the table, and ``read`` applies them. Readers that access
    the table's files directly see the changes after the next ``compact``.
    """

    def __init__(self, table: Table, merge_aggs: Sequence[Column]):
        self.table = table
        self.merge = merge_aggs
        self._key = list(table.relation.key)
        self._partition = table.relation.partition
        self._pending = SegmentStore(
            table.folder / "_changes", table.relation.schema, self._reduced
        )

    def read(self, pushdown_filter: Column | None = None) -> DataFrame:
        """Return the current rows, with pending changes applied.

        ``pushdown_filter`` is applied at scan time, so once true for a key it must remain true.
        """
        base_df = self.table.read()
        changes_df = self._pending.read()
        if pushdown_filter is not None:
            base_df = base_df.filter(pushdown_filter)
            changes_df = changes_df and changes_df.filter(pushdown_filter)
        if changes_df is None:
            return base_df
        merged_df = self._applied(
            bitmap_prefilter(base_df, changes_df, self._key), changes_df
        )
        return union_by_name(
            bitmap_prefilter(base_df, changes_df, self._key, keep=False), merged_df
        )

    def upsert(self, changes_df: DataFrame) -> None:
        """Merge changes into the table. A key may have multiple changes."""
        if self.table.is_empty():
            self.table.append(self._reduced(changes_df))
            return
        self._pending.append(self._reduced(changes_df))
        if self._pending.size() >= _MAX_PENDING_RATIO * self.table.size():
            self.compact()

    def compact(self) -> None:
        """Merge pending changes into the table, rewriting only partitions with changed keys."""
        table = self.table
        changes_df = self._pending.read()
        if changes_df is None:
            return
        affected_partitions = table.partitions_of(
            union_by_name(
                prefiltered_semi_join(table.read(), changes_df, self._key), changes_df
            )
        )
        table.rewrite(
            affected_partitions,
            self._applied(table.read_partitions(affected_partitions), changes_df),
        )
        self._pending.clear()

    def _reduced(self, changes_df: DataFrame) -> DataFrame:
        min_partition = F.min(self._partition).alias(self._partition)
        return changes_df.groupBy(*self._key).agg(*self.merge, min_partition)

    def _applied(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge changes into the base rows, keeping each existing key in its original partition."""
        versions_df = union_by_name(
            base_df.withColumn("_home", col(self._partition)), changes_df
        )
        target_partition = coalesce(F.min("_home"), F.min(self._partition)).alias(
            self._partition
        )
        return versions_df.groupBy(*self._key).agg(*self.merge, target_partition)
