"""Exactly-once appends to tables without a unique key."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pipewatch.folders import Folder, OwnFolder, cached
from pipewatch.operators.joins import bitmap_prefilter
from pipewatch.storage.tables import Table

_PLANNED = "_PLANNED"
_DONE = "_DONE"


def append_once(
    table: Table, commit_folder: Folder, build_batch: Callable[[], DataFrame]
) -> None:
    """Append a batch idempotently, skipping it if ``commit_folder`` marks it as committed.

    The table may contain legitimate duplicates, so its contents alone do not show how far an
    interrupted append got. A write-ahead snapshot in ``commit_folder`` therefore records how many
    copies of each row must exist afterwards, and a retry appends only the missing ones.
    """
    markers = commit_folder.names()
    if _DONE in markers:
        return
    if _PLANNED in markers:
        reader = table.spark.read.schema(table.relation.schema)
        expected_df = reader.parquet(
            (commit_folder / commit_folder.read_mark(_PLANNED)).path
        )
        columns = expected_df.columns
        existing_df = bitmap_prefilter(
            table.read_partitions(table.partitions_of(expected_df)),
            expected_df,
            columns,
        )
        table.append(expected_df.exceptAll(existing_df.select(*columns)))
        commit_folder.mark(_DONE)
        return

    snapshot = OwnFolder(commit_folder, "goal")
    with cached(build_batch().select(*table.relation.columns)) as df:
        existing_df = table.read_partitions(table.partitions_of(df))
        # Prefiltering costs a scan of the batch and a broadcast, even with no existing rows.
        snapshot.save(
            df
            if existing_df.isEmpty()
            else df.unionByName(bitmap_prefilter(existing_df, df, df.columns))
        )
        commit_folder.mark(_PLANNED, snapshot.name)
        table.append(df)
    commit_folder.mark(_DONE)
    snapshot.remove()
