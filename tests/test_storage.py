"""Test path-based and catalog tables, including recovery from interrupted writes."""

import shutil
import uuid
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from pipewatch.folders import (
    SCRATCH_DIR_CONF,
    Folder,
    materialize,
    create_scratch_folder,
)
from pipewatch.functions.columns import alias_columns
from pipewatch.schemas import DATE, LONG, STRING, Relation
from pipewatch.storage.receipts import append_once
from pipewatch.storage.segments import SegmentStore
from pipewatch.storage.tables import Table, open_table
from pipewatch.storage.upsert import KeyedTable
from tests.support import frame, to_sorted_tuples

READINGS = Relation(
    "readings", dict(name=STRING, value=LONG, day=DATE), ("name",), "day"
)


@pytest.fixture
def readings(spark):
    def create_readings_df(*rows: tuple[str, int, int]):
        records = [
            dict(name=name, value=value, day=date(2024, 1, day))
            for name, value, day in rows
        ]
        return frame(spark, READINGS, *records).select("day", "value", "name")

    return create_readings_df


@pytest.fixture(params=["folder", "catalog"])
def location(request, tmp_path) -> str:
    return (
        str(tmp_path / "table")
        if request.param == "folder"
        else f"catalog:t_{uuid.uuid4().hex}"
    )


@pytest.fixture
def table(spark, location) -> Table:
    return open_table(spark, READINGS, location)


def read_table_rows(table: Table) -> list[tuple]:
    return to_sorted_tuples(table.read().selectExpr("name", "value", "day(day)"), "*")


def get_table_path(table: Table) -> Path:
    return Path(table.folder.path.removeprefix("file:"))


def test_new_table_is_readable_and_empty_writes_add_no_rows(table, readings):
    table.append(readings())
    table.replace_partitions(readings())
    assert table.is_empty()
    assert table.read().dtypes == [
        ("name", "string"),
        ("value", "bigint"),
        ("day", "date"),
    ]


def test_partition_overwrite_preserves_other_partitions_and_session_conf(
    spark, table, location, readings
):
    table.append(readings(("a", 1, 1), ("b", 1, 2)))
    open_table(spark, READINGS, location).replace_partitions(readings(("c", 2, 2)))
    assert read_table_rows(table) == [("a", 1, 1), ("c", 2, 2)]
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )


def test_append_new_skips_existing_keys_in_any_partition(table, readings):
    table.append_new(readings(("a", 1, 1)))
    table.append_new(readings(("a", 2, 2), ("b", 2, 2)))
    assert read_table_rows(table) == [("a", 1, 1), ("b", 2, 2)]


def test_orphaned_files_from_interrupted_write_are_not_committed(table, readings):
    table.append(readings(("a", 1, 1)))
    (data_file,) = get_table_path(table).glob("day=*/*.parquet")
    uncommitted_dir = (
        get_table_path(table)
        / "_temporary/0/task_202401010000_0001_m_000000/day=2024-01-09"
    )
    uncommitted_dir.mkdir(parents=True)
    shutil.copy(data_file, uncommitted_dir)
    table.append(readings(("b", 1, 1)))
    assert read_table_rows(table) == [("a", 1, 1), ("b", 1, 1)]


def test_upsert_rewrites_only_partitions_with_changed_keys(table, readings):
    keyed_table = KeyedTable(table, alias_columns(value="max(value)"))
    keyed_table.upsert(readings(("a", 1, 1), ("b", 5, 1), ("untouched", 1, 2)))
    original_files = set(get_table_path(table).glob("day=2024-01-02/*"))
    keyed_table.upsert(readings(("a", 2, 3), ("a", 3, 3), ("b", 4, 3), ("c", 1, 3)))
    assert read_table_rows(table) == [
        ("a", 3, 1),
        ("b", 5, 1),
        ("c", 1, 3),
        ("untouched", 1, 2),
    ]
    assert set(get_table_path(table).glob("day=2024-01-02/*")) == original_files
    assert not list(get_table_path(table).glob("_staging/*"))


def test_upsert_interrupted_during_overwrite_is_recovered_once(
    spark, table, location, readings, monkeypatch
):
    merge_exprs = alias_columns(value="max(value)")
    KeyedTable(table, merge_exprs).upsert(readings(("a", 1, 1), ("b", 1, 1)))
    original_replace = table.replace_partitions

    def fail_after_partial_overwrite(df, also):
        original_replace(df.filter("name = 'a'"))
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(table, "replace_partitions", fail_after_partial_overwrite)
        KeyedTable(table, merge_exprs).upsert(readings(("a", 2, 1)))
    assert read_table_rows(table) == [("a", 2, 1)]

    KeyedTable(open_table(spark, READINGS, location), merge_exprs).upsert(
        readings(("a", 3, 1))
    )
    open_table(spark, READINGS, location)
    assert read_table_rows(table) == [("a", 3, 1), ("b", 1, 1)]


def test_rewrite_can_leave_partition_empty(table, readings):
    table.append(readings(("a", 1, 1), ("b", 1, 2), ("c", 2, 2), ("d", 1, 3)))
    partitions = [date(2024, 1, 1), date(2024, 1, 2)]
    table.rewrite(partitions, table.read_partitions(partitions).filter("value = 2"))
    assert read_table_rows(table) == [("c", 2, 2), ("d", 1, 3)]


def test_append_once_is_idempotent_for_unkeyed_rows(
    spark, table, readings, monkeypatch, tmp_path
):
    table.append(readings(("a", 1, 1)))
    batch_df = readings(("a", 1, 1), ("a", 1, 1), (None, None, 2))
    original_append = table.append
    receipt_dir = Folder(spark, str(tmp_path / "receipt"))

    def fail_after_partial_append(df):
        original_append(df.filter("name = 'a'").limit(1))
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(table, "append", fail_after_partial_append)
        append_once(table, receipt_dir, lambda: batch_df)
    for _ in range(2):
        append_once(table, receipt_dir, lambda: batch_df)
    assert read_table_rows(table) == [(None, None, 2), *[("a", 1, 1)] * 3]


def test_compaction_deletes_only_segments_written_by_same_instance(
    spark, readings, tmp_path
):
    first_store, second_store = (
        SegmentStore(Folder(spark, str(tmp_path)), READINGS.schema) for _ in range(2)
    )
    assert second_store.read() is None
    for i in range(9):
        (first_store if i < 2 else second_store).append(readings(("a", i, 1)))
    assert to_sorted_tuples(second_store.read(), "value") == [(i,) for i in range(9)]
    assert (
        len(second_store.read().inputFiles()) == 2
        and len(list(tmp_path.iterdir())) == 4
    )
    second_store.clear()
    assert first_store.read() is None


def test_catalog_table_with_mismatched_schema_is_rejected(spark):
    spark.sql(
        "CREATE TABLE unrelated (value bigint, name string, day date) USING parquet"
    )
    with pytest.raises(ValueError, match="has the columns"):
        open_table(spark, READINGS, "catalog:unrelated")


def test_materialize_writes_to_shared_scratch_dir(spark, readings):
    files = materialize(readings(("a", 1, 1)), "test").inputFiles()
    assert files and all(spark.conf.get(SCRATCH_DIR_CONF) in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_scratch_dir(master):
    spark_context = Mock(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SCRATCH_DIR_CONF):
        create_scratch_folder(Mock(conf={}, sparkContext=spark_context), "test")
