"""Partitioned output tables, stored in a directory or in the session catalog."""

import json
import math
import secrets
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, timestamp_micros, unix_micros

from pipewatch.folders import Folder, OwnFolder, cached, create_scratch_folder
from pipewatch.operators.joins import prefiltered_semi_join
from pipewatch.schemas import LONG, TIMESTAMP, Relation

# A location is either a directory path or a catalog table or database name with this prefix.
CATALOG_PREFIX = "catalog:"

# Speeds up point lookups in sorted files, since a page is the smallest unit Parquet can read.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}

# Table readers skip names that start with an underscore.
_STAGING_DIR = "_staging"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"

_SESSION_SETTINGS_LOCK = threading.Lock()


def get_table_location(store: str, name: str) -> str:
    """Return the location of the named relation in a directory or catalog database."""
    if store.startswith(CATALOG_PREFIX):
        return f"{store}.{name}"
    return f"{store.rstrip('/')}/{name}.parquet"


def _get_write_settings() -> dict[str, str]:
    return {
        # Without this, an overwrite would delete the partitions that it does not write.
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "hive.exec.dynamic.partition.mode": "nonstrict",
        # A commit publishes all files pending under its attempt ID. By default every write has
        # the same ID, so a commit would also publish files left behind by a killed write.
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**31 - 1)),
    }


class Table(ABC):
    """A stored relation. Supports only one writer at a time."""

    folder: Folder

    def __init__(self, spark: SparkSession, relation: Relation):
        self.spark = spark
        self.relation = relation

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    @abstractmethod
    def _write(self, df: DataFrame, mode: str) -> None:
        """Write a DataFrame whose columns match the table's in name and order."""

    @abstractmethod
    def _empty_partition(self, partition: str) -> None:
        """Truncate one partition by overwriting it with no rows."""

    def size(self) -> int:
        """Return the total size of the table's data files in bytes."""
        return sum((self.folder / name).size() for name in self._data_names())

    def partition_folders(self) -> dict[str, Folder]:
        """Map each partition value, as a string, to its directory."""
        return {
            name.partition("=")[2]: self.folder / name for name in self._data_names()
        }

    def _data_names(self) -> list[str]:
        return [name for name in self.folder.names() if not name.startswith(("_", "."))]

    def is_empty(self) -> bool:
        """Return True if no partition has been written yet."""
        return self.read().isEmpty()

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values in ``df``. Partitions are daily, so there are few."""
        return [
            row[0] for row in df.select(self.relation.partition).distinct().collect()
        ]

    def read_partitions(self, partitions: list) -> DataFrame:
        """Read the given partitions."""
        return self.read().filter(col(self.relation.partition).isin(partitions))

    def append(self, df: DataFrame, *, single_partition: bool = False) -> None:
        """Append rows. A single-partition write needs no shuffle to keep the file count low."""
        df = self._shaped(df) if single_partition else self._gathered(df)
        if self.relation.order:
            df = df.sortWithinPartitions(self.relation.partition, *self.relation.order)
        self._write(df, "append")

    def append_new(self, df: DataFrame) -> None:
        """Append the rows whose key is not in the table yet. Keys in ``df`` must be unique.

        Existing rows never change, so an interrupted write is safe to retry.
        """
        with self.unseen(df) as new_df:
            self.append(new_df)

    @contextmanager
    def unseen(
        self,
        df: DataFrame,
        find_existing: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Iterator[DataFrame]:
        """Yield the rows whose key is not in the table yet, for use in a single write.

        ``find_existing`` is an optional faster lookup for the keys in ``df`` that already exist.
        """
        if self.is_empty():
            yield df
            return
        key_cols = list(self.relation.key)
        with cached(df):
            # An anti join against the full table would shuffle all existing keys.
            existing_df = (
                find_existing(df)
                if find_existing
                else prefiltered_semi_join(self.read_key_range_of(df), df, key_cols)
            )
            yield df.join(existing_df, key_cols, "left_anti")

    def replace_partitions(self, df: DataFrame, also: Sequence = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``also``."""
        self._write(self._portioned(df), "overwrite")
        if also:
            for partition in set(map(str, also)) - set(
                map(str, self.partitions_of(df))
            ):
                self._empty_partition(partition)

    def rewrite(self, partitions: list, df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``, which may be derived from this table.

        Partitions with no rows in ``df`` are truncated. The overwrite is not atomic, so a staged
        copy is kept until it succeeds. The next ``open_table`` uses it to recover after a failure.
        """
        if not partitions:
            return
        staging_dir = OwnFolder(self.folder / _STAGING_DIR, "rewrite")
        staging_dir.save(self._shaped(df))
        staging_dir.mark(_READY, json.dumps(sorted(map(str, partitions))))
        self._publish(staging_dir)
        staging_dir.unmark(_READY)
        staging_dir.remove()

    def finish_stopped_rewrite(self) -> None:
        """Publish any rewrite that was interrupted after staging its data."""
        staging_root = self.folder / _STAGING_DIR
        for name in staging_root.names():
            markers = (staging_root / name).names()
            if _READY in markers and _PUBLISHED not in markers:
                self._publish(staging_root / name)
                (staging_root / name).mark(_PUBLISHED)

    def _publish(self, staging_dir: Folder) -> None:
        staged_df = self.spark.read.schema(self.relation.schema).parquet(
            staging_dir.path
        )
        self.replace_partitions(
            staged_df, json.loads(staging_dir.read_mark(_READY) or "[]")
        )

    def read_key_range_of(self, df: DataFrame) -> DataFrame:
        """Read the rows within the partitions and timestamp/numeric ranges of the keys in ``df``.

        Other partitions and files are pruned, so the cost per batch does not grow with the table.
        """
        relation = self.relation
        partition_in_key = relation.partition in relation.key
        existing_df = (
            self.read_partitions(self.partitions_of(df))
            if partition_in_key
            else self.read()
        )
        range_cols = [
            name for name in relation.key if relation.columns[name] in (LONG, TIMESTAMP)
        ]
        if not range_cols:
            return existing_df
        # Collect epoch microseconds: timestamps arrive in local time, which is ambiguous when DST ends.
        timestamp_cols = {
            name for name in range_cols if relation.columns[name] == TIMESTAMP
        }
        numeric_df = df.withColumns(
            {name: unix_micros(name) for name in timestamp_cols}
        )
        key_ranges = numeric_df.agg(
            *(array(F.min(name), F.max(name)) for name in range_cols)
        ).first()
        for name, key_range in zip(range_cols, key_ranges, strict=True):
            bounds = [
                timestamp_micros(lit(bound)) if name in timestamp_cols else bound
                for bound in key_range
            ]
            existing_df = existing_df.filter(col(name).between(*bounds))
        return existing_df

    def _shaped(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.relation.columns).to(self.relation.schema)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column; Spark splits large partitions across tasks."""
        return self._shaped(df).hint(
            "rebalance", *filter(None, [self.relation.partition])
        )

    def _portioned(self, df: DataFrame) -> DataFrame:
        """Repartition like ``_gathered``, but honour ``rows_per_task`` at the cost of extra scans.

        Each task sorts its output, and Spark sizes tasks by compressed bytes, a poor estimate of
        sort memory. Range partitioning keeps each day's rows together, which limits the file count.
        """
        relation = self.relation
        num_tasks = (
            math.ceil(df.count() / relation.rows_per_task)
            if relation.rows_per_task
            else 1
        )
        if num_tasks <= 1:
            return self._gathered(df)
        return self._shaped(df).repartitionByRange(
            num_tasks, relation.partition, *relation.key
        )

    def _no_rows(self) -> DataFrame:
        null_cols = (
            lit(None).cast(data_type).alias(name)
            for name, data_type in self.relation.columns.items()
        )
        return self.spark.range(0).select(*null_cols).filter("false")


class FolderTable(Table):
    """A Parquet table with one subdirectory per partition."""

    def __init__(self, spark: SparkSession, relation: Relation, path: str):
        super().__init__(spark, relation)
        self.folder = Folder(spark, path)
        self.folder.create()

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.relation.schema).parquet(self.folder.path)

    def is_empty(self) -> bool:
        return not self._data_names()

    def read_partitions(self, partitions: list) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        partition_dirs = {
            f"{self.relation.partition}={partition}" for partition in partitions
        }
        paths = [
            (self.folder / name).path
            for name in self._data_names()
            if name in partition_dirs
        ]
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(self.relation.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths)

    def _empty_partition(self, partition: str) -> None:
        if folder := self.partition_folders().get(partition):
            self._no_rows().drop(self.relation.partition).write.parquet(
                folder.path, "overwrite"
            )

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = df.write.options(
            partitionOverwriteMode="dynamic", **_get_write_settings()
        )
        if self.relation.order:
            writer = writer.options(**SMALL_PAGE_OPTIONS)
        writer.parquet(self.folder.path, mode, self.relation.partition)


class CatalogTable(Table):
    """A table in the session catalog.

    An existing table keeps its file format and may use the alternative schema given by ``also``.
    """

    def __init__(
        self, spark: SparkSession, relation: Relation, name: str, also: Relation | None
    ):
        super().__init__(spark, relation)
        self.name = name
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({relation.schema.toDDL()}) "
            f"USING parquet PARTITIONED BY (`{relation.partition}`)",
            args={"name": name},
        )
        actual_cols = spark.table(name).columns
        if also and actual_cols == list(also.columns):
            self.relation = also
        elif actual_cols != list(relation.columns):
            raise ValueError(
                f"{name} has the columns {actual_cols}, not {list(relation.columns)}"
            )

    @cached_property
    def folder(self) -> Folder:
        details_df = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", args={"name": self.name}
        )
        return Folder(
            self.spark, details_df.filter("col_name = 'Location'").first()["data_type"]
        )

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _write(self, df: DataFrame, mode: str) -> None:
        # insertInto ignores writer options, so the settings have to come from the session.
        with _override_session_settings(df.sparkSession, _get_write_settings()):
            df.write.mode(mode).insertInto(self.name)

    def _empty_partition(self, partition: str) -> None:
        if self.read_partitions([partition]).isEmpty():
            return
        day = date.fromisoformat(partition)
        nulls = ["NULL"] * (len(self.relation.columns) - 1)
        self.spark.sql(
            f"INSERT OVERWRITE IDENTIFIER(:name) PARTITION (`{self.relation.partition}` = '{day}') "
            f"SELECT {', '.join(nulls)} WHERE false",
            args={"name": self.name},
        )


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    with _SESSION_SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def open_table(
    spark: SparkSession,
    relation: Relation,
    location: str | None = None,
    *,
    also: Relation | None = None,
) -> Table:
    """Open or create the table at ``location``, or create a scratch table if none is given.

    An existing catalog table may match ``also`` instead, which then becomes its ``relation``.
    """
    if location is None:
        return FolderTable(
            spark, relation, create_scratch_folder(spark, relation.name).path
        )
    if location.startswith(CATALOG_PREFIX):
        table = CatalogTable(
            spark, relation, location.removeprefix(CATALOG_PREFIX), also
        )
    else:
        table = FolderTable(spark, relation, location)
    table.finish_stopped_rewrite()
    return table
