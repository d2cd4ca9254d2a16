"""Helpers for the cluster file system and the scratch storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

SCRATCH_DIR_CONF = "spark.checkpoint.dir"

_scratch_roots: dict[SparkContext, "OwnFolder"] = {}


class Folder:
    """A path on any Hadoop-compatible file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def mark(self, name: str, text: str = "") -> None:
        """Atomically write a small marker file to the folder."""
        temp_file = self / f"{name}-{uuid.uuid4().hex}"
        with closing(self._files.create(temp_file._path)) as output:
            output.writeUTF(text)
        if not self._files.rename(temp_file._path, (self / name)._path):
            raise OSError(f"could not write {name} in {self.path}")

    def read_mark(self, name: str) -> str:
        with closing(self._files.open((self / name)._path)) as marker:
            return marker.readUTF()


class OwnFolder(Folder):
    """A uniquely named folder owned by this process. Only these folders can be deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def save(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to the folder as Parquet and return a DataFrame that reads them back."""
        rows.write.parquet(self.path)
        return rows.sparkSession.read.schema(rows.schema).parquet(self.path)

    def unmark(self, name: str) -> None:
        self._files.delete((self / name)._path, False)

    def remove(self) -> None:
        self._files.delete(self._path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SCRATCH_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    # Shared storage is optional only in local mode, where all tasks run in a single process.
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(f"set {SCRATCH_DIR_CONF} to a folder that all executors share")


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """A new folder in this application's space under the session's ``spark.checkpoint.dir``."""
    if spark.sparkContext not in _scratch_roots:
        scratch_root = OwnFolder(Folder(spark, _get_checkpoint_dir(spark)), "pipewatch")
        _scratch_roots.setdefault(spark.sparkContext, scratch_root)
    return OwnFolder(_scratch_roots[spark.sparkContext], prefix)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch folders, invalidating any DataFrames that read them."""
    if scratch_root := _scratch_roots.pop(spark.sparkContext, None):
        scratch_root.remove()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Checkpoint ``rows`` to scratch storage to truncate lineage and survive executor loss.

    The returned DataFrame rereads the files on every action, so they are retained until
    ``clear_scratch`` is called.
    """
    return create_scratch_folder(rows.sparkSession, prefix).save(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across several writes, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
