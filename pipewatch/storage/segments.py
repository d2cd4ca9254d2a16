"""Segment storage for frequent small writes, using compaction to limit file count growth."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pipewatch.folders import Folder, OwnFolder
from pipewatch.storage.tables import SMALL_PAGE_OPTIONS

_COMPLETE = "_COMPLETE"
_CLEARED = "_CLEARED"

# Number of similarly sized segments merged in one compaction.
_COMPACTION_FAN_IN = 8


class _Segment(NamedTuple):
    """A folder holding the rows of the writes with sequence numbers ``first`` through ``last``."""

    last: int
    first: int
    name: str

    @property
    def writes(self) -> int:
        return self.last - self.first + 1


class SegmentStore:
    """A store of immutable Parquet segments with atomic writes.

    Small segments are compacted into larger ones using ``compact_fn``, so each row is rewritten a
    logarithmic number of times. If ``order`` is set, files are sorted for
    ``joins.pushdown_semi_join``.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
        order: Sequence[str] = (),
    ):
        self.folder = folder
        self.schema = schema
        self.condense = compact_fn
        self.order = order
        self._own: dict[str, OwnFolder] = {}

    def read(self) -> DataFrame | None:
        """Read all live segments, or return None if there are none."""
        return self._read(live_segments) if (live_segments := self._live()) else None

    def size(self) -> int:
        """Return the total size of the live segments in bytes."""
        return sum((self.folder / segment.name).size() for segment in self._live())

    def append(self, df: DataFrame) -> None:
        sequence_number = self._next_number()
        self._write(df, sequence_number, sequence_number)
        while (
            len(candidates := self._live()[:_COMPACTION_FAN_IN]) == _COMPACTION_FAN_IN
        ):
            if candidates[-1].writes >= _COMPACTION_FAN_IN * candidates[0].writes:
                break
            self._write(
                self.condense(self._read(candidates)),
                candidates[-1].first,
                sequence_number,
            )
            self._release([segment.name for segment in candidates])

    def clear(self) -> None:
        """Logically truncate the store by writing a tombstone that hides all earlier segments."""
        owned_names = list(self._own)
        sequence_number = self._next_number()
        self._begin(sequence_number, sequence_number).mark(_CLEARED)
        self._release(owned_names)

    def _all(self) -> list[_Segment]:
        """List all segments, newest first, with each compacted segment before its inputs."""
        segments = (
            _Segment(*map(int, name.split("-")[:2]), name)
            for name in self.folder.names()
        )
        return sorted(segments, key=lambda segment: (-segment.last, segment.first))

    def _next_number(self) -> int:
        return 1 + max((segment.last for segment in self._all()), default=0)

    def _live(self) -> list[_Segment]:
        live_segments = []
        for segment in self._all():
            if live_segments and segment.last >= live_segments[-1].first:
                continue
            markers = (self.folder / segment.name).names()
            if _CLEARED in markers:
                break
            if _COMPLETE in markers:
                live_segments.append(segment)
        return live_segments

    def _read(self, segments: list[_Segment]) -> DataFrame:
        paths = ((self.folder / segment.name).path for segment in segments)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def _begin(self, first: int, last: int) -> OwnFolder:
        folder = OwnFolder(self.folder, f"{last:012d}-{first:012d}")
        self._own[folder.name] = folder
        return folder

    def _write(self, df: DataFrame, first: int, last: int) -> None:
        folder = self._begin(first, last)
        df = df.select(*self.schema.names)
        if self.order:
            df.orderBy(*self.order).write.options(**SMALL_PAGE_OPTIONS).parquet(
                folder.path
            )
        else:
            df.write.parquet(folder.path)
        folder.mark(_COMPLETE)

    def _release(self, names: list[str]) -> None:
        """Delete superseded segments created by this instance. Others are left in place."""
        for name in names:
            if owned_folder := self._own.pop(name, None):
                owned_folder.remove()
