"""Run streaming queries that write to tables.

Spark replays interrupted micro-batches. Every sink in this package is idempotent, so a
stream can be stopped at any point and resumed without losing or duplicating rows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pipewatch.folders import Folder
from pipewatch.schemas import Relation
from pipewatch.sources.inputs import Source, scan_stream
from pipewatch.storage.tables import Table


@dataclass(frozen=True)
class Streaming:
    """Trigger, checkpoint and batch size settings for a streaming query.

    If ``every`` is set, the query polls for new files at that interval; otherwise it processes the
    available files and stops. Progress is stored in ``checkpoint``, which defaults to a hidden
    folder in the target table, so restarting a job with the same table resumes it.
    """

    every: timedelta | None = None
    checkpoint: str | None = None
    files_per_batch: int | None = None

    def read(
        self, spark: SparkSession, source: Source, relation: Relation
    ) -> DataFrame:
        return scan_stream(spark, source, relation, self.files_per_batch)

    def checkpoint_of(self, job_name: str, table: Table) -> Folder:
        return Folder(
            table.spark,
            self.checkpoint or f"{table.folder.path}/_checkpoints/{job_name}",
        )

    def run(
        self,
        stream: DataFrame,
        sink: Callable[[DataFrame, int], object],
        checkpoint: Folder,
    ) -> None:
        """Call ``sink`` with each micro-batch and its batch id until the query ends or fails."""
        writer = stream.writeStream.foreachBatch(sink)
        if self.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.every.total_seconds()} seconds"
            )
        query = writer.start(checkpointLocation=checkpoint.path)
        try:
            query.awaitTermination()
        finally:
            query.stop()


AVAILABLE_NOW = Streaming()
