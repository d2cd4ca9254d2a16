"""The outbox table, which stores rendered alert messages for a mailer to consume."""

import traceback
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import datetime
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pipewatch.functions.times import TimestampLike, to_utc_date
from pipewatch.operators.alerts import build_alerts, render_alerts
from pipewatch.operators.checks import job_failure_alerts
from pipewatch.operators.joins import pushdown_semi_join, union_by_name
from pipewatch.schemas import OUTBOX
from pipewatch.settings import DEFAULT_EMAIL_CONFIG, EmailConfig
from pipewatch.storage.segments import SegmentStore
from pipewatch.storage.tables import Table, open_table

# The DAG id under which the monitor reports its own failures.
_MONITOR_DAG_ID = "pipewatch"


class Outbox:
    """Alert messages partitioned by the day raised. Rows from one write share a ``posting_id``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        email_config: EmailConfig = DEFAULT_EMAIL_CONFIG,
    ):
        self.table = open_table(spark, OUTBOX, location)
        self.mailing = email_config

    def of_types(self, *alert_types: str) -> DataFrame:
        """Return the stored alerts of the given types."""
        return self.table.read().filter(col("alert_type").isin(*alert_types))

    def send(
        self,
        findings: DataFrame,
        config: DataFrame | None,
        raised_at: TimestampLike,
        *,
        once: bool = False,
        distinguish: Sequence[str] = (),
    ) -> str:
        """Append one message per finding and return their shared ``posting_id``.

        If ``once`` is set, alerts are deduplicated against the entire outbox history.
        """
        alerts = build_alerts(findings, raised_at, distinguish)
        posting_id = uuid.uuid4().hex
        metadata_columns = {
            "posting_id": lit(posting_id),
            "day": to_utc_date("raised_at"),
        }
        with (
            self.table.unseen(alerts, self._ledger.find)
            if once
            else nullcontext(alerts)
        ) as pending_alerts:
            messages = render_alerts(pending_alerts, config, self.mailing).withColumns(
                metadata_columns
            )
            self.table.append(
                messages, single_partition=isinstance(raised_at, datetime)
            )
        return posting_id

    def post(
        self,
        findings: DataFrame,
        config: DataFrame | None,
        raised_at: TimestampLike,
        **options,
    ) -> DataFrame:
        """Call ``send`` with the given options and return the rows it appended."""
        posting_id = self.send(findings, config, raised_at, **options)
        appended_df = self.table.read().filter(col("posting_id") == posting_id)
        is_single_partition = isinstance(raised_at, datetime)
        return (
            appended_df.filter(col("day") == to_utc_date(raised_at))
            if is_single_partition
            else appended_df
        )

    @cached_property
    def _ledger(self) -> "_Ledger":
        return _Ledger(self.table)

    @contextmanager
    def alert_on_error(self, job: str, raised_at: datetime) -> Iterator[None]:
        """Send an alert with the stack trace if the wrapped job step fails, then re-raise."""
        try:
            yield
        except Exception:
            instance_key = dict(
                dag_id=_MONITOR_DAG_ID, run_id=raised_at.isoformat(), task_id=job
            )
            failure_record = instance_key | dict(error=traceback.format_exc())
            failure_df = self.table.spark.createDataFrame(
                pa.Table.from_pylist([failure_record])
            )
            self.send(job_failure_alerts(failure_df), None, raised_at)
            raise


class _Ledger:
    """An index of the alert ids in all but the latest outbox partition, kept in a few sorted files.

    The index is derived from the outbox and refreshed before each lookup, so the two stay
    consistent after an interrupted write. The outbox is append-only, so a partition has changed if
    and only if its file count has.
    """

    def __init__(self, table: Table):
        self.table = table
        self.entered = table.folder / "_ledger" / "days"
        schema = StructType([OUTBOX.schema["alert_id"]])
        self.ids = SegmentStore(
            table.folder / "_ledger" / "ids", schema, order=OUTBOX.key
        )

    def find(self, alerts: DataFrame) -> DataFrame:
        """Return the ids in ``alerts`` that already exist in the outbox."""
        folders = self.table.partition_folders()
        indexed_markers = set(self.entered.names())
        *earlier_days, latest_day = sorted(folders)
        current_markers = {
            day: f"{day}-{len(folders[day].names())}-files" for day in earlier_days
        }
        if stale_days := [
            day for day in earlier_days if current_markers[day] not in indexed_markers
        ]:
            self.ids.append(self.table.read_partitions(stale_days))
            for day in stale_days:
                self.entered.mark(current_markers[day])
        id_dfs = (
            self.table.read_partitions([latest_day]).select(*OUTBOX.key),
            self.ids.read(),
        )
        return pushdown_semi_join(
            union_by_name(*filter(None, id_dfs)), alerts, OUTBOX.key
        )
