"""Collect each job's physical plans and task metrics from the Spark event log."""

import json
import time
import uuid
from collections import defaultdict
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

# Spark local property identifying the subject under test. Streams and helper threads inherit it.
SUBJECT_PROPERTY = "tests.subject"

_SQL_EVENT_PREFIX = "org.apache.spark.sql.execution.ui."
_EXCLUDED_EVENTS = [
    "SparkListenerTaskStart",
    f"{_SQL_EVENT_PREFIX}SparkListenerSQLAdaptiveExecutionUpdate",
    f"{_SQL_EVENT_PREFIX}SparkListenerSQLAdaptiveSQLMetricUpdates",
]


@dataclass
class ExecutionProfile:
    """A test subject's physical plans and row counts, including shuffle reads by stage and task."""

    plans: set[str] = field(default_factory=set)
    rows_read: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))
    rows_scanned: int = 0
    rows_written: int = 0


class EventLog:
    def __init__(self, folder: Path):
        self.folder = folder
        self.settings = {
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(folder),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.includeTaskMetricsAccumulators": "false",
            "spark.eventLog.excludedPatterns": ",".join(_EXCLUDED_EVENTS),
            "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
        }

    def _lines(self, spark: SparkSession) -> list[str]:
        """Return the log lines after waiting for a sentinel job, since logging is asynchronous."""
        sentinel = uuid.uuid4().hex
        spark.sparkContext.setLocalProperty(SUBJECT_PROPERTY, sentinel)
        spark.range(1).collect()
        spark.sparkContext.setLocalProperty(SUBJECT_PROPERTY, None)
        (log_file,) = self.folder.glob("local-*")
        for _ in range(120):
            text, found, _ = log_file.read_text(errors="replace").partition(sentinel)
            if found:
                return text.split("\n")[:-1]
            time.sleep(1)
        raise TimeoutError("the event log has not caught up")

    def activities(self, spark: SparkSession) -> dict[str, ExecutionProfile]:
        profiles = defaultdict(ExecutionProfile)
        plans = {}
        profiles_by_stage = {}
        for event in map(json.loads, self._lines(spark)):
            if event["Event"].endswith("SQLExecutionStart"):
                plans[str(event["executionId"])] = event["physicalPlanDescription"]
            elif event["Event"] == "SparkListenerJobStart":
                profile = profiles[event["Properties"].get(SUBJECT_PROPERTY)]
                profile.plans.add(
                    plans.get(event["Properties"].get("spark.sql.execution.id"), "")
                )
                profiles_by_stage |= dict.fromkeys(event["Stage IDs"], profile)
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                shuffle_rows_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                profile = profiles_by_stage[event["Stage ID"]]
                metrics = event["Task Metrics"]
                profile.rows_read[event["Stage ID"]].append(shuffle_rows_read)
                profile.rows_scanned += metrics["Input Metrics"]["Records Read"]
                profile.rows_written += metrics["Output Metrics"]["Records Written"]
        return profiles
