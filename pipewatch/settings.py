"""Default settings. Each can be overridden per call or on the command line."""

from dataclasses import dataclass
from datetime import UTC, datetime, time, timedelta

# Jobs never read the system clock, so runs are reproducible. ``as_of`` defaults to the time of
# the scheduler export; the CLI passes the current time.
EXPORT_TIME = datetime(2024, 4, 8, 9, 30, tzinfo=UTC)

# Start of the export's last week, which is held out from model training.
LAST_WEEK_START = datetime(2024, 4, 1, tzinfo=UTC)

MAX_GAP_MINUTES = 5.0
MONITOR_INTERVAL = timedelta(minutes=5)
SWEEP_INTERVAL = timedelta(minutes=15)
FEED_LATENESS = timedelta(minutes=10)

BASE_URL = "https://flow.example"
LOG_FOLDER = "/srv/flow/logs"


@dataclass(frozen=True)
class Deadline:
    """The local time of day by which a run's tasks must have finished.

    The task that performs the check is ignored because it is still running at that point.
    """

    cutoff: time = time(10)
    zone: str = "Europe/London"
    ignored_tasks: tuple[str, ...] = ("check_dag_status",)

    def __str__(self) -> str:
        return f"{self.cutoff:%H:%M} {self.zone}"


@dataclass(frozen=True)
class EmailConfig:
    """The alert subject prefix, and the fallback recipients for DAGs with none configured."""

    subject_prefix: str = "[monitor] "
    fallback_recipients: tuple[str, ...] = ("oncall@ops.example",)


DEFAULT_DEADLINE = Deadline()
DEFAULT_EMAIL_CONFIG = EmailConfig()
