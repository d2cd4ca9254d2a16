"""Declared schemas and keys of every relation that the jobs read or write."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
TIMESTAMP = TimestampType()

DAG_KEY = ("dag_id",)
RUN_KEY = ("dag_id", "run_id")
TASK_KEY = ("dag_id", "task_id")
INSTANCE_KEY = ("dag_id", "run_id", "task_id")
RESPONSE_KEY = ("poll_id", "run_id")
TABLE_KEY = ("database_name", "table_name")

# Sort keys that order a DAG's runs and change feed updates from oldest to newest.
RUN_ORDER = ("execution_date", "run_id")
UPDATE_ORDER = ("observed_at", "update_id")


@dataclass(frozen=True, eq=False)
class Relation:
    """A named schema and its storage layout. Rows with the same ``key`` are duplicates.

    Data files are sorted by ``order``. If set, ``rows_per_task`` is the approximate maximum number
    of rows each task writes when overwriting partitions.
    """

    name: str
    columns: dict[str, DataType]
    key: tuple[str, ...] = ()
    partition: str | None = None
    order: tuple[str, ...] = ()
    rows_per_task: int | None = None

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )


# Inputs

DAG_DEFINITIONS = Relation(
    "dag_definitions", dict(dag_id=STRING, task_ids=STRING_ARRAY), DAG_KEY
)

DAG_CONFIG = Relation(
    "dag_config",
    dict(dag_id=STRING, max_execution_minutes=INT, recipients=STRING_ARRAY),
    DAG_KEY,
)

DAG_RUNS = Relation(
    "dag_runs",
    dict(
        dag_id=STRING,
        run_id=STRING,
        execution_date=TIMESTAMP,
        state=STRING,
        is_backfill=BOOLEAN,
        start_date=TIMESTAMP,
        end_date=TIMESTAMP,
    ),
    RUN_KEY,
)

TASK_INSTANCES = Relation(
    "task_instances",
    dict(
        dag_id=STRING,
        run_id=STRING,
        task_id=STRING,
        execution_date=TIMESTAMP,
        start_date=TIMESTAMP,
        end_date=TIMESTAMP,
        state=STRING,
        max_retries=INT,
        log_filepath=STRING,
    ),
    INSTANCE_KEY,
)

TASK_FAILURES = Relation(
    "task_failures",
    dict(
        dag_id=STRING,
        run_id=STRING,
        task_id=STRING,
        attempt=INT,
        duration=DOUBLE,
        failed_at=TIMESTAMP,
    ),
    (*INSTANCE_KEY, "attempt"),
)

JOB_RESULTS = Relation(
    "job_results",
    dict(
        dag_id=STRING,
        run_id=STRING,
        task_id=STRING,
        error=STRING,
        finished_at=TIMESTAMP,
    ),
    INSTANCE_KEY,
)

RUN_PAYLOADS = Relation(
    "run_payloads",
    dict(poll_id=LONG, dag_id=STRING, fetched_at=TIMESTAMP, payload=STRING),
    ("poll_id",),
)

TASK_PAYLOADS = Relation(
    "task_payloads",
    dict(
        poll_id=LONG, dag_id=STRING, run_id=STRING, fetched_at=TIMESTAMP, payload=STRING
    ),
    RESPONSE_KEY,
)

STATE_UPDATES = Relation(
    "state_updates",
    dict(
        update_id=LONG,
        dag_id=STRING,
        run_id=STRING,
        task_id=STRING,
        execution_date=TIMESTAMP,
        start_date=TIMESTAMP,
        end_date=TIMESTAMP,
        state=STRING,
        max_retries=INT,
        task_index=INT,
        attempt=INT,
        run_state=STRING,
        is_backfill=BOOLEAN,
        observed_at=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
    ("update_id",),
)

MONITORED_DATABASES = Relation(
    "monitored_databases", dict(database_name=STRING), ("database_name",)
)

CATALOG_TABLES = Relation(
    "catalog_tables", dict(database_name=STRING, table_name=STRING), TABLE_KEY
)

CATALOG_PROBES = Relation(
    "catalog_probes",
    dict(database_name=STRING, table_name=STRING, ok=BOOLEAN, probed_at=TIMESTAMP),
    (*TABLE_KEY, "probed_at"),
)

# Outputs shared by multiple jobs

TASK_HISTORY = Relation(
    "task_history",
    dict(
        dag_id=STRING,
        task_id=STRING,
        start_date=TIMESTAMP,
        end_date=TIMESTAMP,
        duration=FLOAT,
        status=STRING,
        date=STRING,
    ),
    partition="date",
)

TABLE_AVAILABILITY = Relation(
    "table_availability",
    dict(
        database_name=STRING,
        table_name=STRING,
        status=STRING,
        timestamp=TIMESTAMP,
        day=DATE,
    ),
    key=(*TABLE_KEY, "timestamp", "day"),
    partition="day",
    # Every report repeats the same names, so millions of rows compress to a few megabytes.
    rows_per_task=1_000_000,
)

# Unpartitioned variant written by other tools. An existing table with this schema is used as is.
PLAIN_AVAILABILITY = Relation(
    "table_availability",
    dict(database_name=STRING, table_name=STRING, status=STRING, timestamp=TIMESTAMP),
    key=(*TABLE_KEY, "timestamp"),
)

# Check results. Columns that do not apply to an alert type are null.
FINDINGS = Relation(
    "findings",
    dict(
        alert_type=STRING,
        dag_id=STRING,
        run_id=STRING,
        task_id=STRING,
        previous_task_id=STRING,
        task_index=INT,
        execution_date=TIMESTAMP,
        poll_id=LONG,
        observed=DOUBLE,
        threshold=DOUBLE,
        detail=STRING,
        raised_at=TIMESTAMP,
    ),
    key=("alert_type", *INSTANCE_KEY),
)

OUTBOX = Relation(
    "outbox",
    dict(
        alert_id=STRING,
        **FINDINGS.columns,
        recipients=STRING_ARRAY,
        subject=STRING,
        html_content=STRING,
        posting_id=STRING,
        day=DATE,
    ),
    key=("alert_id",),
    partition="day",
    order=("alert_id",),
)
