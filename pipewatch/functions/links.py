"""Column expressions for task instance log URLs and paths."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, ltrim, replace, url_encode

from pipewatch.functions.times import TimestampLike, format_iso_time


def log_url(
    base_url: str,
    dag_id: Column | str = "dag_id",
    task_id: Column | str = "task_id",
    execution_date: TimestampLike = "execution_date",
) -> Column:
    """Build the scheduler's download URL for a task log, with form-encoded parameters."""
    if not base_url:
        raise ValueError("a base URL is needed to link to task logs")
    return concat(
        lit(f"{base_url.rstrip('/')}/log?dag_id="),
        url_encode(dag_id),
        lit("&task_id="),
        url_encode(task_id),
        lit("&execution_date="),
        url_encode(format_iso_time(execution_date)),
        lit("&format=file"),
    )


def log_relative_path(path: Column | str, log_folder: str) -> Column:
    """Remove every occurrence of ``log_folder`` from a log path and strip leading slashes."""
    return ltrim(replace(path, lit(log_folder), lit("")), lit("/"))
