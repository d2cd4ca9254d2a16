"""Job discovery. A job is a public ``(spark, source, *, options)`` function in a job package."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("plans", "streaming", "reports", "models")


def _is_job(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    )


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in ``JOB_PACKAGES``, keyed by name."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"pipewatch.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name)).values()
            jobs |= {
                job.__name__: job for job in members if _is_job(job, module_info.name)
            }
    return jobs
