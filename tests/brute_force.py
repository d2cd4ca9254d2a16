"""Pure Python reference implementations of the jobs that cannot be expressed in SQL."""

from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

from tests.support import to_records, run_sql, run_named_statement


def clip(values: list[int], num_stddevs: int = 3) -> list[int]:
    """Remove outliers by sigma clipping, using exact integer arithmetic."""
    while True:
        count, total = len(values), sum(values)
        scaled_variance = count * sum(value * value for value in values) - total * total
        inliers = [
            v
            for v in values
            if (count * v - total) ** 2 <= num_stddevs**2 * scaled_variance
        ]
        if len(inliers) == count:
            return inliers
        values = inliers


def find_connected_components(nodes, edges) -> list[set]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    unvisited, components = set(nodes), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        components.append(component)
    return components


def task_duration_baselines(folder: str) -> list[dict]:
    durations = defaultdict(list)
    for row in to_records(run_named_statement(folder, "timed_tasks")):
        durations[row["dag_id"], row["task_id"]].append(row["micros"])
    return [
        dict(
            dag_id=dag_id,
            task_id=task_id,
            kept=len(inliers := clip(values)),
            dropped=len(values) - len(inliers),
            mean_minutes=sum(inliers) / len(inliers) / 6e7,
            max_minutes=max(inliers) / 6e7,
        )
        for (dag_id, task_id), values in durations.items()
    ]


def failure_incidents(folder: str) -> list[dict]:
    def get_job_key(row: dict) -> tuple:
        return row["finished_at"], row["dag_id"], row["run_id"], row["task_id"]

    failed_jobs = set(
        map(
            get_job_key,
            to_records(run_sql(folder, "FROM job_results WHERE error IS NOT NULL")),
        )
    )
    jobs_by_dag_or_table = defaultdict(list)
    for job in failed_jobs:
        jobs_by_dag_or_table[job[1]].append(job)
    for row in to_records(run_named_statement(folder, "table_mentions")):
        jobs_by_dag_or_table[row["database_name"], row["table_name"]].append(
            get_job_key(row)
        )
    edges = [
        (earlier, later)
        for related_jobs in jobs_by_dag_or_table.values()
        for earlier, later in pairwise(sorted(related_jobs))
        if later[0] - earlier[0] <= timedelta(hours=24)
    ]
    rows = []
    for incident in find_connected_components(failed_jobs, edges):
        first_job_columns = (
            "incident_start",
            "first_dag_id",
            "first_run_id",
            "first_task_id",
        )
        summary = dict(zip(first_job_columns, min(incident), strict=True)) | dict(
            incident_jobs=len(incident), incident_dags=len({job[1] for job in incident})
        )
        rows += [
            summary | dict(dag_id=d, run_id=r, task_id=t) for _, d, r, t in incident
        ]
    return rows
