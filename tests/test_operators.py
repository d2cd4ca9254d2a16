"""Test generic operators against brute-force references on edge cases rarely seen in job inputs."""

import random
from collections import defaultdict
from datetime import timedelta
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from pipewatch.operators import joins, ordering
from pipewatch.operators.clipping import clip_outliers
from pipewatch.operators.components import connected_components
from pipewatch.operators.groups import (
    MAX_GROUP_ROWS_CONF,
    apply_by_group_size,
    salted_join,
)
from pipewatch.operators.occupancy import compute_occupancy
from pipewatch.operators.quantiles import compute_exact_stats
from pipewatch.operators.runs import find_superseded_runs
from pipewatch.operators.throttle import throttle
from tests import brute_force
from tests.support import assert_same_rows, to_records, create_df, utc, to_sorted_tuples

# Start just before the Unix epoch to cover both negative and positive time buckets.
ORIGIN = utc("1969-12-31 22:00")
ORDER = ["time", "id"]


def at_minute(offset: float):
    return ORIGIN + timedelta(minutes=offset)


def marked(split: bool, rows):
    return rows.withColumn("split", lit(split))


@pytest.fixture(scope="module")
def series() -> dict[str, list[dict]]:
    """Return ordered rows for a dense key with many ties, a sparse key and a single-row key."""
    rng = random.Random(3)
    return {
        key: [
            dict(
                key=key,
                time=at_minute(offset),
                id=i,
                value=rng.choice([1, 1, 1, 2, None]),
            )
            for i, offset in enumerate(sorted(rng.choices(range(300), k=size)))
        ]
        for key, size in {"dense": 600, "sparse": 20, "single": 1}.items()
    }


@pytest.fixture(params=["whole", "split"])
def either_way(request, spark):
    """Return a session that either keeps groups intact or splits all but the smallest."""
    session = spark.newSession()
    if request.param == "split":
        session.conf.set(MAX_GROUP_ROWS_CONF, "1")
    return session


@pytest.fixture
def events(either_way, series):
    rows = [row for rows in series.values() for row in reversed(rows)]
    return create_df(either_way, rows + rows[:-1:7])


@pytest.mark.parametrize("large_groups", [0, 3, 1500])
def test_rows_are_routed_by_group_size(spark, large_groups):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_CONF, "2")
    df = (
        session.range(2000)
        .union(session.range(2000))
        .union(session.range(large_groups))
    )
    routed_df = apply_by_group_size(
        df, ["id"], partial(marked, False), partial(marked, True)
    )
    assert (
        routed_df.filter(col("split") == (col("id") < large_groups)).count()
        == df.count()
    )


@pytest.mark.parametrize("balance", [True, False])
def test_skewed_group_is_split_only_when_balancing(spark, balance):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS id")
    transforms = partial(marked, False), partial(marked, True)
    split_df = (
        apply_by_group_size(df, ["id"], *transforms, balance=balance)
        .filter("split")
        .distinct()
    )
    assert to_sorted_tuples(split_df, "id") == ([(-1,)] if balance else [])


def test_salted_join_distributes_hot_key_and_matches_each_row_once(spark):
    df = spark.range(0, 30_000, 1, 1).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = salted_join(df, spark.range(3).selectExpr("id AS key"), ["key"])
    assert to_sorted_tuples(joined_df, "id") == to_sorted_tuples(
        df.filter("key < 3"), "id"
    )
    max_partition_rows = max(
        to_sorted_tuples(joined_df.groupBy(spark_partition_id()).count(), "count")
    )
    assert max_partition_rows < (10_000 / 4,)


@pytest.mark.parametrize("words", [1, 2**21])
def test_prefiltered_semi_join_is_exact_even_with_saturated_bitmap(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", words)
    matched_df = joins.prefiltered_semi_join(
        spark.range(-5000, 5000), spark.range(-7000, 7000, 7), ["id"]
    )
    assert_same_rows(matched_df, ({"id": i} for i in range(-5000, 5000) if i % 7 == 0))


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="digests would differ"):
        joins.lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_with_neighbours_adds_previous_and_next_rows(events, series):
    neighbours_df = ordering.with_neighbours(events, ["key"], ORDER, ["id"])
    assert_same_rows(
        neighbours_df.selectExpr(
            "key", "id", "previous.id AS previous", "next.id AS next"
        ),
        (
            dict(key=key, id=n, previous=ids[n], next=ids[n + 2])
            for key, rows in series.items()
            for ids in [[None, *range(len(rows)), None]]
            for n in range(len(rows))
        ),
    )


def test_running_max(events, series):
    permuted_df = events.withColumn("value", expr("id * 37 % 601"))
    assert_same_rows(
        ordering.running_max(permuted_df, ["key"], ORDER, "value"),
        (
            row | dict(value=max(i * 37 % 601 for i in range(row["id"] + 1)))
            for rows in series.values()
            for row in rows
        ),
    )


def test_find_streaks_groups_consecutive_equal_values(events, series):
    expected = []
    for key, rows in series.items():
        streaks = [
            list(streak) for _, streak in groupby(rows, lambda row: row["value"])
        ]
        for i, (streak, next_streak) in enumerate(
            pairwise([*streaks, [{"id": None}]]), start=1
        ):
            position = dict(number=i, first=streak[0]["id"], next=next_streak[0]["id"])
            expected.append(
                position | dict(key=key, value=streak[0]["value"], length=len(streak))
            )
    streaks_df = ordering.find_streaks(events, ["key"], ORDER, ["value"])
    id_cols = {"first": col("first.id"), "next": col("next.id")}
    assert_same_rows(streaks_df.withColumns(id_cols), expected)


def test_as_of_join_matches_equal_and_much_earlier_timestamps(either_way):
    right_df = create_df(
        either_way, [dict(key="a", seen=at_minute(n), number=n) for n in (5, 7, 500)]
    )
    lookups = [("a", 4), ("a", 5), ("a", 6), ("a", 499), ("b", 6)]
    left_df = create_df(
        either_way, [dict(key=key, asked=at_minute(n), n=n) for key, n in lookups]
    )
    joined_df = ordering.as_of_join(left_df, right_df, ["key"], "asked", "seen")
    actual = {
        (key, n): minute
        for key, n, minute in to_sorted_tuples(joined_df, "key", "n", "event.number")
    }
    assert [actual[lookup] for lookup in lookups] == [None, 5, 5, 7, None]


def test_session_continues_when_gap_equals_timeout(spark):
    session_starts = {0: 0, 30: 0, 60: 0, 90.001: 90.001, 100: 90.001}
    df = create_df(spark, [dict(key="a", time=at_minute(n)) for n in session_starts])
    assert_same_rows(
        ordering.sessionize(df, ["key"], "time", timedelta(minutes=30)),
        (
            dict(key="a", time=at_minute(n), session_start=at_minute(start))
            for n, start in session_starts.items()
        ),
    )


def test_exact_quantiles(either_way):
    rng = random.Random(4)
    groups = {
        "single": [7],
        "equal": [1_000_000] * 40,
        "within a second": [rng.randrange(10**6) for _ in range(101)],
        "signed with ties": [rng.randrange(-8, 8) * 250_000 for _ in range(200)],
        "far apart": [10**power for power in range(14)],
    }
    rows = [
        dict(key=key, micros=value) for key, group in groups.items() for value in group
    ]
    quantiles = dict(least=0.0, third=1 / 3, median=0.5, p95=0.95, greatest=1.0)
    assert_same_rows(
        compute_exact_stats(
            create_df(either_way, rows), ["key"], "micros", **quantiles
        ),
        (
            dict(
                key=key, count=len(group), mean=sum(group) / len(group), max=max(group)
            )
            | {
                name: float(np.quantile(group, quantile))
                for name, quantile in quantiles.items()
            }
            for key, group in groups.items()
        ),
    )


def test_occupancy(either_way):
    rng = random.Random(5)
    intervals_by_key = {
        count: [
            (start, start + rng.choice([1, 2, 10, 45]))
            for start in rng.choices(range(400), k=count)
        ]
        for count in (1, 5, 40, 300)
    }
    rows = [
        dict(key=key, start_date=at_minute(start / 60), end_date=at_minute(end / 60))
        for key, intervals in intervals_by_key.items()
        for start, end in intervals
    ]
    expected = []
    for key, intervals in intervals_by_key.items():
        seconds = range(min(intervals)[0], max(end for _, end in intervals))
        concurrency = [
            sum(start <= second < end for start, end in intervals) for second in seconds
        ]
        durations = dict(
            span=len(concurrency),
            idle=concurrency.count(0),
            work=float(sum(concurrency)),
        )
        durations_micros = {
            name: duration * 1_000_000 for name, duration in durations.items()
        }
        expected.append(
            dict(key=key, intervals=key, peak=max(concurrency), **durations_micros)
        )
    assert_same_rows(compute_occupancy(create_df(either_way, rows), ["key"]), expected)


def test_clip_outliers(either_way):
    groups = {
        "single": [5],
        "equal": [100_000_001] * 30,
        "exactly three deviations out": [300_000_000] * 9 + [700_000_001],
        "just over three": [300_000_000] * 10 + [300_000_001],
        "one hides the next": [0, 1] * 10 + [100**power for power in range(1, 5)],
        "low outlier": [0] + [1000, 1001] * 20,
    }
    rows = [
        dict(key=key, value=value) for key, group in groups.items() for value in group
    ]
    assert_same_rows(
        clip_outliers(create_df(either_way, rows), ["key"], "value"),
        (
            dict(key=key, kept=len(inliers), dropped=len(group) - len(inliers))
            | dict(mean=sum(inliers) / len(inliers), max=float(max(inliers)))
            for key, group in groups.items()
            for inliers in [brute_force.clip(group)]
        ),
    )


def test_throttle(events, series):
    cooldown, expected = timedelta(minutes=25), []
    for key, rows in series.items():
        for row in rows:
            if row["id"] == 0 or row["time"] >= expected[-1]["time"] + cooldown:
                expected.append(
                    dict(key=key, time=row["time"], id=row["id"], suppressed=0)
                )
            else:
                expected[-1]["suppressed"] += 1
    assert_same_rows(throttle(events, ["key"], ORDER, cooldown), expected)


def test_connected_components_on_chain_star_and_sparse_graphs(spark):
    rng = random.Random(6)
    edges = [
        *pairwise(range(200)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        (7, 7),
    ]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(140)]
    components_df = connected_components(
        create_df(spark, [dict(a=a, b=b) for a, b in edges])
    )
    actual = defaultdict(set)
    for row in to_records(components_df):
        actual[row["component"]].add(row["node"])
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_run_is_superseded_at_first_update_from_another_newer_run(either_way):
    rng = random.Random(5)

    def make_run(dag_id: str, index: int) -> dict:
        return dict(
            dag_id=dag_id,
            run_id=f"r{index}",
            execution_date=at_minute(rng.randrange(12)),
        )

    def sort_key(run: dict) -> tuple:
        return run["execution_date"], run["run_id"]

    run_counts = {"busy": 150} | {f"calm{i}": 1 + i % 4 for i in range(60)}
    runs = [
        make_run(dag_id, i)
        for dag_id, count in run_counts.items()
        for i in range(count)
    ]
    updates = [
        make_run(dag_id, rng.randrange(count))
        | dict(observed_at=at_minute(rng.randrange(200)))
        for dag_id, count in run_counts.items()
        for _ in range(4 * count)
    ]
    expected = []
    for run in runs:
        run_key = {name: run[name] for name in ("dag_id", "run_id")}
        newer_updates = (
            u
            for u in updates
            if u["dag_id"] == run["dag_id"] and sort_key(u) > sort_key(run)
        )
        if timestamps := [
            u["observed_at"] for u in newer_updates if u["run_id"] != run["run_id"]
        ]:
            expected.append(run_key | dict(superseded_at=min(timestamps)))
    superseded_df = find_superseded_runs(
        create_df(either_way, runs), create_df(either_way, updates * 2)
    )
    assert_same_rows(superseded_df, expected)
