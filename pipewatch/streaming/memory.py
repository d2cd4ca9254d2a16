"""State that change feed checks carry between micro-batches.

Any old run can become relevant again: an update may move its date forward, or mark its successor
as a backfill. State is therefore never deleted. Rows not selected by the check's ``RunSelector``
are archived, and restored only when an update requires them.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_extract

from pipewatch.folders import Folder, cached
from pipewatch.functions.columns import alias_columns
from pipewatch.operators.joins import lookup, pushdown_semi_join, union_by_name
from pipewatch.schemas import (
    DAG_KEY,
    LONG,
    RUN_KEY,
    STATE_UPDATES,
    STRING,
    TIMESTAMP,
    Relation,
)
from pipewatch.storage.segments import SegmentStore

_ARCHIVED_STATES = Relation(
    "retired", dict(**STATE_UPDATES.columns, from_tick=LONG, due=TIMESTAMP)
)
_RUN_ID_BOUNDS = Relation(
    "bounds", dict(dag_id=STRING, family=STRING, last_run_id=STRING)
)


class RunSelector(Protocol):
    """Selects the runs that a check needs from a given tick onward."""

    def marked(self, states: DataFrame, tick: int) -> DataFrame:
        """Add a ``needed`` flag for the states the check may need even without further updates."""

    def called_for(
        self, retained: DataFrame, updates: DataFrame, tick: int
    ) -> DataFrame:
        """Return the runs to restore from the archive. A null ``run_id`` selects a whole DAG."""


@dataclass(frozen=True)
class CurrentRunSelector:
    """Selects the run with the highest ``rank`` in each DAG.

    ``rank`` is a SQL timestamp expression that is null for ineligible state rows.
    """

    rank: str
    can_fall: bool

    def marked(self, states: DataFrame, tick: int) -> DataFrame:
        is_ahead = "due IS NOT NULL AND ((due AS rank, run_id) < leader) IS NOT TRUE"
        needed = f"from_tick >= {tick} OR run_id <=> leader.run_id OR {is_ahead}"
        with_leader = self._with_leader(states, states, tick)
        return with_leader.withColumn("needed", expr(needed)).drop("leader")

    def called_for(
        self, retained: DataFrame, updates: DataFrame, tick: int
    ) -> DataFrame:
        pending = union_by_name(retained.filter(f"from_tick >= {tick}"), updates)
        is_leader = "run_id <=> leader.run_id"
        is_promoted = f"NOT {is_leader} AND rank IS NOT NULL AND ((rank, run_id) < leader) IS NOT TRUE"
        is_demoted = (
            f"{is_leader} AND task_id IS NULL AND (rank >= leader.rank) IS NOT TRUE"
        )
        return (
            self._with_leader(
                pending.withColumn("rank", expr(self.rank)), retained, tick
            )
            .filter(f"{is_promoted} OR {is_demoted}" if self.can_fall else is_promoted)
            .selectExpr("dag_id", f"if({is_leader}, NULL, run_id) AS run_id")
        )

    def _with_leader(self, df: DataFrame, states: DataFrame, tick: int) -> DataFrame:
        ranked = states.filter(f"from_tick < {tick}").withColumn(
            "rank", expr(self.rank)
        )
        by_dag = ranked.filter("rank IS NOT NULL").groupBy(*DAG_KEY)
        return lookup(
            df,
            by_dag.agg(*alias_columns(leader="max((rank, run_id))")),
            DAG_KEY,
            "left",
        )


@dataclass(frozen=True)
class ActiveRunSelector:
    """Selects the runs with at least one state row whose ``last_tick`` has not passed."""

    last_tick: Callable[[], Column]

    def marked(self, states: DataFrame, tick: int) -> DataFrame:
        run_flags = states.groupBy(*RUN_KEY).agg(
            (F.max(self.last_tick()) >= tick).alias("needed")
        )
        return lookup(states, run_flags, RUN_KEY)

    def called_for(
        self, retained: DataFrame, updates: DataFrame, tick: int
    ) -> DataFrame:
        updated_runs, retained_runs = (
            df.select(*RUN_KEY).distinct() for df in (updates, retained)
        )
        return updated_runs.join(retained_runs, list(RUN_KEY), "left_anti")


class StateArchive:
    """Stores the states a selector excludes. Duplicate writes, e.g. after a restart, are harmless.

    Run ids with the same prefix usually increase over time, so the maximum archived id is tracked
    per DAG and prefix. New runs above that bound can skip the archive scan.
    """

    def __init__(self, folder: Folder, selector: RunSelector):
        self.focus = selector
        self.standings = SegmentStore(
            folder / "standings", _ARCHIVED_STATES.schema, order=RUN_KEY
        )
        self.bounds = SegmentStore(
            folder / "bounds", _RUN_ID_BOUNDS.schema, _get_max_run_ids
        )

    def carry(self, states: DataFrame, updates: DataFrame, tick: int) -> DataFrame:
        """Return all prior states the check may need from ``tick`` onward, given ``updates``."""
        unexpired = states.filter(f"until_tick IS NULL OR until_tick >= {tick}").drop(
            "until_tick"
        )
        flagged = self.focus.marked(unexpired, tick)
        retained = flagged.filter("needed").drop("needed")
        with cached(flagged.filter("NOT needed")) as evicted:
            if not evicted.isEmpty():
                self.standings.append(evicted)
                run_ids = _with_run_id_prefix(evicted).withColumnRenamed(
                    "run_id", "last_run_id"
                )
                self.bounds.append(_get_max_run_ids(run_ids))
        if (bounds := self.bounds.read()) is None:
            return retained

        required_runs = self.focus.called_for(retained, updates, tick).distinct()
        with_bounds = lookup(
            _with_run_id_prefix(required_runs),
            _get_max_run_ids(bounds),
            [*DAG_KEY, "family"],
            "left",
        )
        archived = self.standings.read()
        with cached(
            with_bounds.filter("run_id IS NULL OR run_id <= last_run_id")
        ) as lookup_keys:
            dag_states = pushdown_semi_join(
                archived, lookup_keys.filter("run_id IS NULL"), DAG_KEY
            )
            return union_by_name(
                retained,
                dag_states,
                pushdown_semi_join(
                    archived, lookup_keys.filter("run_id IS NOT NULL"), RUN_KEY
                ),
            )


def _with_run_id_prefix(runs: DataFrame) -> DataFrame:
    return runs.withColumn("family", regexp_extract("run_id", "^[a-z_]*__", 0))


def _get_max_run_ids(bounds: DataFrame) -> DataFrame:
    return bounds.groupBy(*DAG_KEY, "family").agg(
        *alias_columns(last_run_id="max(last_run_id)")
    )
