"""What to expect: time left until a request closes, and levels that daily counts moved to."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestlens.operators import levels, measures
from requestlens.plans import rowsets
from requestlens.plans.waiting import state_intervals
from requestlens.sources import tables
from requestlens.sources.staged import stored

CLOSED = "Closed"


def expected_seconds(steps: list[tuple[int, int | None, int, float]], states: int) -> list[tuple[int, float | None]]:
    """Per state: the steps that can still lead to a closing, and the mean time until then.

    ``steps`` has state, next state (None for closed), how often and total
    seconds. A state's time is the mean of the step's own and that of the state
    it leads to, which gives one linear equation per state. None for states
    that never lead to a closing.
    """
    live: set[int | None] = {None}
    while reached := {a for a, b, _, _ in steps if b in live} - live:
        live |= reached
    rows = sorted(live - {None})
    place = {state: k for k, state in enumerate(rows)}
    counts, seconds = [0] * states, np.zeros(len(rows))
    ahead = np.zeros((len(rows), len(rows)))
    for state, following, count, total in steps:
        if following in live:
            counts[state] += count
            seconds[place[state]] += total
            if following is not None:
                ahead[place[state], place[following]] += count
    often = np.array([counts[state] for state in rows], float)
    times = np.linalg.solve(np.diag(often) - ahead, seconds) if rows else []
    return [(counts[s], float(times[place[s]]) if s in place else None) for s in range(states)]


def expected_time_to_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long a request in a status at an agency can still expect to wait until it is closed.

    Requests are counted by the step from one state to the next on all tasks.
    Only this table, one row per pair of states, is solved in one place; its size
    follows the agencies and statuses, not the requests.
    """
    order = Window.partitionBy("unique_key").orderBy("interval_no")
    state = F.struct("status", "agency")
    seconds = (F.unix_micros("to_ts") - F.unix_micros("from_ts")) / 1_000_000
    steps = (
        state_intervals(tables.request_updates(spark, tables_dir))
        .select(state.alias("state"), F.lead(state).over(order).alias("next"), seconds.alias("seconds"))
        .filter(F.col("state.status") != CLOSED)
        .groupBy("state", "next")
        .agg(F.count("*").alias("steps"), F.sum("seconds").alias("seconds"))
        .collect()
    )
    states = sorted({r["state"] for r in steps}, key=str)
    number = {s: k for k, s in enumerate(states)}
    taken = [(number[r["state"]], number.get(r["next"]), r["steps"], r["seconds"]) for r in steps if r["next"]]
    found = expected_seconds(taken, len(states))
    rows = [(s["status"], s["agency"], count, time) for s, (count, time) in zip(states, found)]
    return spark.createDataFrame(rows, "status string, agency string, step_count long, expected_seconds double")


def complaint_level_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per complaint type, the runs of days with a steady number of requests."""
    daily = stored(
        measures.count_rows(rowsets.calendar_rows(spark, tables_dir), "complaint_type", "created_day"), "daily_counts"
    )
    first, last = daily.agg(F.min("created_day"), F.max("created_day")).first()
    if first is None:  # no rows, so no day matters
        first = last = dt.date.min
    return levels.count_levels(daily, "complaint_type", first, last)
