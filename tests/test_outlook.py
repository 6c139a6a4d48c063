"""Level changes against every possible cut, and closing times against plain iteration."""

import datetime as dt
import math
import os
from itertools import combinations

import numpy as np
import pytest

from conftest import duck
from requestlens.operators import levels
from requestlens.plans import outlook
from requestlens.plans.waiting import REQUEST_STATE_HISTORY_SQL


def best_cut(counts):
    """The starts of the best levels among all cuts of a short series."""
    days = len(counts)
    cuts = [(0, *more) for k in range(days) for more in combinations(range(1, days), k)]

    def score(starts):
        total = -levels.LEVEL_PRICE * math.log(days) * (len(starts) - 1)
        for a, b in zip(starts, [*starts[1:], days]):
            s = sum(counts[a:b])
            total += s * math.log(s / (b - a)) if s else 0
        return total

    top = max(map(score, cuts))
    return list(min((len(c), c) for c in cuts if score(c) > top - 1e-9)[1])


def test_level_starts_equal_exhaustive_search():
    rng = np.random.default_rng(0)
    found = set()
    for _ in range(60):
        days = int(rng.integers(1, 11))
        counts = rng.poisson(np.repeat(rng.choice([0, 1, 8, 40], 3), 4)[:days])
        starts = levels.level_starts(counts)
        assert starts == best_cut(counts.tolist())
        found.add(len(starts))
    assert len(found) > 2
    assert levels.level_starts(np.array([9, 9, 9, 0, 0, 9, 9, 9])) == best_cut([9, 9, 9, 0, 0, 9, 9, 9])


def test_planted_level_changes_are_found(spark):
    first = dt.date(2015, 1, 1)
    rng = np.random.default_rng(1)
    rows = [("steady", first + dt.timedelta(days=k), 5) for k in range(300)]
    rates = [3] * 100 + [12] * 80 + [1] * 120
    rows += [("moved", first + dt.timedelta(days=k), int(n)) for k, n in enumerate(rng.poisson(rates)) if n]
    daily = spark.createDataFrame(rows, "complaint_type string, created_day date, request_count long")
    got = levels.count_levels(daily, "complaint_type", first, first + dt.timedelta(days=299)).orderBy("from_day").collect()
    assert [(r["to_day"] - r["from_day"]).days for r in got if r["complaint_type"] == "steady"] == [299]
    moved = [r for r in got if r["complaint_type"] == "moved"]
    assert len(moved) == 3 and all(abs((r["from_day"] - first).days - d) <= 3 for r, d in zip(moved, (0, 100, 180)))
    assert sum(r["request_count"] for r in moved) == sum(r[2] for r in rows if r[0] == "moved")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_levels_cover_all_days(spark, folder):
    rows = outlook.complaint_level_changes(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).collect()
    kinds = {}
    for r in sorted(rows, key=lambda r: r["from_day"]):
        kinds.setdefault(r["complaint_type"], []).append(r)
    ends = {(k[0]["from_day"], k[-1]["to_day"]) for k in kinds.values()}
    assert len(ends) == 1
    for kind in kinds.values():
        assert all(b["from_day"] - a["to_day"] == dt.timedelta(days=1) for a, b in zip(kind, kind[1:]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expected_time_equals_plain_iteration(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    history = duck(tables_dir).execute(REQUEST_STATE_HISTORY_SQL + " ORDER BY unique_key, interval_no").fetchall()
    states = {(r[2], r[3]) for r in history if r[2] != "Closed"}
    steps = [
        ((a[2], a[3]), None if b[2] == "Closed" else (b[2], b[3]), (a[5] - a[4]).total_seconds())
        for a, b in zip(history, history[1:])
        if a[0] == b[0] and a[2] != "Closed"
    ]
    live = {None}
    for _ in states:
        live |= {a for a, b, _ in steps if b in live}
    steps = [s for s in steps if s[1] in live]
    times = dict.fromkeys(live, 0.0)
    for _ in range(300):
        sums = {}
        for a, b, seconds in steps:
            total, count = sums.get(a, (0.0, 0))
            sums[a] = total + seconds + times[b], count + 1
        times = {None: 0.0} | {a: total / count for a, (total, count) in sums.items()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in outlook.expected_time_to_close(spark, tables_dir).collect()}
    assert got.keys() == states
    for state, (count, seconds) in got.items():
        assert count == sum(s[0] == state for s in steps)
        assert seconds == (pytest.approx(times[state], rel=1e-6) if state in live else None)


def test_states_that_never_close():
    steps = [(0, 1, 1, 10.0), (1, 0, 1, 10.0), (1, None, 1, 30.0), (0, 2, 5, 99.0), (2, 2, 1, 1.0)]
    # From 1 half of the requests close after 30 seconds, the others return to 0 after 10.
    assert outlook.expected_seconds(steps, 4) == [(1, pytest.approx(60)), (2, pytest.approx(50)), (0, None), (0, None)]
