"""Feed and backlog logic on small made-up rows, against brute-force Python."""

import datetime as dt
from collections import defaultdict

from requestlens.operators import updates as ops
from requestlens.plans.backlog import open_backlog
from requestlens.sources.tables import REQUEST_UPDATES_SCHEMA

T0 = dt.datetime(2015, 3, 1, 12, 0, 0)

# Made-up feed: (update_id, key, status, closed_date, agency, seconds after T0, delivery delay).
EVENTS = [
    (1, 100, "Assigned", None, "A", 0, 5),
    (2, 100, "Closed", "03/01/2015 01:00:00 PM", "A", 3600, 5),
    (3, 100, "Open", None, "B", 7200, 90000),
    (3, 100, "Open", None, "B", 7200, 90000),
    (4, 100, "Closed", "03/01/2015 04:00:00 PM", "B", 10800, 30),
    (5, 200, "Closed", "03/01/2015 12:00:00 PM", "A", 0, 10),
    (6, 200, "Open", None, "A", 0, 10),
    (7, 300, "Open", None, "C", 50, 4000),
    (8, 300, "Started", None, "C", 50, 4000),
]


def feed(spark):
    rows = [
        (uid, key, st, cd, None, ag, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s + d))
        for uid, key, st, cd, ag, s, d in EVENTS
    ]
    return spark.createDataFrame(rows, REQUEST_UPDATES_SCHEMA)


def ordered():
    seen, per_key = set(), defaultdict(list)
    for e in EVENTS:
        if e[0] in seen:
            continue
        seen.add(e[0])
        per_key[e[1]].append(e)
    return {k: sorted(v, key=lambda e: (e[5], e[0])) for k, v in per_key.items()}


def test_history_orders_by_time_then_id(spark):
    got = {r["unique_key"]: r for r in ops.request_history(feed(spark)).collect()}
    for key, events in ordered().items():
        assert got[key]["statuses"] == [e[2] for e in events]
        assert got[key]["update_count"] == len(events)
        assert got[key]["last_status"] == events[-1][2]
        assert got[key]["distinct_agencies"] == len({e[4] for e in events})


def test_reopenings(spark):
    got = {r["unique_key"]: (r["reopen_count"], r["final_status"]) for r in ops.reopenings(feed(spark)).collect()}
    want = {}
    for key, events in ordered().items():
        closed_at = next((i for i, e in enumerate(events) if e[2] == "Closed"), None)
        if closed_at is None:
            continue
        n = sum(1 for e in events[closed_at + 1 :] if e[2] == "Open")
        if n:
            want[key] = (n, events[-1][2])
    assert got == want == {100: (1, "Closed"), 200: (1, "Open")}


def test_windowed_counts_mark_late_events(spark):
    from requestlens.plans.feed import windowed_update_counts

    got = {(r["window_start"], r["status"]): (r["update_count"], r["late_count"]) for r in windowed_update_counts(feed(spark)).collect()}
    assert got[(dt.datetime(2015, 3, 1, 14, 0), "Open")] == (1, 1)
    assert got[(dt.datetime(2015, 3, 1, 12, 0), "Open")] == (2, 1)
    assert sum(v[0] for v in got.values()) == 8


# Made-up requests: (agency, created, closed); closed None or '' means still open.
REQUESTS = [
    ("A", "12/15/2009 10:00:00 AM", None),
    ("A", "12/15/2009 10:00:00 AM", "02/01/2010 12:00:00 AM"),
    ("A", "01/31/2010 11:59:59 PM", "02/01/2010 12:00:01 AM"),
    ("B", "06/10/2016 09:00:00 AM", ""),
    ("B", "06/10/2016 09:00:00 AM", "06/09/2016 09:00:00 AM"),
    ("B", "12/31/2016 11:00:00 PM", "01/02/2017 12:00:00 AM"),
    ("C", "02/30/2015 01:00:00 AM", None),
    ("C", "03/01/2015 01:00:00 AM", "not a date"),
]


def test_open_backlog_matches_brute_force(spark):
    df = spark.createDataFrame(REQUESTS, "agency string, created_date string, closed_date string")
    got = {(r["agency"], r["year"], r["month"]): r["open_count"] for r in open_backlog(df).collect()}
    parse = lambda s: dt.datetime.strptime(s, "%m/%d/%Y %I:%M:%S %p")
    want = defaultdict(int)
    for agency, created, closed in REQUESTS:
        try:
            c = parse(created)
            x = parse(closed) if closed else None
        except ValueError:
            continue
        for year in range(2010, 2017):
            for month in range(1, 13):
                t = dt.datetime(year + (month == 12), month % 12 + 1, 1)
                if c < t and (x is None or x >= t):
                    want[(agency, year, month)] += 1
    assert got == dict(want)
