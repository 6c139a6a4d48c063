"""Open requests over time and complaints that come back, against comparisons of all rows."""

import datetime as dt
import os
import random

import pandas as pd
import pytest

from conftest import assert_same_rows, duck
from requestlens.operators import timeline
from requestlens.plans import recurrence, response, workload

QUERIES = [
    (workload.agency_backlog_at_creation, workload.AGENCY_BACKLOG_AT_CREATION_SQL),
    (workload.peak_open_requests, workload.PEAK_OPEN_REQUESTS_SQL),
    (recurrence.lasting_complaint_addresses, recurrence.LASTING_COMPLAINT_ADDRESSES_SQL),
    (recurrence.repeat_complaints_after_closing, recurrence.REPEAT_COMPLAINTS_AFTER_CLOSING_SQL),
    (response.response_gap_by_area, response.RESPONSE_GAP_BY_AREA_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_sql(spark, query, sql, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, tables_dir), duck(tables_dir), sql)


def made_up_requests(spark, count, days):
    """Requests of one busy and one quiet agency, made up so that many moments coincide."""
    rng = random.Random(4)
    start = dt.datetime(2015, 1, 1)

    def moment(limit):
        return start + dt.timedelta(days=rng.randint(0, limit), hours=rng.choice([0, 12]))

    rows = []
    for key in range(count):
        created, closed = moment(days), moment(2 * days)
        texts = [t.strftime("%m/%d/%Y %I:%M:%S %p") for t in (created, closed)]
        rows.append((key, "A" if key % 50 else "B", texts[0], texts[1] if rng.random() < 0.9 else rng.choice([None, ""])))
    return spark.createDataFrame(rows, "unique_key long, agency string, created_date string, closed_date string")


def test_busy_agency(spark):
    requests = made_up_requests(spark, count=1500, days=20)
    spans = [tuple(r) for r in timeline.request_spans(requests).collect()]
    assert len(spans) < 1500

    def is_open(span, at):
        return span[2] <= at and (span[3] is None or span[3] > at)

    got = {r["unique_key"]: r["open_requests"] for r in workload.backlog_at_creation(requests).collect()}
    assert got == {
        s[0]: sum(o[1] == s[1] and o[2] < s[2] and is_open(o, s[2]) for o in spans) for s in spans
    }
    for row in timeline.peak_open(timeline.request_spans(requests), ["agency"]).collect():
        own = [s for s in spans if s[1] == row["agency"]]
        counts = {at: sum(is_open(s, at) for s in own) for at in sorted({s[2] for s in own})}
        assert row["peak_open"] == max(counts.values()) and row["request_count"] == len(own)
        assert row["peak_from"] == next(at for at, n in counts.items() if n == row["peak_open"])


def test_complaints_that_come_back_to_a_busy_address(spark, tmp_path, capsys):
    # Requests made up for the test: few addresses, and keys with several rows that differ in their creation.
    rng = random.Random(7)
    start = dt.datetime(2015, 1, 1)

    def moment():
        return (start + dt.timedelta(days=rng.randint(0, 400))).strftime("%m/%d/%Y %I:%M:%S %p")

    requests = pd.DataFrame(
        {
            "unique_key": rng.randint(1, 250),
            "agency": "A",
            "complaint_type": rng.choice(["Noise", "Rodent", "Heat"]),
            "incident_zip": "10451",
            "incident_address": f"{min(int(rng.expovariate(0.05)), 90)} MAIN STREET",
            "created_date": moment(),
            "closed_date": moment(),
        }
        for _ in range(600)
    )
    requests.to_parquet(tmp_path / "service_requests.parquet")
    pd.DataFrame({"zip": ["10451"], "borough": ["BRONX"]}).to_parquet(tmp_path / "postal_areas.parquet")
    answer = recurrence.repeat_complaints_after_closing(spark, str(tmp_path))
    # Requests are shuffled a few times only, not once for every running total and its join.
    answer.explain()
    assert capsys.readouterr().out.count("Exchange") <= 10
    assert_same_rows(answer, duck(str(tmp_path)), recurrence.REPEAT_COMPLAINTS_AFTER_CLOSING_SQL)
