"""Each query against its DuckDB statement over the same tables."""

import pytest

from conftest import duck
from requestlens.plans import counts, response


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.fixture(scope="module")
def odd_dir(sf01):
    import os

    return os.path.join(os.path.dirname(sf01), "odd")


def test_quantiles_within_rank_bounds(spark, sf01, con):
    got = {r["agency"]: r for r in response.response_time_quantiles(spark, sf01).collect()}
    values = con.execute(response.AGENCY_NAME_WORKLOAD_SQL.rsplit("SELECT", 1)[0] + " SELECT agency, list(response_seconds ORDER BY response_seconds) FROM wrk GROUP BY agency").fetchall()
    for agency, xs in values:
        n = len(xs)
        row = got[agency]
        assert row["request_count"] == n
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds"), (0.99, "p99_seconds")):
            lo = xs[max(0, int((q - 0.01) * n) - 1)]
            hi = xs[min(n - 1, int(-(-(q + 0.01) * n // 1)))]
            assert lo <= row[col] <= hi
        assert row["p50_seconds"] <= row["p90_seconds"] <= row["p99_seconds"]
