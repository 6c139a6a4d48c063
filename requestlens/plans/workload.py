"""How many requests agencies have open at a time, beside how long requests take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlens.functions.dates import seconds_between
from requestlens.operators.addresses import ADDRESS, with_address
from requestlens.operators.timeline import open_changes, peak_open, request_spans, running_totals
from requestlens.plans.rowsets import duck_readable
from requestlens.session import run_folder
from requestlens.sources import sinks, tables
from requestlens.sources.staged import stored


def backlog_at_creation(requests: DataFrame) -> DataFrame:
    """For each request, how many others its agency had open when it came in.

    Those created at the same moment don't count each other. ``response_seconds``
    is null for requests without a closing.
    """
    spans = stored(request_spans(requests), "spans")
    # A request that closes at this moment is no longer open; those created at it aren't counted yet.
    before = F.col("opened_total") - F.col("opened") - F.col("closed_total")
    totals = running_totals(open_changes(spans, ["agency"]), ["agency"], ["opened", "closed"])
    backlog = totals.filter("opened > 0").select("agency", F.col("ts").alias("created_ts"), before.alias("open_requests"))
    return spans.join(backlog, ["agency", "created_ts"]).select(
        "unique_key",
        "agency",
        "created_ts",
        "open_requests",
        seconds_between(F.col("created_ts"), F.col("closed_ts")).alias("response_seconds"),
    )


def agency_backlog_at_creation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backlog job: writes the backlog that each request met, and reads it back."""
    out = run_folder(spark, "agency_backlog_at_creation")
    result = backlog_at_creation(tables.service_requests(spark, tables_dir))
    sinks.write_report(result, out, single_file=False)
    return sinks.read_report(spark, out, like=result)


SPANS_SQL = f"""WITH
t AS (SELECT *, {duck_readable('created_date')} AS c, {duck_readable('closed_date')} AS e FROM service_requests),
s AS (SELECT unique_key, agency, MIN(c) AS c, MAX(e) AS e FROM t GROUP BY ALL
      HAVING MIN(c) IS NOT NULL AND bool_and(closed_date IS NULL OR closed_date = '' OR e IS NOT NULL)
             AND (MAX(e) IS NULL OR MAX(e) > MIN(c)))"""

# Compares every request with all others of its agency.
AGENCY_BACKLOG_AT_CREATION_SQL = SPANS_SQL + """
SELECT r.unique_key, r.agency, r.c AS created_ts, COUNT(o.c)::BIGINT AS open_requests,
       date_diff('second', r.c, r.e)::BIGINT AS response_seconds
FROM s r LEFT JOIN s o ON o.agency = r.agency AND o.c < r.c AND (o.e IS NULL OR o.e > r.c)
GROUP BY r.unique_key, r.agency, r.c, r.e"""


def peak_open_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most requests that each agency had open at once, in all (without an address) and per address."""
    requests = tables.service_requests(spark, tables_dir)
    spans = stored(request_spans(requests), "spans")
    places = with_address(
        requests.select("unique_key", "agency", "incident_zip", "incident_address"), tables.postal_areas(spark, tables_dir)
    )
    places = places.select("unique_key", "agency", *ADDRESS).distinct()
    everywhere = spans.withColumns({c: F.lit(None).cast("string") for c in ADDRESS})
    return peak_open(
        everywhere.unionByName(spans.join(places, ["unique_key", "agency"])), ["agency", *ADDRESS]
    )


# Counts the open requests at each creation by comparing it with all others of the group.
PEAK_OPEN_REQUESTS_SQL = SPANS_SQL + """,
a AS (SELECT DISTINCT t.unique_key, t.agency, p.borough, t.incident_address
      FROM t JOIN postal_areas p ON t.incident_zip = p.zip WHERE trim(t.incident_address) <> ''),
g AS (SELECT agency, NULL AS borough, NULL AS incident_address, c, e FROM s
      UNION ALL SELECT agency, borough, incident_address, c, e FROM s JOIN a USING (unique_key, agency)),
m AS (SELECT DISTINCT agency, borough, incident_address, c AS moment FROM g),
n AS (SELECT m.*, COUNT(*) AS open FROM m JOIN g ON m.agency = g.agency AND m.borough IS NOT DISTINCT FROM g.borough
        AND m.incident_address IS NOT DISTINCT FROM g.incident_address AND g.c <= m.moment AND (g.e IS NULL OR g.e > m.moment)
      GROUP BY ALL),
k AS (SELECT agency, borough, incident_address, COUNT(*) AS request_count FROM g GROUP BY ALL)
SELECT n.agency, n.borough, n.incident_address, MAX(open)::BIGINT AS peak_open, arg_min(moment, (-open, moment)) AS peak_from,
       any_value(request_count)::BIGINT AS request_count
FROM n JOIN k ON n.agency = k.agency AND n.borough IS NOT DISTINCT FROM k.borough
  AND n.incident_address IS NOT DISTINCT FROM k.incident_address
GROUP BY ALL"""
