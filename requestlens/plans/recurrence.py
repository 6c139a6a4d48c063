"""Complaints that come back to the same address."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlens.operators import cleanse
from requestlens.operators.addresses import ADDRESS, with_address
from requestlens.plans.rowsets import duck_readable
from requestlens.sources import tables
from requestlens.sources.staged import stored

_YEARS = range(cleanse.FIRST_YEAR, cleanse.LAST_YEAR + 1)
REPEAT_WITHIN = dt.timedelta(days=30)
_EPOCH = dt.datetime(1970, 1, 1)


def lasting_complaint_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per complaint type and year, the addresses that have it, new ones and those that lose it.

    The years of one address travel as the bits of a number, so addresses are
    grouped once and only a few combinations of years per type remain.
    """
    rows = tables.service_requests(spark, tables_dir).select(
        "complaint_type", "incident_zip", "incident_address", "created_date"
    )
    rows = cleanse.created_between(cleanse.with_created_ts(with_address(rows, tables.postal_areas(spark, tables_dir))))
    year_bit = F.call_function("shiftleft", F.lit(1), F.year("created_ts") - _YEARS[0])
    patterns = (
        rows.groupBy("complaint_type", *ADDRESS)
        .agg(F.bit_or(year_bit).alias("years"))
        .groupBy("complaint_type", "years")
        .agg(F.count("*").alias("addresses"))
    )

    def has(year: int) -> F.Column:
        return F.col("years").bitwiseAND(F.lit(1 << (year - _YEARS[0]))) != 0

    def counts(year: int) -> F.Column:
        lost = {
            "new_count": F.lit(None) if year == _YEARS[0] else (~has(year - 1)).cast("int"),
            "gone_count": F.lit(None) if year == _YEARS[-1] else (~has(year + 1)).cast("int"),
        }
        fields = [(F.col("addresses") * share).cast("long").alias(name) for name, share in lost.items()]
        return F.when(has(year), F.struct(F.lit(year).alias("year"), F.col("addresses").alias("address_count"), *fields))

    per_year = patterns.select("complaint_type", F.explode(F.array(*[counts(y) for y in _YEARS])).alias("c"))
    return (
        per_year.filter("c IS NOT NULL")
        .groupBy("complaint_type", "c.year")
        .agg(*[F.sum(f"c.{n}").alias(n) for n in ("address_count", "new_count", "gone_count")])
    )


LASTING_COMPLAINT_ADDRESSES_SQL = f"""WITH
a AS (SELECT DISTINCT complaint_type, year({duck_readable('created_date')})::INTEGER AS year, p.borough, incident_address
      FROM service_requests s JOIN postal_areas p ON s.incident_zip = p.zip
      WHERE trim(incident_address) <> '' AND year({duck_readable('created_date')}) BETWEEN 2010 AND 2016)
SELECT complaint_type, year, COUNT(*)::BIGINT AS address_count,
       CASE WHEN year > 2010 THEN COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM a b WHERE b.complaint_type = a.complaint_type
         AND b.borough = a.borough AND b.incident_address = a.incident_address AND b.year = a.year - 1)) END::BIGINT AS new_count,
       CASE WHEN year < 2016 THEN COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM a b WHERE b.complaint_type = a.complaint_type
         AND b.borough = a.borough AND b.incident_address = a.incident_address AND b.year = a.year + 1)) END::BIGINT AS gone_count
FROM a GROUP BY complaint_type, year"""


def _extremes(creations: DataFrame, groups: list[str]) -> DataFrame:
    """The last creation of a period and the first one of the next, each with its key."""
    at = F.struct("t", "unique_key")
    return creations.groupBy(*groups).agg(
        F.max(F.when(~F.col("later"), at)).alias("last"), F.min(F.when(F.col("later"), at)).alias("first")
    )


def repeat_complaints_after_closing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agency and complaint type, closed requests whose complaint came up again soon after.

    Time is cut into periods as long as the wait. A creation in the closing's own
    period counts if it comes after the closing, and one in the next period if it
    comes early enough, so the last of the one and the first of the other decide.
    Only where these belong to the closed request itself are the others looked at.
    Requests of a busy address are never compared with each other.
    """
    rows = tables.service_requests(spark, tables_dir).select(
        "unique_key", "agency", "complaint_type", "incident_zip", "incident_address", "created_date", "closed_date"
    )
    typed = cleanse.with_response_seconds(cleanse.with_timestamps(with_address(rows, tables.postal_areas(spark, tables_dir))))
    place = ["complaint_type", *ADDRESS]
    wait = int(REPEAT_WITHIN.total_seconds())

    def seconds(ts: str) -> F.Column:
        return (F.col(ts) - F.lit(_EPOCH).cast("timestamp_ntz")).cast("long")

    # Each creation stands in its own period and, as a later one, in the period before.
    creations = (
        typed.filter("created_ts IS NOT NULL")
        .select("unique_key", *place, seconds("created_ts").alias("t"), F.explode(F.array(F.lit(False), F.lit(True))).alias("later"))
        .withColumn("period", F.floor(F.col("t") / wait) - F.col("later").cast("long"))
    )
    closed = (
        cleanse.created_between(cleanse.positive_response(typed))
        .dropna(subset=["unique_key", "complaint_type"])
        .select("unique_key", "agency", *place, seconds("closed_ts").alias("closed"))
        .withColumn("period", F.floor(F.col("closed") / wait))
    )
    after = F.coalesce(F.col("last.t") > F.col("closed"), F.lit(False))
    soon = F.coalesce(F.col("first.t") <= F.col("closed") + wait, F.lit(False))
    by_another = [~F.col(f"{c}.unique_key").eqNullSafe(F.col("unique_key")) for c in ("last", "first")]
    repeated = (after & by_another[0]) | (soon & by_another[1])
    judged = stored(
        closed.join(_extremes(creations, [*place, "period"]), [*place, "period"], "left").select(
            "unique_key",
            "agency",
            "complaint_type",
            repeated.alias("repeated"),
            F.when(~repeated & (after | soon), F.struct(*ADDRESS, "period", "closed")).alias("open"),
        ),
        "judged_closings",
    )
    unsettled = stored(
        judged.filter("open IS NOT NULL").select("unique_key", "agency", "complaint_type", "open.*").distinct(),
        "unsettled_closings",
    )
    own = unsettled.select(F.col("unique_key").alias("own_key"), *place, "period").distinct()
    others = creations.join(own, [*place, "period"]).filter(~F.col("unique_key").eqNullSafe(F.col("own_key")))
    others = _extremes(others, ["own_key", *place, "period"]).withColumnRenamed("own_key", "unique_key")
    settled = unsettled.join(others, ["unique_key", *place, "period"]).select(
        "unique_key", "agency", "complaint_type", (after | soon).alias("repeated")
    )
    requests = (
        judged.drop("open").union(settled).groupBy("agency", "complaint_type", "unique_key").agg(F.bool_or("repeated").alias("repeated"))
    )
    counts = requests.groupBy("agency", "complaint_type").agg(
        F.count("*").alias("closed_requests"), F.count_if("repeated").alias("repeated_requests")
    )
    return counts.withColumn("repeated_share", F.col("repeated_requests") / F.col("closed_requests"))


REPEAT_COMPLAINTS_AFTER_CLOSING_SQL = f"""WITH
t AS (SELECT unique_key, agency, complaint_type, p.borough, incident_address,
             {duck_readable('created_date')} AS c, {duck_readable('closed_date')} AS e
      FROM service_requests s JOIN postal_areas p ON s.incident_zip = p.zip WHERE trim(incident_address) <> ''),
r AS (SELECT *, EXISTS (SELECT 1 FROM t o WHERE o.complaint_type = t.complaint_type AND o.borough = t.borough
        AND o.incident_address = t.incident_address AND o.unique_key <> t.unique_key
        AND o.c > t.e AND o.c <= t.e + INTERVAL 30 DAY) AS again
      FROM t WHERE e > c AND year(c) BETWEEN 2010 AND 2016)
SELECT agency, complaint_type, COUNT(DISTINCT unique_key)::BIGINT AS closed_requests,
       COUNT(DISTINCT unique_key) FILTER (WHERE again)::BIGINT AS repeated_requests,
       repeated_requests / closed_requests AS repeated_share
FROM r GROUP BY agency, complaint_type"""
