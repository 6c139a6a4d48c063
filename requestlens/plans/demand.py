"""Demand patterns: complaint types that come up together, and a forecast per borough."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlens.operators import measures
from requestlens.plans import rowsets
from requestlens.session import run_folder
from requestlens.sources import sinks, tables
from requestlens.sources.staged import stored

HORIZON_DAYS = 28
#: Days before a forecast from which it takes the level of a borough and the shape of a week.
HISTORY_DAYS = 56


def complaints_occurring_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint types that tend to come up in the same postal code on the same day.

    Lift is how much more often two types meet than they would by chance.
    Places and days with the same set of types are counted once and carry their
    number, so pairs are formed per different set, not per place and day.
    """
    rows = rowsets.calendar_rows(spark, tables_dir)
    sets = (
        rows.groupBy("incident_zip", "created_day")
        .agg(F.sort_array(F.collect_set("complaint_type")).alias("types"))
        .groupBy("types")
        .agg(F.count("*").alias("baskets"))
    )
    sets = stored(sets, "complaint_sets")
    singles = sets.select(F.explode("types").alias("type"), "baskets").groupBy("type").agg(F.sum("baskets").alias("n"))
    pairs = (
        sets.select("baskets", "types", F.posexplode("types").alias("i", "complaint_a"))
        .select("baskets", "complaint_a", F.explode(F.expr("slice(types, i + 2, size(types))")).alias("complaint_b"))
        .groupBy("complaint_a", "complaint_b")
        .agg(F.sum("baskets").alias("baskets_together"))
    )
    total = sets.agg(F.sum("baskets")).first()[0] or 0
    lift = F.col("baskets_together") * F.lit(float(total)) / (F.col("baskets_a") * F.col("baskets_b"))
    return (
        pairs.join(singles.toDF("complaint_a", "baskets_a"), "complaint_a")
        .join(singles.toDF("complaint_b", "baskets_b"), "complaint_b")
        .select("complaint_a", "complaint_b", "baskets_together", "baskets_a", "baskets_b", lift.alias("lift"))
    )


COMPLAINTS_OCCURRING_TOGETHER_SQL = rowsets.CALENDAR_ROWS_SQL + """,
b AS (SELECT DISTINCT incident_zip, created_day, complaint_type FROM cal),
n AS (SELECT complaint_type, COUNT(*) AS n FROM b GROUP BY ALL),
p AS (SELECT x.complaint_type AS complaint_a, y.complaint_type AS complaint_b, COUNT(*)::BIGINT AS baskets_together
      FROM b x JOIN b y USING (incident_zip, created_day) WHERE x.complaint_type < y.complaint_type GROUP BY ALL)
SELECT p.*, a.n::BIGINT AS baskets_a, c.n::BIGINT AS baskets_b,
       baskets_together::DOUBLE * (SELECT COUNT(*) FROM (SELECT DISTINCT incident_zip, created_day FROM b)) / (a.n * c.n) AS lift
FROM p JOIN n a ON a.complaint_type = complaint_a JOIN n c ON c.complaint_type = complaint_b"""


def volume_forecast(daily: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Forecast ``daily`` (borough, created_day, request_count) for 28 days, and for the last 28 known ones.

    A forecast is the borough's daily mean over the eight weeks before it,
    times how busy that weekday was in these weeks, over all boroughs. The last
    28 known days are forecast from the days before them alone.
    """
    last = F.max("created_day").alias("last_day")
    spans = daily.agg(last).filter("last_day IS NOT NULL").select(
        "last_day",
        F.explode(F.array(F.date_sub("last_day", HORIZON_DAYS), F.col("last_day"))).alias("origin"),
    )
    history = daily.join(
        F.broadcast(spans),  # two rows
        (F.col("created_day") <= F.col("origin")) & (F.col("created_day") > F.date_sub("origin", HISTORY_DAYS)),
    )
    levels = history.groupBy("origin", "borough").agg((F.sum("request_count") / HISTORY_DAYS).alias("level"))
    weekday = F.weekday("created_day")
    shapes = history.groupBy("origin", weekday.alias("weekday")).agg(F.sum("request_count").alias("on_weekday"))
    totals = history.groupBy("origin").agg((F.sum("request_count") / 7).alias("on_mean_day"))
    ahead = F.expr(f"sequence(date_add(origin, 1), date_add(origin, {HORIZON_DAYS}))")
    grid = spans.select("last_day", "origin", F.explode(ahead).alias("day")).join(
        boroughs.select("borough").distinct(), F.lit(True)  # 56 days for each borough
    )
    counts = daily.withColumnRenamed("created_day", "day")
    before = counts.select(
        "borough", F.date_add("day", HORIZON_DAYS).alias("day"), F.col("request_count").alias("naive_count")
    )
    return (
        grid.withColumn("weekday", F.weekday("day"))
        .join(levels, ["origin", "borough"], "left")
        .join(shapes, ["origin", "weekday"], "left")
        .join(totals, "origin", "left")
        .join(counts, ["borough", "day"], "left")
        .join(before, ["borough", "day"], "left")
        .select(
            "borough",
            "day",
            F.when(F.col("day") <= F.col("last_day"), F.coalesce("request_count", F.lit(0))).alias("request_count"),
            F.coalesce("naive_count", F.lit(0)).alias("naive_count"),
            F.coalesce(F.col("level") * F.col("on_weekday") / F.col("on_mean_day"), F.lit(0.0)).alias("predicted_count"),
        )
    )


def request_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast job: requests per borough for the next 28 days, with a check on the last 28.

    ``naive_count``, the count 28 days earlier, is the forecast to beat.
    """
    daily = measures.count_rows(rowsets.calendar_rows(spark, tables_dir), "borough", "created_day")
    forecast = volume_forecast(stored(daily, "daily_counts"), tables.postal_areas(spark, tables_dir))
    out = run_folder(spark, "request_volume_forecast")
    sinks.write_report(forecast, out)
    return sinks.read_report(spark, out, like=forecast)
