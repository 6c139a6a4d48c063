"""Running totals over time, and how many requests are open at a moment.

Changes are added up per moment, days carry their totals forward, and the
moments of a day run on from there. A window therefore holds one row per day
of a key, or one per second of a day at most, however many requests a key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestlens.operators import cleanse


def running_totals(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key and moment ``ts``: the sum of each value at it, and up to and including it.

    ``changes`` has the keys, ``ts`` and the value columns; the totals are named
    ``<value>_total``. Keys may be null. A moment without a change of its own can
    be asked for by adding a row of zeros.
    """
    moments = (
        changes.groupBy(*keys, "ts")
        .agg(*[F.sum(v).alias(v) for v in values])
        .withColumn("day", F.col("ts").cast("date"))
    )
    in_day = Window.partitionBy(*keys, "day").orderBy("ts")
    earlier_days = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = moments.groupBy(*keys, "day").agg(*[F.sum(v).alias(v) for v in values])
    carried = daily.select(
        *[F.col(k).alias(f"carried_{k}") for k in [*keys, "day"]],
        *[F.coalesce(F.sum(v).over(earlier_days), F.lit(0)).alias(f"carried_{v}") for v in values],
    )
    same = [F.col(k).eqNullSafe(F.col(f"carried_{k}")) for k in [*keys, "day"]]
    return (
        moments.withColumns({f"{v}_total": F.sum(v).over(in_day) for v in values})
        .join(carried, same)
        .select(*keys, "ts", *values, *[(F.col(f"{v}_total") + F.col(f"carried_{v}")).alias(f"{v}_total") for v in values])
    )


def request_spans(requests: DataFrame) -> DataFrame:
    """When each request of an agency was open: unique_key, agency, created_ts, closed_ts.

    Rows of one request are combined: its earliest readable creation and latest
    readable closing. Requests without a readable creation, with an unreadable
    closing text or closed at or before creation are left out; ``closed_ts`` is
    null while a request is open.
    """
    typed = cleanse.with_timestamps(requests.select("unique_key", "agency", "created_date", "closed_date"))
    unreadable = ~cleanse.is_missing("closed_date") & F.col("closed_ts").isNull()
    return (
        typed.groupBy("unique_key", "agency")
        .agg(
            F.min("created_ts").alias("created_ts"),
            F.max("closed_ts").alias("closed_ts"),
            F.bool_or(unreadable).alias("unreadable"),
        )
        .filter("created_ts IS NOT NULL AND NOT unreadable AND (closed_ts IS NULL OR closed_ts > created_ts)")
        .drop("unreadable")
    )


def open_changes(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Every opening and closing of ``spans`` as a change: the keys, ts, opened, closed."""
    return spans.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.col("created_ts").alias("ts"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                F.struct(F.col("closed_ts").alias("ts"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
            )
        ),
    ).filter("ts IS NOT NULL")


def peak_open(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: the most spans open at one moment, the first such moment, and all spans."""
    moments = (
        open_changes(spans, keys)
        .groupBy(*keys, "ts")
        .agg(F.sum("opened").alias("opened"), (F.sum("opened") - F.sum("closed")).alias("change"))
        .withColumn("day", F.col("ts").cast("date"))
    )
    in_day = Window.partitionBy(*keys, "day").orderBy("ts")
    earlier_days = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def first_peak(count: str, moment: str) -> F.Column:
        return F.min_by(moment, F.struct(-F.col(count), F.col(moment)))

    days = (
        moments.withColumn("open", F.sum("change").over(in_day))
        .groupBy(*keys, "day")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("change").alias("change"),
            F.max("open").alias("open"),
            first_peak("open", "ts").alias("ts"),
        )
        .withColumn("open", F.col("open") + F.coalesce(F.sum("change").over(earlier_days), F.lit(0)))
    )
    return days.groupBy(*keys).agg(
        F.max("open").alias("peak_open"),
        first_peak("open", "ts").alias("peak_from"),
        F.sum("opened").alias("request_count"),
    )
