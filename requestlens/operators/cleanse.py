"""Typing and row-set filters for the raw request export.

Each job counts a different set of rows, so there is no single "clean" table:
calendar counts keep open requests of every year, response-time jobs keep only
valid responses, and the workload correlation ignores the postal code. These
operators are the pieces the jobs compose.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlens.functions.dates import (
    seconds_between,
    weekday_name,
    with_parsed_dates,
)
from requestlens.functions.numbers import decimal_number

FIRST_YEAR = 2010
LAST_YEAR = 2016


def is_missing(c) -> F.Column:
    """NULL or the empty string: both mean a missing value in the export."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (c == F.lit(""))


def with_timestamps(
    df: DataFrame, extra: dict[str, str] | None = None, strict: bool = False
) -> DataFrame:
    """Add ``created_ts`` and ``closed_ts`` read on the 12-hour clock (NULL if unreadable).

    ``extra`` adds more timestamp columns the same way (new name -> text column).
    With ``strict=True`` a non-blank text that cannot be read fails the job
    instead of becoming NULL.
    """
    cols = {"created_ts": "created_date", "closed_ts": "closed_date", **(extra or {})}
    typed = with_parsed_dates(df, timestamps=cols)
    if not strict:
        return typed
    bad = None
    for out, src in cols.items():
        cond = ~is_missing(src) & F.col(out).isNull()
        bad = cond if bad is None else bad | cond
    check = F.when(bad, F.raise_error(F.lit("unreadable date text")).cast("boolean")).otherwise(F.lit(True))
    return typed.filter(check)


def with_created_ts(df: DataFrame) -> DataFrame:
    """Add ``created_ts`` only."""
    return with_parsed_dates(df, timestamps={"created_ts": "created_date"})


def with_response_seconds(df: DataFrame) -> DataFrame:
    """Add ``response_seconds``: closed minus created in whole wall-clock seconds."""
    return df.withColumn("response_seconds", seconds_between(F.col("created_ts"), F.col("closed_ts")))


def created_between(df: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Keep rows created in years ``first`` to ``last``; written as a timestamp range."""
    lo = dt.datetime(first, 1, 1)
    hi = dt.datetime(last + 1, 1, 1)
    ts = F.col("created_ts")
    return df.filter((ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi).cast("timestamp_ntz")))


def valid_responses(df: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Rows with both dates readable, a positive duration and a creation year in range."""
    typed = with_response_seconds(with_timestamps(require_dates(df)))
    return created_between(positive_response(typed), first, last)


def with_creation_day(df: DataFrame) -> DataFrame:
    """Add ``created_day`` (24-hour reading, marker ignored) and drop rows without one."""
    return with_parsed_dates(df, days={"created_day": "created_date"}).filter(
        F.col("created_day").isNotNull()
    )


def with_calendar_parts(df: DataFrame, day_col: str = "created_day") -> DataFrame:
    """Add ``year``, ``month`` and full ``weekday`` name of a day column."""
    day = F.col(day_col)
    return df.withColumns({"year": F.year(day), "month": F.month(day), "weekday": weekday_name(day)})


def with_coordinates(df: DataFrame) -> DataFrame:
    """Add ``x_coord`` and ``y_coord`` as doubles; non-numeric text becomes NULL."""
    return df.withColumns(
        {
            "x_coord": decimal_number(F.col("x_coordinate")),
            "y_coord": decimal_number(F.col("y_coordinate")),
        }
    )


def require_zip(df: DataFrame) -> DataFrame:
    """Drop rows whose postal code is NULL or blank."""
    return df.filter(~is_missing("incident_zip"))


def require_dates(df: DataFrame) -> DataFrame:
    """Keep rows that have both a creation and a closing date text."""
    return df.filter(~is_missing("created_date") & ~is_missing("closed_date"))


def positive_response(df: DataFrame) -> DataFrame:
    """Keep rows whose ``response_seconds`` is above zero (no upper cap)."""
    return df.filter(F.col("response_seconds") > 0)


def drop_incomplete(df: DataFrame, categoricals: list[str], blank: str = "keep") -> DataFrame:
    """Drop model rows holding a NULL.

    With ``blank="keep"`` a missing category becomes '' and stays a value of
    its own, so only unreadable numbers drop a row; ``blank="drop"`` also drops
    rows with a blank or missing category.
    """
    if blank == "drop":
        cond = None
        for c in categoricals:
            ok = ~is_missing(c)
            cond = ok if cond is None else cond & ok
        return df.filter(cond).dropna(how="any")
    return df.fillna("", subset=categoricals).dropna(how="any")


def bind_columns(df: DataFrame, positions: dict[str, int]) -> DataFrame:
    """Name columns by position, whatever the source header says; '' becomes NULL."""
    cols = df.columns
    return df.select(
        *[F.nullif(F.col(cols[i]), F.lit("")).alias(name) for name, i in positions.items()]
    )
