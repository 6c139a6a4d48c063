"""Days on which a daily count moved to another level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What each further level has to gain, times the logarithm of the number of days.
LEVEL_PRICE = 3.0


def level_starts(counts: np.ndarray) -> list[int]:
    """First days of the levels that explain daily ``counts`` best.

    A level of S requests in L days scores S ln(S / L). From the last day to the
    first, the best cut of the days from each one on is extended by every
    possible first level. Of equal cuts the one with the fewest levels is taken,
    then the one with the earliest starts.
    """
    days = len(counts)
    until = np.append(0, np.cumsum(counts))
    lengths = np.log(np.arange(1, days + 1))
    price = LEVEL_PRICE * np.log(days)
    # Behind a level comes nothing, or a further level at its price.
    best, levels, following = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days, int)
    for start in range(days - 1, -1, -1):
        sums = until[start + 1 :] - until[start]
        scores = sums * (np.log(np.maximum(sums, 1)) - lengths[: days - start]) + best[start + 1 :]
        top = scores.max()
        equal = np.flatnonzero(scores >= top - 1e-9 * max(1.0, abs(top)))
        chosen = start + 1 + equal[levels[start + 1 :][equal].argmin()]
        following[start], levels[start] = chosen, levels[chosen] + 1
        best[start] = scores[chosen - start - 1] - price
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def count_levels(daily: DataFrame, key: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Levels of the daily counts of each ``key``: from_day, to_day, request_count, avg_per_day.

    ``daily`` has at most one row per key and day (created_day, request_count);
    missing days count as zero. A task holds the days of one key at a time.
    """
    days = (last_day - first_day).days + 1

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days, np.int64)
        place = (pd.to_datetime(rows["created_day"]) - pd.Timestamp(first_day)).dt.days
        counts[place] = rows["request_count"]
        starts = level_starts(counts)
        ends = [*starts[1:], days]
        sums = [int(counts[a:b].sum()) for a, b in zip(starts, ends)]
        return pd.DataFrame(
            {
                key: rows[key].iloc[0],
                "from_day": [first_day + dt.timedelta(days=a) for a in starts],
                "to_day": [first_day + dt.timedelta(days=b - 1) for b in ends],
                "request_count": sums,
                "avg_per_day": [s / (b - a) for s, a, b in zip(sums, starts, ends)],
            }
        )

    schema = f"`{key}` string, from_day date, to_day date, request_count long, avg_per_day double"
    return daily.select(key, "created_day", F.col("request_count")).groupBy(key).applyInPandas(cut, schema)
