"""Column expressions that read the export's date texts.

The export writes dates as ``MM/dd/yyyy hh:mm:ss AM`` on a 12-hour clock with no
time zone, but real files also carry unpadded fields, lower-case markers,
24-hour hours next to a marker, ISO text and impossible days. Every reader here
is a native expression (a regex guard, ``split`` and calendar arithmetic),
so parsing stays inside whole-stage codegen, never raises under ANSI mode and
never depends on the session time zone: the values are wall-clock
``TIMESTAMP_NTZ`` and durations ignore daylight saving.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns end with \z: unlike $, it doesn't match before a final newline.
# M/D/YYYY h:m:s AM|PM, fields padded or not, hour 1-12, marker in any case.
READABLE_DATE_PATTERN = (
    r"^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4}) "
    r"(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9]) ([AaPp][Mm])\z"
)

# M/D/YYYY H:m:s followed by a marker that is ignored; hour 0-23.
CREATION_DAY_PATTERN = (
    r"^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4}) "
    r"([01]?[0-9]|2[0-3]):([0-5]?[0-9]):([0-5]?[0-9]) [AaPp][Mm]\z"
)

_SEPARATORS = r"[/ :]"


def _part(parts: Column, i: int) -> Column:
    return F.get(parts, i).try_cast("int")


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def _wall_clock(text: Column, pattern: str, hour: Column | None, parts: Column) -> Column:
    """Timestamp from the split date parts when ``text`` matches and the day exists.

    The pattern bounds every field, and the day is checked against the length
    of its month, so ``make_timestamp_ntz`` only ever sees valid values; the
    checks are plain arithmetic, which keeps the reader fast in generated code.
    """
    year, month, day = _part(parts, 2), _part(parts, 0), _part(parts, 1)
    hour = F.lit(0) if hour is None else hour
    minute = F.lit(0) if hour is None else _part(parts, 4)
    second = F.lit(0) if hour is None else _part(parts, 5)
    valid = text.rlike(pattern) & (day <= _days_in_month(year, month))
    return F.when(valid, F.make_timestamp_ntz(year, month, day, hour, minute, second))


def readable_timestamp(text: Column) -> Column:
    """Wall-clock timestamp of a 12-hour date text, or NULL when unreadable.

    12 AM is hour 0 and 12 PM is hour 12; 02/30 and other days that do not
    exist give NULL rather than an error.
    """
    parts = F.split(text, _SEPARATORS)
    pm = F.upper(F.get(parts, 6)) == F.lit("PM")
    hour = _part(parts, 3) % 12 + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    return _wall_clock(text, READABLE_DATE_PATTERN, hour, parts)


def creation_day(text: Column) -> Column:
    """Calendar day of a date text read with a 24-hour hour; the marker is ignored.

    ``01/02/2015 13:00:00 PM`` is 2 January 2015. Unreadable text gives NULL.
    """
    parts = F.split(text, _SEPARATORS)
    year, month, day = _part(parts, 2), _part(parts, 0), _part(parts, 1)
    valid = text.rlike(CREATION_DAY_PATTERN) & (day <= _days_in_month(year, month))
    return F.when(valid, F.make_date(year, month, day))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole wall-clock seconds from ``start`` to ``end`` (both TIMESTAMP_NTZ).

    Subtraction, not ``timestamp_diff``: the latter shifts NTZ values through the
    session zone and loses an hour across a daylight-saving gap.
    """
    return (end - start).cast("long")


def weekday_name(day: Column) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(day, "EEEE")


def _one_row(df: DataFrame, fields: list[Column]) -> DataFrame:
    """Append ``fields`` through a one-row ``inline`` generator.

    The optimizer never pushes a predicate on generated columns below the
    generator, so each field is computed exactly once per row even when later
    filters and projections use it several times.
    """
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def with_parsed_dates(
    df: DataFrame, timestamps: dict[str, str] | None = None, days: dict[str, str] | None = None
) -> DataFrame:
    """Add parsed columns: ``timestamps`` maps new column -> 12-hour date text column,
    ``days`` maps new column -> creation-day text column.

    Three one-row generator steps: split and match each text once; read the
    integer fields once; build the timestamp or day once. Filters on the
    results (a year range, a positive duration) then compare finished values
    instead of parsing the text again.
    """
    timestamps = timestamps or {}
    days = days or {}
    specs = [(out, src, READABLE_DATE_PATTERN, True) for out, src in timestamps.items()]
    specs += [(out, src, CREATION_DAY_PATTERN, False) for out, src in days.items()]
    staged = _one_row(
        df,
        [f for out, src, pattern, _ in specs for f in (
            F.split(F.col(src), _SEPARATORS).alias(f"__{out}_p"),
            F.col(src).rlike(pattern).alias(f"__{out}_ok"),
        )],
    )
    names = ("y", "mo", "d", "h", "mi", "s")
    positions = (2, 0, 1, 3, 4, 5)
    int_fields = []
    for out, _, _, clock12 in specs:
        parts = F.col(f"__{out}_p")
        int_fields += [_part(parts, i).alias(f"__{out}_{n}") for n, i in zip(names, positions)]
        if clock12:
            int_fields.append((F.upper(F.get(parts, 6)) == F.lit("PM")).alias(f"__{out}_pm"))
    staged = _one_row(staged, int_fields)
    values = []
    for out, _, _, clock12 in specs:
        c = {n: F.col(f"__{out}_{n}") for n in names}
        valid = F.col(f"__{out}_ok") & (c["d"] <= _days_in_month(c["y"], c["mo"]))
        if clock12:
            hour = c["h"] % 12 + F.when(F.col(f"__{out}_pm"), F.lit(12)).otherwise(F.lit(0))
            value = F.make_timestamp_ntz(c["y"], c["mo"], c["d"], hour, c["mi"], c["s"])
        else:
            value = F.make_date(c["y"], c["mo"], c["d"])
        values.append(F.when(valid, value).alias(out))
    keep = [F.col(c) for c in df.columns]
    return _one_row(staged, values).select(*keep, *[F.col(out) for out, _, _, _ in specs])
