"""Column-level building blocks: date, number and postal-code readers."""

from requestlens.functions.dates import (
    creation_day,
    readable_timestamp,
    seconds_between,
    weekday_name,
)
from requestlens.functions.numbers import decimal_number, whole_number

__all__ = [
    "creation_day",
    "decimal_number",
    "readable_timestamp",
    "seconds_between",
    "weekday_name",
    "whole_number",
]
