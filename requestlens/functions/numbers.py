"""Column expressions that read numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

WHOLE_NUMBER_PATTERN = r"^[0-9]+\z"


def decimal_number(text: Column) -> Column:
    """The text as a double when it is a plain decimal number, else NULL.

    Blank, ``N/A`` and any other text give NULL; nothing raises under ANSI mode.
    """
    return F.when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """The text as a bigint when it is all digits and fits, else NULL."""
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("long"))
