"""Street addresses of requests: a borough from the postal lookup with the address text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlens.operators.geography import assign_borough

ADDRESS = ["borough", "incident_address"]


def with_address(requests: DataFrame, postal: DataFrame) -> DataFrame:
    """Requests with a known postal code and an address text that isn't blank."""
    return assign_borough(requests.filter(F.trim("incident_address") != ""), postal)
