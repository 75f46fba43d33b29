"""Externally staged punches: one table holding every source's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def staged_punch_scan(punches: DataFrame, source: str) -> DataFrame:
    """One source's slice; the equality is exact and a NULL source never matches."""
    return punches.filter(F.col("data_source") == F.lit(source))
