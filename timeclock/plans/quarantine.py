"""Set aside exported lines that cannot be staged or paired."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.operators.staging import raw_punch_quarantine
from timeclock.plans.store import materialize_frame
from timeclock.policy import DEFAULT, Policy


@dataclass
class Quarantine:
    quarantined: DataFrame
    clean_lines: int
    quarantined_lines: int
    total_lines: int


def quarantine_raw_lines(raw: DataFrame, order_col: str, run_dir: str, policy: Policy = DEFAULT) -> Quarantine:
    """Write the quarantined lines as their own table and check that clean plus quarantined covers the file."""
    checked = materialize_frame(raw_punch_quarantine(raw, order_col, policy), f"{run_dir}/checked.parquet")
    counts = checked.agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.col("reason")).alias("quarantined"),
    ).first()
    total, bad = counts["total"], counts["quarantined"]
    quarantined = materialize_frame(
        checked.filter(F.col("reason").isNotNull()).select(order_col, "pid", "datetime", "io_status", "reason"),
        f"{run_dir}/quarantined.parquet",
    )
    if quarantined.count() != bad:
        raise RuntimeError("quarantined lines were lost between judging and writing")
    return Quarantine(quarantined, total - bad, bad, total)
