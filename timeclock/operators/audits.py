"""Audits of readers, stored attendance and the identity map.

Each folds both sides to their distinct keys by one grouped aggregation, in
which NULL equals NULL, so copies cost one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.functions import midnight, to_utc
from timeclock.operators.merge import KEY
from timeclock.operators.reports import is_punched
from timeclock.policy import DEFAULT, Policy

LINK = ["data_source", "person_id", "employee_id"]


def punch_direction_audit(punches: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Punches per source, device and direction text that is neither token of the source.

    Texts are compared exactly; NULL and '' are separate directions. Punches of
    unknown sources are left out.
    """
    understood = F.lit(False)
    for source in (policy.csv_source, policy.staged_source):
        tokens = F.col("direction").isin(policy.in_token(source), policy.out_token(source))
        understood = understood | ((F.col("data_source") == F.lit(source)) & F.coalesce(tokens, F.lit(False)))
    return (
        punches.filter(F.col("data_source").isin(policy.csv_source, policy.staged_source) & ~understood)
        .groupBy("data_source", "person_id", "direction")
        .agg(F.count(F.lit(1)).alias("punch_count"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def _sides(first: DataFrame, second: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct keys of both frames with ``__first`` and ``__second``: whether each holds them."""
    marked = first.select(*keys, F.lit(True).alias("__first"), F.lit(False).alias("__second")).unionByName(
        second.select(*keys, F.lit(False).alias("__first"), F.lit(True).alias("__second"))
    )
    return marked.groupBy(*keys).agg(F.max("__first").alias("__first"), F.max("__second").alias("__second"))


def attendance_reconciliation(
    attendance: DataFrame, sessions: DataFrame, date_from: dt.date, date_to: dt.date, policy: Policy = DEFAULT
) -> DataFrame:
    """Sessions that only the punches or only stored attendance holds.

    ``sessions`` are the UTC sessions that punches support. Credits are left
    out, and of both sides only check-ins on local dates of the inclusive range
    count. Sessions are equal when employee, check-in and check-out are.
    """
    lo = to_utc(midnight(date_from), policy)
    hi = to_utc(midnight(date_to + dt.timedelta(days=1)), policy)
    inside = (F.col("check_in") >= lo) & (F.col("check_in") < hi)
    sides = _sides(sessions.filter(inside), attendance.filter(inside & is_punched(policy)), KEY)
    return sides.filter(F.col("__first") != F.col("__second")).select(
        *KEY, F.when(F.col("__first"), F.lit("punches")).otherwise(F.lit("attendance")).alias("found_in")
    )


def identity_link_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every device-to-employee link of two identity maps: 'added', 'removed' or 'kept'.

    A link whose employee code alone changed is kept.
    """
    change = (
        F.when(F.col("__first") & F.col("__second"), F.lit("kept"))
        .when(F.col("__second"), F.lit("added"))
        .otherwise(F.lit("removed"))
    )
    return _sides(before, after, LINK).select(*LINK, change.alias("change"))
