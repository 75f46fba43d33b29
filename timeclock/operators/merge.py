"""Changes to attendance and staging tables, expressed as new table states.

Tables are immutable DataFrames: each function returns the next state.
Keys compare NULL equal to NULL, so an open session cannot be appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.functions import is_blank, to_utc
from timeclock.policy import DEFAULT, Policy
from timeclock.schemas import ATTENDANCE_COLUMNS

KEY = ["employee_id", "check_in", "check_out"]


def _key_match(left: DataFrame, right: DataFrame):
    return [left[c].eqNullSafe(right[c]) for c in KEY]


def held_keys(attendance: DataFrame, candidates: DataFrame) -> DataFrame:
    """The candidates' keys that attendance already holds.

    Attendance is the streamed side of a semi join against the distinct
    candidate keys, so when a batch of candidates is small it is broadcast and
    attendance is scanned and probed without being shuffled.
    """
    keys = candidates.select(*KEY).distinct()
    return attendance.select(*KEY).join(keys, _key_match(attendance, keys), "left_semi").distinct()


def facility_month_replace(
    attendance: DataFrame, punches: DataFrame, facility: str, source: str, policy: Policy = DEFAULT
) -> DataFrame:
    """Drop the facility's rows whose local check-in month is the batch's latest local month.

    The month comes from one scalar subquery over the source's punches, so it
    is a constant to the scan of attendance. With no punches nothing is dropped.
    """
    latest = punches.filter(F.col("data_source") == F.lit(source)).agg(F.max("ts").alias("m")).scalar()
    start = to_utc(F.trunc(latest, "month").cast("timestamp_ntz"), policy)
    end = to_utc(F.add_months(F.trunc(latest, "month"), 1).cast("timestamp_ntz"), policy)
    doomed = (F.col("facility") == F.lit(facility)) & (F.col("check_in") >= start) & (F.col("check_in") < end)
    return attendance.filter(~F.coalesce(doomed, F.lit(False)))


def attendance_append(attendance: DataFrame, sessions: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Offered sessions with ``accepted`` and ``reason``.

    A session is rejected when attendance already holds its key or when an
    offered session with the same key has a lower check-in punch id. The
    lowest punch id per key comes from an aggregate and is joined back on
    the unique (punch_id, employee_id), so a key offered many times never
    gathers in one task.
    """
    firsts = (
        sessions.groupBy(*KEY)
        .agg(F.min("punch_id").alias("punch_id"))
        .select("punch_id", "employee_id", F.lit(True).alias("__first"))
    )
    held = held_keys(attendance, sessions).withColumn("__held", F.lit(True))
    offered = sessions.join(firsts, ["punch_id", "employee_id"], "left")
    flagged = offered.join(held, _key_match(offered, held), "left").select(
        *[offered[c] for c in sessions.columns], offered["__first"], held["__held"]
    )
    accepted = F.col("__first").isNotNull() & F.col("__held").isNull()
    return flagged.select(
        *sessions.columns,
        accepted.alias("accepted"),
        F.when(~accepted, F.lit(policy.reject_reason)).alias("reason"),
    )


def as_attendance_rows(sessions: DataFrame) -> DataFrame:
    """Sessions as attendance rows: remarks and description NULL."""
    return sessions.select(
        "employee_id",
        "check_in",
        "check_out",
        F.col("worked_hours").cast("double"),
        F.lit(None).cast("string").alias("remarks"),
        F.lit(None).cast("string").alias("description"),
        "facility",
    )


def append_accepted(attendance: DataFrame, offers: DataFrame) -> DataFrame:
    return attendance.select(*ATTENDANCE_COLUMNS).unionByName(as_attendance_rows(offers.filter("accepted")))


def absent_rows(attendance: DataFrame, rows: DataFrame, order_col: str) -> DataFrame:
    """The generated rows whose key attendance lacks; among equal keys the lowest ``order_col`` wins.

    The winner per key is a ``min_by`` aggregate, combined map-side.
    """
    value_cols = [c for c in ATTENDANCE_COLUMNS if c not in KEY]
    winners = rows.groupBy(*KEY).agg(
        F.min_by(F.struct(*value_cols), F.col(order_col)).alias("__row")
    ).select(*KEY, *[F.col(f"__row.{c}").alias(c) for c in value_cols])
    held = held_keys(attendance, winners)
    return winners.join(held, _key_match(winners, held), "left_anti").select(*ATTENDANCE_COLUMNS)


def insert_if_absent(attendance: DataFrame, rows: DataFrame, order_col: str) -> DataFrame:
    """Attendance plus its ``absent_rows``."""
    return attendance.select(*ATTENDANCE_COLUMNS).unionByName(absent_rows(attendance, rows, order_col))


def punch_error_writeback(punches: DataFrame, offers: DataFrame, source: str, policy: Policy = DEFAULT) -> DataFrame:
    """Clear the source's errors, then mark each rejected session's check-in punch.

    Rejected punch ids are distinct and joined on the unique punch id. Only
    the source's own punches meet them; the others pass on as scanned.
    """
    rejected = offers.filter(~F.col("accepted")).select(F.col("punch_id").alias("id")).distinct()
    own = punches.filter(F.col("data_source") == F.lit(source)).drop("errors_desc")
    marked = own.join(rejected.withColumn("errors_desc", F.lit(policy.reject_reason)), "id", "left")
    others = punches.filter(~F.col("data_source").eqNullSafe(F.lit(source)))
    return others.unionByName(marked.select(*punches.columns))


def remarked_rows_purge(attendance: DataFrame, policy: Policy = DEFAULT, literal: bool = False) -> DataFrame:
    """Drop the credit rows a recalculation rebuilds; punched sessions stay, flagged or not.

    ``literal`` instead drops every row with a non-blank remark, whatever its kind.
    """
    if literal:
        return attendance.filter(is_blank("remarks"))
    credit = F.col("facility").isin(*policy.credit_facilities)
    return attendance.filter(~F.coalesce(credit, F.lit(False)))
