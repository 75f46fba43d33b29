"""Corrections of stored attendance: days that the punches contradict, and people with several records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeclock.functions import is_blank, norm_code, to_local
from timeclock.operators.merge import KEY, as_attendance_rows
from timeclock.operators.ordering import broadcast_if_small, join_group
from timeclock.operators.reports import is_punched
from timeclock.policy import DEFAULT, Policy
from timeclock.schemas import ATTENDANCE_COLUMNS

DAY = ["employee_id", "__day"]


def _dated(rows: DataFrame, policy: Policy) -> DataFrame:
    return rows.withColumn("__day", F.to_date(to_local("check_in", policy)))


def attendance_repair(attendance: DataFrame, sessions: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Attendance whose punched rows agree with the ``sessions`` that the punches support.

    ``sessions`` holds each (employee, check-in, check-out) once. A local day of an employee is
    replaced whole if it has sessions, differs from them and holds no remark written by hand.
    Days without sessions, credits and all other rows stay as they are.
    """
    stored, sessions = _dated(attendance, policy), _dated(sessions, policy)
    punched = is_punched(policy)
    by_hand = ~is_blank("remarks") & (F.col("remarks") != F.lit(policy.invalid_remark))
    sides = stored.filter(punched).select(*DAY, *KEY[1:], F.lit(False).alias("supported"), by_hand.alias("by_hand")).unionByName(
        sessions.select(*DAY, *KEY[1:], F.lit(True).alias("supported"), F.lit(False).alias("by_hand"))
    )
    keys = sides.groupBy(*DAY, *KEY[1:]).agg(F.max("supported").alias("supported"), F.min("supported").alias("alone"), F.max("by_hand").alias("by_hand"))
    # A key on one side only has the same mark on all its rows.
    days = keys.groupBy(*DAY).agg(
        F.max("supported").alias("supported"), F.max(F.col("supported") == F.col("alone")).alias("differs"), F.max("by_hand").alias("by_hand")
    )
    days = broadcast_if_small(days.filter("supported and differs and not by_hand").select(*DAY), policy.broadcast_row_limit)
    kept = stored.filter(punched).join(days, DAY, "left_anti").unionByName(stored.filter(~punched))
    return kept.select(*ATTENDANCE_COLUMNS).unionByName(as_attendance_rows(sessions.join(days, DAY, "left_semi")))


def merged_records(employees: DataFrame) -> DataFrame:
    """Every employee record that shares its code (``employee_id``) with the one that stays (``survivor``).

    The latest active record stays or, if none is active, the latest.
    """
    coded = employees.select("id", F.coalesce("active", F.lit(False)).alias("active"), norm_code("emp_id").alias("code")).filter("code <> ''")
    groups = coded.groupBy("code").agg(F.max(F.struct("active", "id"))["id"].alias("survivor"), F.count("*").alias("records")).filter("records > 1")
    return coded.join(groups, "code").select(F.col("id").alias("employee_id"), "survivor")


def renamed_employees(rows: DataFrame, records: DataFrame) -> DataFrame:
    """``rows`` with the surviving record's id as ``employee_id``."""
    found = rows.join(records, "employee_id", "left").withColumn("employee_id", F.coalesce("survivor", "employee_id"))
    return found.select(*rows.columns)


def merge_attendance(attendance: DataFrame, records: DataFrame) -> DataFrame:
    """Attendance under the surviving records. Times held by several records stay once: the survivor's, else those of the lowest id."""

    def first(c: str) -> Column:
        return F.struct((F.col("survivor") != F.col(c)).alias("former"), F.col(c).alias("id"))

    others = attendance.join(records, "employee_id", "left_anti")
    merged = attendance.join(records, "employee_id")
    times = ["survivor", "check_in", "check_out"]
    holders = merged.groupBy(*times).agg(F.min(first("employee_id")).alias("holder"))
    kept = join_group(merged, holders, times).filter(F.col("holder.id") == F.col("employee_id"))
    return others.select(*ATTENDANCE_COLUMNS).unionByName(kept.withColumn("employee_id", F.col("survivor")).select(*ATTENDANCE_COLUMNS))
