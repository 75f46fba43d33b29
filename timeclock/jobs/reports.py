"""Report and audit jobs over attendance and the staged sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from timeclock.jobs.identity import combined_map
from timeclock.jobs.pairing import csv_sessions_of, staged_sessions_of
from timeclock.operators import approx, audits, pairing, reports, staging
from timeclock.operators.merge import KEY
from timeclock.operators.validation import in_range
from timeclock.sources.tables import Tables

ABSENT_FROM = dt.date(2023, 12, 1)
ABSENT_TO = dt.date(2023, 12, 31)
QUARTER_FROM = dt.date(2024, 1, 1)
QUARTER_TO = dt.date(2024, 3, 31)


def _attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir)["attendance"]


def daily_worked_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_worked_hours(staged_sessions_of(Tables(spark, tables_dir)))


def daily_muster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_muster(_attendance(spark, tables_dir))


def weekly_worked_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_worked_hours(_attendance(spark, tables_dir))


def monthly_hours_by_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_hours_by_facility(_attendance(spark, tables_dir))


def absent_days(
    spark: SparkSession, tables_dir: str, date_from: dt.date = ABSENT_FROM, date_to: dt.date = ABSENT_TO
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.absent_days(t["employees"], t["attendance"], date_from, date_to)


def late_early_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_early_margins(_attendance(spark, tables_dir))


def hourly_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_occupancy(_attendance(spark, tables_dir))


def leave_work_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.leave_work_overlap(_attendance(spark, tables_dir))


def overlapping_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.overlapping_sessions(_attendance(spark, tables_dir))


def attendance_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.attendance_key_duplicates(_attendance(spark, tables_dir))


def session_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.session_anomalies(_attendance(spark, tables_dir))


def holiday_work_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.holiday_work_conflicts(_attendance(spark, tables_dir))


def consolidated_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.consolidated_report(t["attendance"], t["employees"], combined_map(t))


def shift_pattern_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.shift_pattern_hours(_attendance(spark, tables_dir))


def punch_direction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.punch_direction_audit(Tables(spark, tables_dir)["punches"])


def punch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pairing.punch_outcomes(t["punches"], combined_map(t))


def attendance_reconciliation(
    spark: SparkSession, tables_dir: str, date_from: dt.date = QUARTER_FROM, date_to: dt.date = QUARTER_TO
) -> DataFrame:
    """Stored attendance against the sessions of the staged punches and the exported lines."""
    t = Tables(spark, tables_dir)
    # Sessions never cross a local day, so other days' punches need not be paired.
    inside = in_range("ts", date_from, date_to)
    staged = staged_sessions_of(t.with_tables(punches=t["punches"].filter(inside)))
    supported = staged.select(*KEY).unionByName(csv_sessions_of(t, inside).select(*KEY))
    return audits.attendance_reconciliation(t["attendance"], supported, date_from, date_to)


def punch_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.punch_resends(Tables(spark, tables_dir)["punches"])


def approx_daily_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_headcount(staged_sessions_of(Tables(spark, tables_dir)))


def approx_arrival_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_arrival_quantiles(staged_sessions_of(Tables(spark, tables_dir)))


def approx_heavy_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_devices(Tables(spark, tables_dir)["punches"])


def hours_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.hours_rollup(_attendance(spark, tables_dir))
