"""Validation jobs: scopes, events, flags, hours and the two recalculations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclock.operators import merge, validation
from timeclock.plans.recalculate import recalculate
from timeclock.session import new_run_dir
from timeclock.sources.tables import Tables

AS_OF = dt.date(2024, 3, 31)
RANGE_FROM = dt.date(2023, 12, 1)
RANGE_TO = dt.date(2024, 1, 31)


def pending_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.pending_days(Tables(spark, tables_dir)["attendance"])


def range_days(spark: SparkSession, tables_dir: str, date_from: dt.date = RANGE_FROM, date_to: dt.date = RANGE_TO) -> DataFrame:
    return validation.range_days(Tables(spark, tables_dir)["attendance"], date_from, date_to)


def _range_events(attendance: DataFrame, date_from: dt.date, date_to: dt.date) -> DataFrame:
    rows = validation.range_event_rows(attendance, date_from, date_to)
    return validation.attendance_events(rows, validation.range_days(attendance, date_from, date_to))


def attendance_events(
    spark: SparkSession, tables_dir: str, date_from: dt.date = RANGE_FROM, date_to: dt.date = RANGE_TO
) -> DataFrame:
    return _range_events(Tables(spark, tables_dir)["attendance"], date_from, date_to).select(*validation.EVENT_COLUMNS)


def invalid_day_flags(
    spark: SparkSession, tables_dir: str, date_from: dt.date = RANGE_FROM, date_to: dt.date = RANGE_TO
) -> DataFrame:
    attendance = Tables(spark, tables_dir)["attendance"]
    events = _range_events(attendance, date_from, date_to)
    return validation.revise_range(attendance, date_from, date_to, lambda rows: validation.invalid_day_flags(rows, events))


def hours_fill_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    attendance = Tables(spark, tables_dir)["attendance"]
    days = validation.known_days(validation.pending_days(attendance))
    events = validation.attendance_events(attendance.filter(F.col("worked_hours").isNull()), days)
    return validation.revise_days(attendance, days, lambda rows: validation.hours_fill_pending(rows, events))


def hours_revalidate_range(
    spark: SparkSession, tables_dir: str, date_from: dt.date = RANGE_FROM, date_to: dt.date = RANGE_TO
) -> DataFrame:
    attendance = Tables(spark, tables_dir)["attendance"]
    events = _range_events(attendance, date_from, date_to)
    return validation.revise_range(attendance, date_from, date_to, lambda rows: validation.hours_revalidate_range(rows, events))


def remarked_rows_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.remarked_rows_purge(Tables(spark, tables_dir)["attendance"])


def recalculate_pending(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return recalculate(t, as_of, new_run_dir(spark, "recalculate-pending"))["attendance"]


def recalculate_range(
    spark: SparkSession, tables_dir: str, date_from: dt.date = RANGE_FROM, date_to: dt.date = RANGE_TO, as_of: dt.date = AS_OF
) -> DataFrame:
    t = Tables(spark, tables_dir)
    run_dir = new_run_dir(spark, "recalculate-range")
    return recalculate(t, as_of, run_dir, date_from, date_to)["attendance"]
