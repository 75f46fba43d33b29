"""Holiday and leave jobs for the payroll year of ``as_of``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from timeclock.operators import holidays, leave, merge
from timeclock.plans import credits
from timeclock.plans.store import materialize
from timeclock.session import new_run_dir
from timeclock.sources.tables import Tables

AS_OF = dt.date(2024, 3, 31)


def holiday_eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return holidays.holiday_eligible(t["employees"], t["resources"], t["accounts"])


def holiday_credit(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return credits.holiday_rows(Tables(spark, tables_dir), as_of)


def insert_if_absent(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return merge.insert_if_absent(t["attendance"], credits.holiday_rows(t, as_of), "description")


def holiday_refresh(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    run_dir = new_run_dir(spark, "holiday-refresh")
    return materialize(t, run_dir, "attendance", credits.holiday_refresh(t["attendance"], t, as_of))


def leave_eligible(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return leave.leave_eligible(t["leaves"], t["leave_types"], as_of).drop("holiday_status_id")


def leave_workdays(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return leave.leave_workdays(leave.leave_eligible(t["leaves"], t["leave_types"], as_of), t["attendance"])


def leave_day_cap(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    kept = leave.leave_day_cap(leave.leave_eligible(t["leaves"], t["leave_types"], as_of), t["attendance"])
    return kept.select("leave_id", "employee_id", "day", "n", "days")


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leave.daily_totals(Tables(spark, tables_dir)["attendance"])


def _placed(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return leave.leave_rows(t["leaves"], t["leave_types"], t["attendance"], as_of)


def full_day_leave(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return leave.full_day_leave(_placed(spark, tables_dir, as_of))


def half_day_adjacent(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return leave.half_day_adjacent(_placed(spark, tables_dir, as_of))


def half_day_default(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return leave.half_day_default(_placed(spark, tables_dir, as_of))


def leave_days_taken(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return leave.leave_days_taken(_placed(spark, tables_dir, as_of))


def leave_credit(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    run_dir = new_run_dir(spark, "leave-credit")
    return materialize(t, run_dir, "attendance", credits.leave_credit(t["attendance"], t, as_of))
