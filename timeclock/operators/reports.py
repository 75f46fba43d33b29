"""Attendance reports: registers, totals, margins, occupancy and audits.

All are grouped aggregations on (employee, day)-like keys with map-side
partial aggregation; the interval-based ones expand each row to the bounded
set of hours or days it covers rather than pairing rows with each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.functions import hours_between, micros_of_day, midnight, to_local, to_utc
from timeclock.functions.clock import MICROS_PER_HOUR
from timeclock.operators.identity import employee_facilities
from timeclock.operators.leave import MICROS_PER_MINUTE
from timeclock.operators.ordering import number_within
from timeclock.policy import DEFAULT, Policy


def is_punched(policy: Policy = DEFAULT):
    """Rows that are not holiday or leave credits; a NULL facility counts as punched."""
    return ~F.coalesce(F.col("facility").isin(*policy.credit_facilities), F.lit(False))


def daily_worked_hours(sessions: DataFrame) -> DataFrame:
    """Per employee and UTC check-in date: sessions, open sessions and closed hours."""
    return sessions.groupBy("employee_id", F.to_date("check_in").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("check_out").isNull(), 1)).alias("open_sessions"),
        F.coalesce(F.sum(F.when(F.col("check_out").isNotNull(), F.col("worked_hours"))), F.lit(0.0)).alias("hours"),
    )


def daily_muster(attendance: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Local-day register of punched rows: first entry, last exit, sessions, hours."""
    punched = attendance.filter(is_punched(policy) & F.col("check_in").isNotNull())
    return punched.groupBy("employee_id", F.to_date(to_local("check_in", policy)).alias("local_day")).agg(
        to_local(F.min("check_in"), policy).alias("first_in"),
        to_local(F.max("check_out"), policy).alias("last_out"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("worked_hours").alias("hours"),
    )


def weekly_worked_hours(attendance: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Worked and credited hours per employee and local Monday-to-Sunday week."""
    local_day = F.to_date(to_local("check_in", policy))
    week_start = F.date_sub(local_day, F.weekday(local_day))
    punched = is_punched(policy)
    return (
        attendance.filter(F.col("check_in").isNotNull())
        .groupBy("employee_id", week_start.alias("week_start"))
        .agg(
            F.coalesce(F.sum(F.when(punched, F.col("worked_hours"))), F.lit(0.0)).alias("worked_hours"),
            F.coalesce(F.sum(F.when(~punched, F.col("worked_hours"))), F.lit(0.0)).alias("credited_hours"),
        )
    )


def monthly_hours_by_facility(attendance: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Rows, distinct employees and hours per facility and local month."""
    month = F.trunc(F.to_date(to_local("check_in", policy)), "month")
    return (
        attendance.filter(F.col("check_in").isNotNull())
        .groupBy("facility", month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("employee_id").alias("employees"),
            F.sum("worked_hours").alias("hours"),
        )
    )


def absent_days(
    employees: DataFrame, attendance: DataFrame, date_from: dt.date, date_to: dt.date, policy: Policy = DEFAULT
) -> DataFrame:
    """Working days in the range on which an active employee has no attendance row."""
    return absent_workdays(employees, attendance, date_from, date_to, policy).drop("workday")


def absent_workdays(
    employees: DataFrame, attendance: DataFrame, date_from: dt.date, date_to: dt.date, policy: Policy = DEFAULT
) -> DataFrame:
    """Absent days with ``workday``, their place among the working days of the range.

    The range's working days form one small array (bounded by the range
    length) attached to each active employee; present days are removed with
    an anti join on (employee_id, day).
    """
    holiday_days = (
        attendance.filter(F.col("facility") == F.lit(policy.holiday_facility))
        .agg(F.collect_set(F.to_date(to_local("check_in", policy))).alias("d"))
        .scalar()
    )
    span = F.sequence(F.lit(date_from), F.lit(date_to))
    workdays = F.filter(span, lambda d: (F.weekday(d) < 5) & ~F.array_contains(F.col("__holidays"), d))
    expected = (
        employees.filter(F.col("active") == F.lit(True))
        .withColumn("__holidays", holiday_days)
        .select(F.col("id").alias("employee_id"), F.posexplode(workdays).alias("workday", "day"))
    )
    # The bounds are moved to UTC, not the column to local time, so they reach the Parquet scan.
    lo = to_utc(midnight(date_from), policy)
    hi = to_utc(midnight(date_to + dt.timedelta(days=1)), policy)
    present = (
        attendance.filter((F.col("check_in") >= lo) & (F.col("check_in") < hi))
        .select("employee_id", F.to_date(to_local("check_in", policy)).alias("day"))
        .distinct()
    )
    return expected.join(present, ["employee_id", "day"], "left_anti")


def late_early_margins(attendance: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Minutes after office start of the first entry and before office end of the last exit."""
    punched = attendance.filter(is_punched(policy) & F.col("check_in").isNotNull())
    days = punched.groupBy("employee_id", F.to_date("check_in").alias("day")).agg(
        F.min("check_in").alias("first_in"), F.max("check_out").alias("last_out")
    )
    late = (micros_of_day(to_local("first_in", policy)) - F.lit(policy.office_start_minute * MICROS_PER_MINUTE)) / F.lit(
        float(MICROS_PER_MINUTE)
    )
    early = (F.lit(policy.office_end_minute * MICROS_PER_MINUTE) - micros_of_day(to_local("last_out", policy))) / F.lit(
        float(MICROS_PER_MINUTE)
    )
    return days.select(
        "employee_id",
        "day",
        F.when(late > 0, late).alias("late_minutes"),
        F.when(early > 0, early).alias("early_minutes"),
    )


def hourly_occupancy(attendance: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Distinct employees on site per facility and local clock hour.

    Each closed row expands to the clock hours its interval touches; the
    expansion is bounded by the row's own length.
    """
    rows = attendance.filter(
        is_punched(policy)
        & F.col("facility").isNotNull()
        & F.col("check_in").isNotNull()
        & F.col("check_out").isNotNull()
        & (F.col("check_in") < F.col("check_out"))
    ).select("facility", "employee_id", to_local("check_in", policy).alias("a"), to_local("check_out", policy).alias("b"))
    first_hour = F.timestamp_add("HOUR", F.hour("a"), F.to_date("a").cast("timestamp_ntz"))
    # The last hour starting strictly before the exit.
    last_mark = F.timestamp_add("MICROSECOND", F.lit(-1), F.col("b"))
    last_hour = F.timestamp_add("HOUR", F.hour(last_mark), F.to_date(last_mark).cast("timestamp_ntz"))
    hours = F.sequence(first_hour, last_hour, F.expr("INTERVAL 1 HOUR"))
    return (
        rows.select("facility", "employee_id", F.explode(hours).alias("hour"))
        .groupBy("facility", "hour")
        .agg(F.count_distinct("employee_id").alias("employees"))
    )


def leave_work_overlap(attendance: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Employee-days (UTC check-in date) with both a leave row and a punched row."""
    leave = F.coalesce(F.col("facility") == F.lit(policy.leave_facility), F.lit(False))
    punched = is_punched(policy)
    return (
        attendance.filter(F.col("check_in").isNotNull())
        .groupBy("employee_id", F.to_date("check_in").alias("day"))
        .agg(
            F.count(F.when(leave, 1)).alias("__leaves"),
            F.count(F.when(punched, 1)).alias("__punched"),
            F.sum(F.when(leave, F.col("worked_hours"))).alias("leave_hours"),
            F.sum(F.when(punched, F.col("worked_hours"))).alias("worked_hours"),
        )
        .filter((F.col("__leaves") > 0) & (F.col("__punched") > 0))
        .select("employee_id", "day", "leave_hours", "worked_hours")
    )


def overlapping_sessions(attendance: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Pairs of one employee's distinct closed rows whose intervals overlap (touching ends do not).

    With an employee's rows in (check_in, check_out) order at positions p,
    the rows overlapping row a from later positions are exactly positions
    p + 1 .. q, where q counts the rows checking in before a's check-out.
    q comes from one merged ordering of check-ins and check-outs, so each row
    expands to precisely its own overlaps: the work follows the output, and
    no candidate pair is formed and thrown away.
    """
    rows = (
        attendance.filter(
            F.col("check_in").isNotNull() & F.col("check_out").isNotNull() & (F.col("check_in") < F.col("check_out"))
        )
        .select("employee_id", "check_in", "check_out")
        .distinct()
    )
    hot = policy.hot_group_rows
    emp = ["employee_id"]
    placed = number_within(rows, emp, ["check_in", "check_out"], "p", hot)
    starts = rows.select("employee_id", F.col("check_in").alias("t"), F.lit(1).alias("kind"), F.col("check_out").alias("other"))
    ends = rows.select("employee_id", F.col("check_out").alias("t"), F.lit(0).alias("kind"), F.col("check_in").alias("other"))
    merged = number_within(starts.unionByName(ends), emp, ["t", "kind", "other"], "m", hot)
    ends_ranked = number_within(merged.filter(F.col("kind") == 0), emp, ["t", "other"], "qn", hot)
    reach = ends_ranked.select(
        "employee_id",
        F.col("other").alias("check_in"),
        F.col("t").alias("check_out"),
        (F.col("m") - F.col("qn")).alias("q"),
    )
    spans = placed.join(reach, ["employee_id", "check_in", "check_out"]).filter(F.col("q") > F.col("p"))
    partners = spans.select(
        "employee_id",
        F.col("check_in").alias("a_check_in"),
        F.col("check_out").alias("a_check_out"),
        F.explode(F.sequence(F.col("p") + 1, F.col("q"))).alias("p"),
    )
    b = placed.select("employee_id", "p", F.col("check_in").alias("b_check_in"), F.col("check_out").alias("b_check_out"))
    pairs = partners.join(b, ["employee_id", "p"])
    return pairs.select(
        "employee_id",
        "a_check_in",
        "a_check_out",
        "b_check_in",
        "b_check_out",
        hours_between(F.col("b_check_in"), F.least(F.col("a_check_out"), F.col("b_check_out"))).alias("overlap_hours"),
    )


def attendance_key_duplicates(attendance: DataFrame) -> DataFrame:
    """Keys (employee_id, check_in, check_out; NULL equal to NULL) held by two or more rows."""
    return (
        attendance.groupBy("employee_id", "check_in", "check_out")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") >= 2)
    )


def session_anomalies(attendance: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Punched rows that are open, negative or of zero length."""
    anomaly = (
        F.when(F.col("check_out").isNull(), F.lit("open"))
        .when(F.col("check_out") < F.col("check_in"), F.lit("negative"))
        .when(F.col("check_out") == F.col("check_in"), F.lit("zero"))
    )
    return (
        attendance.filter(is_punched(policy))
        .select("employee_id", "check_in", "check_out", "facility", anomaly.alias("anomaly"))
        .filter(F.col("anomaly").isNotNull())
    )


def holiday_work_conflicts(attendance: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Employee-days credited as a public holiday that also hold punched rows."""
    holiday = F.coalesce(F.col("facility") == F.lit(policy.holiday_facility), F.lit(False))
    punched = is_punched(policy)
    return (
        attendance.filter(F.col("check_in").isNotNull())
        .groupBy("employee_id", F.to_date("check_in").alias("day"))
        .agg(
            F.min(F.when(holiday, F.col("description"))).alias("holiday_name"),
            F.count(F.when(holiday, 1)).alias("__holidays"),
            F.count(F.when(punched, 1)).alias("sessions"),
            F.sum(F.when(punched, F.col("worked_hours"))).alias("hours"),
        )
        .filter((F.col("__holidays") > 0) & (F.col("sessions") > 0))
        .select("employee_id", "day", "holiday_name", "sessions", "hours")
    )


def shift_pattern_hours(attendance: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Hours on site per employee, inside and outside the local office day.

    The office time of a row is the office time from a fixed date to its
    check-out less that to its check-in, so a row of many days stays one row.
    Rows that are open or don't end after they start cover nothing. Time is
    added in whole microseconds.
    """
    office = (policy.office_end_minute - policy.office_start_minute) * MICROS_PER_MINUTE

    def office_time_until(col: str):
        local = to_local(col, policy)
        today = micros_of_day(local) - F.lit(policy.office_start_minute * MICROS_PER_MINUTE)
        return F.unix_date(F.to_date(local)).cast("long") * F.lit(office) + F.greatest(
            F.lit(0).cast("long"), F.least(F.lit(office).cast("long"), today)
        )

    covers = F.col("check_out") > F.col("check_in")
    inside = F.when(covers, office_time_until("check_out") - office_time_until("check_in")).otherwise(F.lit(0))
    covered = F.when(covers, F.timestamp_diff("MICROSECOND", F.col("check_in"), F.col("check_out"))).otherwise(F.lit(0))
    return (
        attendance.filter(is_punched(policy))
        .groupBy("employee_id")
        .agg(F.sum(inside).alias("__inside"), F.sum(covered).alias("__covered"))
        .select(
            "employee_id",
            (F.col("__inside") / F.lit(MICROS_PER_HOUR)).alias("office_hours"),
            ((F.col("__covered") - F.col("__inside")) / F.lit(MICROS_PER_HOUR)).alias("outside_hours"),
        )
    )


def consolidated_report(
    attendance: DataFrame, employees: DataFrame, identity_map: DataFrame, policy: Policy = DEFAULT
) -> DataFrame:
    """The report users read: one line per employee and local month of check-in.

    It shows the employee's code, name and sites, days with punched work,
    punched, holiday and leave hours with their total, days flagged 'Invalid
    entries' and days with a row that still lacks hours.
    """
    local_day = F.to_date(to_local("check_in", policy))
    punched = is_punched(policy)

    def hours(kind):
        return F.coalesce(F.sum(F.when(kind, F.col("worked_hours"))), F.lit(0.0))

    per_month = (
        attendance.filter(F.col("check_in").isNotNull())
        .groupBy("employee_id", F.trunc(local_day, "month").alias("month"))
        .agg(
            F.count_distinct(F.when(punched, local_day)).alias("days_worked"),
            hours(punched).alias("worked_hours"),
            hours(F.col("facility") == F.lit(policy.holiday_facility)).alias("holiday_hours"),
            hours(F.col("facility") == F.lit(policy.leave_facility)).alias("leave_hours"),
            F.count_distinct(F.when(F.col("remarks") == F.lit(policy.invalid_remark), local_day)).alias("invalid_days"),
            F.count_distinct(F.when(F.col("worked_hours").isNull(), local_day)).alias("pending_days"),
        )
    )
    people = employees.select(
        F.col("id").alias("employee_id"), F.col("emp_id").alias("employee_code"), F.col("name").alias("employee_name")
    ).join(employee_facilities(employees, identity_map, policy), "employee_id")
    return per_month.join(people, "employee_id", "left").select(
        "employee_id",
        "month",
        "employee_code",
        "employee_name",
        "facilities",
        "days_worked",
        "worked_hours",
        "holiday_hours",
        "leave_hours",
        (F.col("worked_hours") + F.col("holiday_hours") + F.col("leave_hours")).alias("total_hours"),
        "invalid_days",
        "pending_days",
    )
