"""Plan checks: no Python evaluation, no cartesian products, filters reach the scan."""

import pytest

from timeclock.jobs import credits, feeds, identity, pairing, reports, validation
from tests.support import tables_dir

# Jobs that only build a plan; jobs that write tables are covered by the other tests.
PLANNED = [
    identity.identity_from_punches, identity.identity_from_enrolments, identity.punch_employee_resolve,
    identity.unmapped_punches, identity.employee_facilities, identity.enrolment_rejects,
    pairing.punch_run_collapse, pairing.leading_out_drop, pairing.punch_pairing, pairing.staged_sessions,
    pairing.csv_sessions, credits.holiday_credit, credits.leave_day_cap, credits.half_day_adjacent,
    credits.leave_days_taken, validation.attendance_events, validation.invalid_day_flags,
    validation.hours_revalidate_range, validation.hours_fill_pending, reports.daily_worked_hours,
    reports.absent_days, reports.hourly_occupancy, reports.overlapping_sessions, reports.consolidated_report,
    reports.approx_daily_headcount, reports.approx_arrival_quantiles, reports.approx_heavy_devices,
    feeds.attendance_append, feeds.facility_month_replace,
]


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANNED, ids=lambda f: f.__name__)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, job):
    plan = physical(job(spark, tables_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_date_range_reaches_the_parquet_scan(spark):
    plan = physical(validation.range_days(spark, tables_dir("sf0.001")))
    assert "GreaterThanOrEqual(check_in" in plan and "LessThan(check_in" in plan


def test_scans_read_only_needed_columns(spark):
    plan = physical(validation.range_days(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<employee_id:bigint,check_in:timestamp_ntz>" in plan
