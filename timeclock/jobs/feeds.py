"""Load jobs over the staged punches and the raw punch lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclock.jobs.pairing import staged_raw_lines, staged_sessions_of
from timeclock.operators import merge, staging
from timeclock.plans.feeds import load_staged_feed as run_staged_feed
from timeclock.plans.store import materialize, materialize_frame
from timeclock.policy import DEFAULT
from timeclock.session import new_run_dir
from timeclock.sources.staged import staged_punch_scan as scan_source
from timeclock.sources.tables import Tables


def staged_punch_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_source(Tables(spark, tables_dir)["punches"], DEFAULT.staged_source)


def source_slice_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    others = t["punches"].filter(~F.col("data_source").eqNullSafe(F.lit(DEFAULT.csv_source)))
    staged = staging.punch_stage(staged_raw_lines(t), "line_no", id_base=staging.next_id_base(others))
    replaced = staging.source_slice_replace(others, staged, DEFAULT.csv_source)
    return materialize(t, new_run_dir(spark, "punch-stage"), "punches", replaced)


def facility_month_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return merge.facility_month_replace(t["attendance"], t["punches"], DEFAULT.staged_facility, DEFAULT.staged_source)


def _offered(spark: SparkSession, t: Tables, run_dir: str) -> DataFrame:
    """Staged sessions written once: the offer check reads them three times."""
    return materialize_frame(staged_sessions_of(t), f"{run_dir}/sessions.parquet")


def attendance_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    sessions = _offered(spark, t, new_run_dir(spark, "offers"))
    return merge.attendance_append(t["attendance"], sessions)


def punch_error_writeback(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    run_dir = new_run_dir(spark, "punch-errors")
    offers = merge.attendance_append(t["attendance"], _offered(spark, t, run_dir))
    updated = merge.punch_error_writeback(t["punches"], offers, DEFAULT.staged_source)
    return materialize(t, run_dir, "punches", updated)


def load_staged_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return run_staged_feed(spark, t, new_run_dir(spark, "staged-feed")).attendance


def staged_feed_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two staged loads in a row; the second must leave attendance as the first left it."""
    t = Tables(spark, tables_dir)
    first = run_staged_feed(spark, t, new_run_dir(spark, "staged-feed"))
    return run_staged_feed(spark, first.tables, new_run_dir(spark, "staged-feed")).attendance


def raw_punch_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that cannot be staged or paired, with the reason; written as their own table."""
    from timeclock.plans.quarantine import quarantine_raw_lines

    t = Tables(spark, tables_dir)
    result = quarantine_raw_lines(t["raw_punches"], "record_no", new_run_dir(spark, "quarantine"))
    return result.quarantined
