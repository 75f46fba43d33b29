"""Pairing jobs: the stages that turn punches into sessions, one job per stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclock.operators import identity as ident
from timeclock.operators import pairing as ops
from timeclock.operators.ordering import with_positions
from timeclock.operators.staging import punch_stage
from timeclock.policy import DEFAULT
from timeclock.sources.tables import Tables

_STAGE_COLS = ["id", "ts", "person_id", "direction", "data_source"]


def person_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.person_days(Tables(spark, tables_dir)["punches"])


def punch_hours_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.punch_hours_filter(Tables(spark, tables_dir)["punches"]).select(*_STAGE_COLS)


def punch_error_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.punch_error_filter(Tables(spark, tables_dir)["punches"]).select(
        "id", "ts", "person_id", "direction", "errors_desc"
    )


def punch_run_collapse(spark: SparkSession, tables_dir: str) -> DataFrame:
    punches = Tables(spark, tables_dir)["punches"].select(*_STAGE_COLS)
    return ops.punch_run_collapse(ops.punch_hours_filter(punches))


def leading_out_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    punches = Tables(spark, tables_dir)["punches"].select(*_STAGE_COLS)
    return ops.leading_out_drop(ops.punch_hours_filter(punches))


def _staged_local_sessions(t: Tables) -> DataFrame:
    return ops.source_sessions(t["punches"], DEFAULT.staged_source)


def punch_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged_local_sessions(Tables(spark, tables_dir)).select(
        "person_id", "day", "k", "in_id", "check_in", "out_id", "check_out"
    )


def sessions_to_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessions = _staged_local_sessions(Tables(spark, tables_dir))
    return ops.sessions_to_utc(sessions).select("in_id", "person_id", "check_in", "check_out")


def session_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessions = _staged_local_sessions(Tables(spark, tables_dir))
    return ops.session_hours(sessions).select("in_id", "check_in", "check_out", "worked_hours")


def staged_sessions_of(t: Tables) -> DataFrame:
    """UTC sessions with hours of the staged source, one row per (session, employee)."""
    identity_map = ident.identity_from_enrolments(t["enrolments"], t["employees"])
    return ops.employee_sessions(_staged_local_sessions(t), identity_map, with_hours=True)


def staged_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_sessions_of(Tables(spark, tables_dir))


def staged_raw_lines(t: Tables) -> DataFrame:
    """Raw exported lines numbered 1..n in record order, copies kept apart."""
    used = t["raw_punches"].select("record_no", "datetime", "pid", "first_name", "io_status")
    return with_positions(used, ["record_no"], "line_no")


def punch_stage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punch_stage(staged_raw_lines(Tables(spark, tables_dir)), "line_no")


def csv_sessions_of(t: Tables, wanted: Column | None = None) -> DataFrame:
    """UTC sessions of the exported lines; any line whose time or device id can't be read fails the job.

    Only punches that are ``wanted`` are paired, if it is given.
    """
    # Written before pairing: filters would else drop bad lines before they are read.
    staged = punch_stage(staged_raw_lines(t), "line_no").checkpoint(eager=True)
    identity_map = ident.identity_from_punches(staged, t["employees"])
    local = ops.source_sessions(staged if wanted is None else staged.filter(wanted), DEFAULT.csv_source)
    sessions = ops.employee_sessions(local, identity_map, with_hours=False, facility=DEFAULT.csv_facility)
    return sessions.select("employee_id", "check_in", "check_out", F.col("worked_hours"), "facility")


def csv_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_sessions_of(Tables(spark, tables_dir))
