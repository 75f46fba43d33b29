"""Identity jobs: device maps per source and the reports that audit them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclock.operators import identity as ops
from timeclock.operators.audits import identity_link_changes
from timeclock.plans.identity import refresh_identity_map, store_identities
from timeclock.policy import DEFAULT, Policy
from timeclock.session import new_run_dir
from timeclock.sources.tables import Tables


def combined_map(t: Tables, policy: Policy = DEFAULT) -> DataFrame:
    """Both sources' maps: file-source codes on punches, staged-source enrolments."""
    return ops.identity_from_punches(t["punches"], t["employees"], policy).unionByName(
        ops.identity_from_enrolments(t["enrolments"], t["employees"], policy)
    )


def _stored_slice(t: Tables, source: str, rows: DataFrame) -> DataFrame:
    """Replace one source's rows of the stored map, write the map and return those rows."""
    stored = store_identities(t, new_run_dir(t.spark, "identity-map"), {source: rows})
    return stored.filter(F.col("data_source") == F.lit(source))


def identity_from_punches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file source's devices and their employees, also written into the stored map."""
    t = Tables(spark, tables_dir)
    return _stored_slice(t, DEFAULT.csv_source, ops.identity_from_punches(t["punches"], t["employees"]))


def identity_from_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged source's devices and their employees, also written into the stored map."""
    t = Tables(spark, tables_dir)
    return _stored_slice(t, DEFAULT.staged_source, ops.identity_from_enrolments(t["enrolments"], t["employees"]))


def identity_map_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored map with both systems mapped anew; return which links came, went or stayed."""
    t = Tables(spark, tables_dir)
    return identity_link_changes(t["identity_map"], refresh_identity_map(t, new_run_dir(spark, "identity-map")))


def punch_employee_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    staged = t["punches"].filter("data_source = 'MSSQL'")
    resolved = ops.punch_employee_resolve(staged, ops.identity_from_enrolments(t["enrolments"], t["employees"]))
    return resolved.select("id", "ts", "person_id", "direction", "facility", "employee_id")


def unmapped_punches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.unmapped_punches(t["punches"], combined_map(t)).select(
        "data_source", "person_id", "punch_count", "first_ts", "last_ts"
    )


def identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.identity_conflicts(combined_map(Tables(spark, tables_dir)))


def employee_code_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.employee_code_collisions(Tables(spark, tables_dir)["employees"])


def enrolment_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.enrolment_rejects(t["enrolments"], t["employees"])


def employee_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.employee_facilities(t["employees"], combined_map(t))
