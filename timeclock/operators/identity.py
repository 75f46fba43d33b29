"""Device identities to employees, per door-reader system.

A device id means nothing across systems, so every map row carries its
source and every lookup matches on (data_source, person_id). Codes are
compared after ``norm_code``; an empty normalised code never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.functions import norm_code
from timeclock.operators.ordering import broadcast_if_small
from timeclock.policy import DEFAULT, Policy


def _active_codes(employees: DataFrame) -> DataFrame:
    return employees.filter(F.col("active") == F.lit(True)).select(
        F.col("id").alias("employee_id"),
        F.col("emp_id").alias("employee_code"),
        norm_code("emp_id").alias("__code"),
    )


def _map_codes(device_codes: DataFrame, employees: DataFrame, source: str) -> DataFrame:
    """Join distinct (person_id, __code) pairs to active employees on the normalised code."""
    usable = device_codes.filter(F.col("__code").isNotNull() & (F.col("__code") != F.lit("")))
    return usable.join(_active_codes(employees), "__code").select(
        "person_id", "employee_id", F.lit(source).alias("data_source"), "employee_code"
    )


def identity_from_punches(punches: DataFrame, employees: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Map of the file source: the code typed on each punch against employee codes.

    Codes are made distinct per device before the join, so the join sees one
    row per (device, code) however many punches carry it.
    """
    codes = (
        punches.filter(F.col("data_source") == F.lit(policy.csv_source))
        .select("person_id", norm_code("emp_code").alias("__code"))
        .distinct()
    )
    return _map_codes(codes, employees, policy.csv_source)


def identity_from_enrolments(enrolments: DataFrame, employees: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Map of the staged source: enrolled names against employee codes."""
    codes = enrolments.select(F.col("emp_seq_id").alias("person_id"), norm_code("emp_name").alias("__code")).distinct()
    return _map_codes(codes, employees, policy.staged_source)


def punch_employee_resolve(punches: DataFrame, identity_map: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Attach every mapped employee to each punch of its own source; unmapped punches drop out.

    The map is a lookup table; it is broadcast when its size is proven small,
    so a device producing a large share of all punches never meets a shuffle.
    """
    lookup = broadcast_if_small(identity_map.select("data_source", "person_id", "employee_id"), policy.broadcast_row_limit)
    return punches.join(lookup, ["data_source", "person_id"])


def unmapped_punches(punches: DataFrame, identity_map: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Devices with punches of a known source but no map entry in that source.

    Punches are folded to one row per device first; only that summary meets the map.
    """
    sources = [policy.csv_source, policy.staged_source]
    devices = (
        punches.filter(F.col("data_source").isin(*sources))
        .groupBy("data_source", "person_id")
        .agg(F.count(F.lit(1)).alias("punch_count"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    mapped = identity_map.select("data_source", "person_id").distinct()
    same = (devices["data_source"] == mapped["data_source"]) & devices["person_id"].eqNullSafe(mapped["person_id"])
    return devices.join(mapped, same, "left_anti")


def identity_conflicts(identity_map: DataFrame) -> DataFrame:
    """Devices mapped to two or more employees, with the sorted employee ids."""
    return (
        identity_map.groupBy("data_source", "person_id")
        .agg(F.array_sort(F.collect_set("employee_id")).alias("employee_ids"))
        .withColumn("employee_count", F.size("employee_ids").cast("long"))
        .filter(F.col("employee_count") >= 2)
        .select("data_source", "person_id", "employee_count", "employee_ids")
    )


def employee_code_collisions(employees: DataFrame) -> DataFrame:
    """Normalised codes held by two or more employee rows."""
    return (
        employees.select(norm_code("emp_id").alias("code"), "active")
        .filter(F.col("code").isNotNull() & (F.col("code") != F.lit("")))
        .groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("employee_count"),
            F.count(F.when(F.col("active") == F.lit(True), F.lit(1))).alias("active_count"),
        )
        .filter(F.col("employee_count") >= 2)
    )


def enrolment_rejects(enrolments: DataFrame, employees: DataFrame) -> DataFrame:
    """Distinct enrolments that give no mapping, with 'blank', 'no_match' or 'inactive'."""
    pairs = enrolments.select("emp_seq_id", "emp_name").distinct().withColumn("__code", norm_code("emp_name"))
    by_code = (
        employees.select(norm_code("emp_id").alias("__code"), "active")
        .filter(F.col("__code").isNotNull())
        .groupBy("__code")
        .agg(F.max(F.coalesce(F.col("active") == F.lit(True), F.lit(False))).alias("__any_active"))
    )
    joined = pairs.join(by_code, "__code", "left")
    reason = (
        F.when(F.col("__code").isNull() | (F.col("__code") == F.lit("")), F.lit("blank"))
        .when(F.col("__any_active").isNull(), F.lit("no_match"))
        .when(~F.col("__any_active"), F.lit("inactive"))
    )
    return joined.select("emp_seq_id", "emp_name", reason.alias("reason")).filter(F.col("reason").isNotNull())


def employee_facilities(employees: DataFrame, identity_map: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Every employee with the comma-joined site labels of the systems mapping to them.

    An employee mapped only by systems without a site, or by none that is
    named, gets an empty text; one without any mapping gets NULL.
    """
    flags = identity_map.groupBy("employee_id").agg(
        *[
            F.max(F.col("data_source").eqNullSafe(F.lit(source))).alias(f"__has_{i}")
            for i, (source, _) in enumerate(policy.site_labels)
        ]
    )
    labels = F.concat_ws(
        ",",
        *[F.when(F.col(f"__has_{i}"), F.lit(label)) for i, (_, label) in enumerate(policy.site_labels)],
    )
    return (
        employees.select(F.col("id").alias("employee_id"))
        .join(flags, "employee_id", "left")
        .select("employee_id", F.when(F.col("__has_0").isNotNull(), labels).alias("facilities"))
    )
