"""Approximate reports: sketch-based distinct counts and quantiles, and the heaviest devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.functions import micros_of_day, to_local
from timeclock.operators.leave import MICROS_PER_MINUTE
from timeclock.operators.reports import is_punched
from timeclock.policy import DEFAULT, Policy

# log2 of the HLL sketch's bucket count: about 0.8% relative error, and exact
# coupon lists for small groups.
HLL_LG_K = 14


def approx_daily_headcount(sessions: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Estimated distinct employees per facility and local day, from mergeable HLL sketches."""
    return sessions.groupBy("facility", F.to_date(to_local("check_in", policy)).alias("local_day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("employee_id", HLL_LG_K)).cast("double").alias("employees")
    )


def approx_arrival_quantiles(sessions: DataFrame, policy: Policy = DEFAULT, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of first local arrival (minutes after midnight) per facility and month.

    ``percentile_approx`` returns values of the group, with a rank error of at
    most n / ``accuracy``.
    """
    local_in = to_local("check_in", policy)
    first = sessions.groupBy("employee_id", F.to_date(local_in).alias("local_day")).agg(
        F.min(F.struct(local_in.alias("t"), F.col("facility").alias("f"))).alias("__first")
    )
    minutes = micros_of_day(F.col("__first.t")) / F.lit(float(MICROS_PER_MINUTE))
    q = F.percentile_approx(minutes, [0.5, 0.9], accuracy)
    return (
        first.groupBy(F.col("__first.f").alias("facility"), F.trunc("local_day", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select("facility", "month", "n", F.col("__q")[0].alias("p50_minutes"), F.col("__q")[1].alias("p90_minutes"))
    )


def approx_heavy_devices(punches: DataFrame, share: float = 0.01) -> DataFrame:
    """Every device that made more than ``share`` of all punches; NULL is a device like others.

    Counts are combined map-side, so a device holding most punches costs one
    row per task. At most 1 / ``share`` devices can qualify.
    """
    total = punches.agg(F.count(F.lit(1))).scalar()
    counts = punches.groupBy("data_source", "person_id").agg(F.count(F.lit(1)).cast("double").alias("estimated_count"))
    return counts.filter(F.col("estimated_count") > total * F.lit(share))


def hours_rollup(attendance: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Hours and number of people on site by facility, local month and employee, with every subtotal.

    ``all_facilities``, ``all_months`` and ``all_employees`` tell what a row sums
    over, as a facility can be NULL itself. Rows are folded per facility, month and employee first; people are
    then counted by sketches, which merge across subtotals where exact counts would not.
    """
    keys = {"facility": "all_facilities", "month": "all_months", "employee_id": "all_employees"}
    month = F.trunc(F.to_date(to_local("check_in", policy)), "month").alias("month")
    folded = attendance.filter(is_punched(policy)).groupBy("facility", month, "employee_id").agg(F.sum("worked_hours").alias("hours"))
    people = F.hll_sketch_estimate(F.hll_sketch_agg("person", HLL_LG_K)).alias("employees")
    totals = folded.withColumn("person", F.col("employee_id")).cube(*keys).agg(
        *[(F.grouping(key) == 1).alias(name) for key, name in keys.items()], F.sum("hours").alias("hours"), people
    )
    return totals.select(*keys, *keys.values(), "hours", "employees")
