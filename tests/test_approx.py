"""Approximate reports against exact brute-force answers over the same rows."""

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from timeclock.functions import micros_of_day, to_local
from timeclock.jobs import reports as jobs
from timeclock.jobs.pairing import staged_sessions_of
from timeclock.operators import approx
from timeclock.schemas import ATTENDANCE
from timeclock.sources.tables import Tables
from tests.support import data_root, tables_dir


def folders():
    found = [tables_dir("sf0.001"), tables_dir("sf0.01")]
    if (data_root() / "odd").exists():
        found.append(str(data_root() / "odd"))
    return found


@pytest.mark.parametrize("folder", folders())
def test_headcount_is_within_five_percent(spark, folder):
    estimated = {(r["facility"], r["local_day"]): r["employees"] for r in jobs.approx_daily_headcount(spark, folder).collect()}
    sessions = staged_sessions_of(Tables(spark, folder))
    exact = {
        (r["facility"], r["local_day"]): r["n"]
        for r in sessions.groupBy("facility", F.to_date(to_local("check_in")).alias("local_day"))
        .agg(F.count_distinct("employee_id").alias("n"))
        .collect()
    }
    assert estimated.keys() == exact.keys()
    for key, n in exact.items():
        if n <= 20:
            assert estimated[key] == n
        else:
            assert abs(estimated[key] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", folders())
def test_arrival_quantiles_are_group_values_near_the_rank(spark, folder):
    got = {(r["facility"], r["month"]): r for r in jobs.approx_arrival_quantiles(spark, folder).collect()}
    sessions = staged_sessions_of(Tables(spark, folder))
    local_in = to_local("check_in")
    first = sessions.groupBy("employee_id", F.to_date(local_in).alias("d")).agg(
        F.min(F.struct(local_in.alias("t"), F.col("facility").alias("f"))).alias("x")
    )
    values = first.select(
        F.col("x.f").alias("facility"),
        F.trunc("d", "month").alias("month"),
        (micros_of_day(F.col("x.t")) / F.lit(60_000_000.0)).alias("v"),
    ).collect()
    groups = {}
    for r in values:
        groups.setdefault((r["facility"], r["month"]), []).append(r["v"])
    assert groups.keys() == got.keys()
    for key, vs in groups.items():
        vs.sort()
        n = len(vs)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50_minutes"), (0.9, "p90_minutes")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[key][col]]
            assert ranks, (key, col)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", folders())
def test_heavy_devices_cover_every_device_above_one_percent(spark, folder):
    got = {(r["data_source"], r["person_id"]): r["estimated_count"] for r in jobs.approx_heavy_devices(spark, folder).collect()}
    punches = Tables(spark, folder)["punches"]
    total = punches.count()
    exact = {(r["data_source"], r["person_id"]): r["n"] for r in punches.groupBy("data_source", "person_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got.keys() == {key for key, n in exact.items() if n > 0.01 * total}
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * total


def test_consolidated_report_matches_a_row_by_row_sum(spark):
    folder = tables_dir("sf0.001")
    report = jobs.consolidated_report(spark, folder)
    att = Tables(spark, folder)["attendance"].collect()
    import datetime as dt

    worked, credit = {}, {}
    for r in att:
        if r["check_in"] is None:
            continue
        local = r["check_in"] + dt.timedelta(minutes=330)
        key = (r["employee_id"], local.date().replace(day=1))
        h = r["worked_hours"] or 0.0
        if r["facility"] in ("PUBLIC_HOLIDAY", "LEAVE"):
            credit[key] = credit.get(key, 0.0) + h
        else:
            worked[key] = worked.get(key, 0.0) + h
            credit.setdefault(key, credit.get(key, 0.0))
        worked.setdefault(key, worked.get(key, 0.0))
    rows = report.collect()
    assert len(rows) == len(worked)
    for r in rows:
        key = (r["employee_id"], r["month"])
        assert abs(r["worked_hours"] - worked[key]) < 1e-6
        assert abs(r["holiday_hours"] + r["leave_hours"] - credit[key]) < 1e-6


def test_hours_rollup_has_every_subtotal(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(300):
        start = dt.datetime(2024, rng.randrange(1, 4), rng.randrange(1, 28), rng.choice([5, 20]))
        site = rng.choice(["A", "B", None, "LEAVE"])
        rows.append((rng.randrange(9), start, None, rng.choice([None, 1.5, 8.0]), None, None, site))
    want = {}
    for e, start, _, hours, _, _, site in rows:
        if site != "LEAVE":
            month = (start + dt.timedelta(minutes=330)).date().replace(day=1)
            for sums in itertools.product([False, True], repeat=3):
                key = tuple(None if over else k for over, k in zip(sums, (site, month, e))) + sums
                total = want.setdefault(key, [[], set()])
                total[0] += [hours] if hours is not None else []
                total[1].add(e)
    got = {tuple(r)[:6]: tuple(r)[6:] for r in approx.hours_rollup(spark.createDataFrame(rows, ATTENDANCE)).collect()}
    assert got == {k: (sum(h) if h else None, len(people)) for k, (h, people) in want.items()}
