"""Worked pairing cases: punches of one person-day in local time, sessions in UTC."""

import datetime as dt

import pytest

from timeclock.operators import pairing
from timeclock.schemas import PUNCHES

DAY = dt.date(2024, 1, 10)


def at(hhmm: str, day: dt.date = DAY) -> dt.datetime:
    h, m = map(int, hhmm.split(":"))
    return dt.datetime.combine(day, dt.time(h, m))


def punches(spark, marks, source="MSSQL", person=1):
    """Build punches from (direction letter, HH:MM) in id order; X is an unknown direction."""
    tokens = {"I": "in", "O": "out", "X": "Exit Button"}
    if source == "MSACCESS":
        tokens = {"I": "main door In", "O": "main door Out", "X": "Exit Button"}
    rows = [
        (i + 1, at(t), person, None, tokens[d], source, "site", None) for i, (d, t) in enumerate(marks)
    ]
    return spark.createDataFrame(rows, PUNCHES)


def sessions(spark, marks, source="MSSQL"):
    local = pairing.source_sessions(punches(spark, marks, source), source)
    utc = pairing.sessions_to_utc(pairing.session_hours(local))
    return sorted(
        (r["check_in"], r["check_out"], None if r["worked_hours"] is None else round(r["worked_hours"], 6))
        for r in utc.collect()
    )


def utc(hhmm, day=DAY):
    return at(hhmm, day) - dt.timedelta(hours=5, minutes=30)


CASES = {
    "P1": ([("I", "09:30"), ("O", "13:00"), ("I", "14:00"), ("O", "18:30")],
           [(utc("09:30"), utc("13:00"), 3.5), (utc("14:00"), utc("18:30"), 4.5)]),
    "P2": ([("I", "09:00"), ("I", "09:30"), ("O", "17:00"), ("O", "17:30")], [(utc("09:30"), utc("17:30"), 8.0)]),
    "P3": ([("O", "08:00"), ("I", "09:00"), ("O", "17:00")], [(utc("09:00"), utc("17:00"), 8.0)]),
    "P4": ([("O", "08:00"), ("O", "08:30"), ("I", "09:00"), ("O", "17:00")], [(utc("09:00"), utc("08:30"), -0.5)]),
    "P5": ([("I", "09:00")], [(utc("09:00"), None, None)]),
    "P6": ([("I", "04:59"), ("O", "12:00")], []),
    "P7": ([("I", "05:00"), ("O", "13:00")], [(utc("05:00"), utc("13:00"), 8.0)]),
    "P8": ([("I", "09:00"), ("X", "09:30"), ("I", "10:00"), ("O", "17:00")],
           [(utc("09:00"), utc("17:00"), 8.0), (utc("10:00"), None, None)]),
    "P9": ([("I", "09:00"), ("O", "17:00"), ("I", "08:00")],
           [(utc("08:00"), utc("17:00"), 9.0), (utc("09:00"), None, None)]),
    "P10": ([("I", "09:00"), ("O", "09:00")], [(utc("09:00"), utc("09:00"), 0.0)]),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_worked_case(spark, case):
    marks, expected = CASES[case]
    assert sessions(spark, marks) == sorted(expected, key=lambda r: (r[0], r[1] or dt.datetime.min))


def test_p6_leaves_night_exit_unpaired(spark):
    # P6 keeps the 12:00 exit alone, so no session is formed.
    assert sessions(spark, [("I", "04:59"), ("O", "12:00")]) == []


def test_p7_lands_on_previous_utc_date(spark):
    (check_in, _, _), = sessions(spark, [("I", "05:00"), ("O", "13:00")])
    assert check_in.date() == DAY - dt.timedelta(days=1)


def test_file_tokens_are_case_sensitive(spark):
    rows = [(1, at("09:00"), 1, "e 1", "main door in", "MSACCESS", "x", None),
            (2, at("17:00"), 1, "e 1", "main door Out", "MSACCESS", "x", None)]
    local = pairing.source_sessions(spark.createDataFrame(rows, PUNCHES), "MSACCESS")
    assert local.count() == 0


def test_runs_collapse_in_arrival_order_not_time_order(spark):
    # Ids out of time order: ids 1 (I 09:00), 2 (I 08:00) collapse to id 2, then O at 17:00.
    rows = [(1, at("09:00"), 1, None, "in", "MSSQL", "x", None),
            (2, at("08:00"), 1, None, "in", "MSSQL", "x", None),
            (3, at("17:00"), 1, None, "out", "MSSQL", "x", None)]
    local = pairing.source_sessions(spark.createDataFrame(rows, PUNCHES), "MSSQL").collect()
    assert [(r["in_id"], r["out_id"]) for r in local] == [(2, 3)]


def test_sources_never_mix(spark):
    rows = [(1, at("09:00"), 7, None, "in", "MSSQL", "x", None),
            (2, at("17:00"), 7, None, "main door Out", "MSACCESS", "x", None)]
    df = spark.createDataFrame(rows, PUNCHES)
    staged = pairing.source_sessions(df, "MSSQL").collect()
    assert [(r["in_id"], r["out_id"]) for r in staged] == [(1, None)]


def test_null_direction_breaks_nothing_but_counts_as_empty(spark):
    rows = [(1, at("09:00"), 1, None, None, "MSSQL", "x", None),
            (2, at("09:10"), 1, None, "", "MSSQL", "x", None),
            (3, at("09:20"), 1, None, "in", "MSSQL", "x", None)]
    kept = pairing.punch_run_collapse(spark.createDataFrame(rows, PUNCHES))
    assert sorted(r["id"] for r in kept.collect()) == [2, 3]


def test_plan_has_one_exchange_for_the_pairing(spark):
    local = pairing.source_sessions(punches(spark, CASES["P1"][0]), "MSSQL")
    plan = local._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1, plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
