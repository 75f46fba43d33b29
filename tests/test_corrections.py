"""Arrival order, cards that enter together and corrected attendance, on small made-up rows."""

import datetime as dt
import random

import numpy as np
import pytest

from timeclock.operators import corrections
from timeclock.plans.corrections import merge_employees
from timeclock.schemas import ATTENDANCE, EMPLOYEES, IDENTITY_MAP, LEAVES
from timeclock.session import new_run_dir
from timeclock.sources.tables import Tables

START = dt.datetime(2024, 1, 1)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_repair_replaces_days_that_differ_but_none_edited_by_hand(spark):
    at = lambda d, h: dt.datetime(2024, 1, d, h)
    row = lambda e, d, a, b, remark=None, site="A": (e, at(d, a), b and at(d, b), 1.0, remark, None, site)
    stored = [
        row(1, 1, 5, 9), row(1, 1, 5, 9),  # agrees, but is stored twice
        row(1, 2, 5, 9, "Invalid entries"), row(1, 2, 4, 12, "public holidays", "PUBLIC_HOLIDAY"),  # differs
        row(1, 3, 5, 9), row(1, 3, 6, None, "left early, told me"),  # edited
        row(1, 4, 5, 9),  # without punches
    ]
    sessions = [(1, at(d, 5), at(d, b), 3.0, "B") for d, b in ((1, 9), (2, 10), (3, 10), (5, 8))]
    frame = spark.createDataFrame(sessions, "employee_id long, check_in timestamp_ntz, check_out timestamp_ntz, worked_hours double, facility string")
    repaired = corrections.attendance_repair(spark.createDataFrame(stored, ATTENDANCE), frame)
    new = [(1, at(d, 5), at(d, b), 3.0, None, None, "B") for d, b in ((2, 10), (5, 8))]
    assert rows_of(repaired) == sorted([*stored[:2], *stored[3:], *new], key=str)
    assert rows_of(corrections.attendance_repair(repaired, frame)) == rows_of(repaired)


def test_records_of_one_code_become_one(spark):
    at = lambda h: dt.datetime(2024, 1, 1, h)
    employees = [(1, "e 1", "a", True, 1), (2, "E1", "a", True, 1), (3, "E1", "a", False, 1), (4, "E4", "d", False, 1), (5, " ", "e", True, 1), (6, None, "f", True, 1)]
    row = lambda e, a, b=None: (e, at(a), b, None, None, None, "A")
    attendance = [row(1, 5), row(1, 5), row(3, 5), row(2, 6), row(3, 6), row(3, 7, at(8)), row(4, 5), row(5, 5), row(9, 5)]
    leaves = [(1, "x", at(1), at(2), 3, 1.0, 1, None)]
    frames = {
        "employees": spark.createDataFrame(employees, EMPLOYEES),
        "attendance": spark.createDataFrame(attendance, ATTENDANCE),
        "leaves": spark.createDataFrame(leaves, LEAVES),
        "identity_map": spark.createDataFrame([(7, 1, "MSSQL", "E1"), (8, 9, "MSSQL", "E9")], IDENTITY_MAP),
    }
    merged = merge_employees(Tables(spark, "", frames), new_run_dir(spark, "merge"))
    want = [row(2, 5), row(2, 5), row(2, 6), row(2, 7, at(8)), row(4, 5), row(5, 5), row(9, 5)]
    assert rows_of(merged["attendance"]) == sorted(want, key=str)
    assert {r["id"] for r in merged["employees"].filter("active").collect()} == {2, 5, 6} and merged["employees"].count() == 6
    assert [r["employee_id"] for r in merged["leaves"].collect()] == [2]
    assert sorted(r["employee_id"] for r in merged["identity_map"].collect()) == [2, 9]
    again = merge_employees(merged, new_run_dir(spark, "merge"))
    assert all(rows_of(again[name]) == rows_of(merged[name]) for name in frames)
