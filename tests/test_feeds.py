"""Loads, identity rules and sinks on small invented tables."""

import datetime as dt
import os
import tempfile

import pytest

from timeclock.operators import identity, merge
from timeclock.schemas import (
    ATTENDANCE, EMPLOYEES, ENROLMENTS, PUNCHES,
)
from timeclock.sources.tables import Tables

HEADER = "datetime,pid,first_name,last_name,card_number,device_name,event_point,verify_type,io_status,event_description,remarks\n"


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))


def write_csv(lines):
    """A made-up exported punch file."""
    folder = scratch()
    with open(os.path.join(folder, "export.csv"), "w") as fh:
        fh.write(HEADER + "".join(line + "\n" for line in lines))
    return folder


P1 = [
    "2024-01-10 09:30:00,1,e 001,,1001,gate,door,finger,main door In,ok,",
    "2024-01-10 11:00:00,,,,,gate,door,,,door held,",
    "2024-01-10 13:00:00,1,e 001,,1001,gate,door,finger,main door Out,ok,",
    "2024-01-10 14:00:00,1,e 001,,1001,gate,door,finger,main door In,ok,",
    "2024-01-10 18:30:00,1,e 001,,1001,gate,door,finger,main door Out,ok,",
]


@pytest.fixture
def base_tables(spark, tmp_path):
    # Made-up employees, punches and enrolments for the test.
    employees = spark.createDataFrame(
        [(10, "E001", "Asha", True, 10), (11, "E002", "Ravi", False, 11), (12, "E003", "Mei", True, 12)], EMPLOYEES
    )
    frames = {
        "employees": employees,
        "punches": spark.createDataFrame([(5, dt.datetime(2024, 1, 10, 9), 3, None, "in", "MSSQL", "Riverside Tech Park", "old")], PUNCHES),
        "attendance": spark.createDataFrame([], ATTENDANCE),
        "enrolments": spark.createDataFrame([(3, "e003"), (4, "  "), (4, None), (5, "E002")], ENROLMENTS),
    }
    return Tables(spark, str(tmp_path), frames)


def test_s4_month_replacement_respects_the_year(spark):
    att = spark.createDataFrame(
        [
            (1, dt.datetime(2023, 1, 10, 4), None, 1.0, None, None, "Riverside Tech Park"),
            (1, dt.datetime(2024, 1, 10, 4), None, 1.0, None, None, "Riverside Tech Park"),
            (1, dt.datetime(2024, 1, 10, 4), None, 1.0, None, None, "Harbour View Centre"),
        ],
        ATTENDANCE,
    )
    punches = spark.createDataFrame([(1, dt.datetime(2024, 1, 20, 9), 1, None, "in", "MSSQL", "x", None)], PUNCHES)
    kept = merge.facility_month_replace(att, punches, "Riverside Tech Park", "MSSQL").collect()
    assert sorted((r["check_in"].year, r["facility"]) for r in kept) == [(2023, "Riverside Tech Park"), (2024, "Harbour View Centre")]


def test_no_punches_delete_nothing(spark):
    att = spark.createDataFrame([(1, dt.datetime(2024, 1, 10, 4), None, 1.0, None, None, "Riverside Tech Park")], ATTENDANCE)
    empty = spark.createDataFrame([], PUNCHES)
    assert merge.facility_month_replace(att, empty, "Riverside Tech Park", "MSSQL").count() == 1


def test_i1_to_i3_identity_rules(spark):
    employees = spark.createDataFrame(
        [(1, "E001", "a", True, 1), (2, "E 001", "b", True, 2), (3, "E009", "c", False, 3), (4, "", "d", True, 4)], EMPLOYEES
    )
    punches = spark.createDataFrame(
        [
            (1, None, 7, "e 001", "in", "MSACCESS", "x", None),
            (2, None, 8, "E009", "in", "MSACCESS", "x", None),
            (3, None, 9, "", "in", "MSACCESS", "x", None),
            (4, None, 10, "   ", "in", "MSACCESS", "x", None),
            (5, None, 11, None, "in", "MSACCESS", "x", None),
        ],
        PUNCHES,
    )
    got = identity.identity_from_punches(punches, employees).collect()
    assert sorted((r["person_id"], r["employee_id"]) for r in got) == [(7, 1), (7, 2)]


def test_i4_i5_facility_labels(spark):
    employees = spark.createDataFrame([(1, "E1", "a", True, 1), (2, "E2", "b", True, 2), (3, "E3", "c", True, 3)], EMPLOYEES)
    imap = spark.createDataFrame(
        [(7, 1, "MSSQL", "E1"), (8, 1, "MSACCESS", "E1"), (9, 1, "MSACCESS", "E1"), (4, 2, "OTHER", "E2")],
        "person_id bigint, employee_id bigint, data_source string, employee_code string",
    )
    got = dict((r["employee_id"], r["facilities"]) for r in identity.employee_facilities(employees, imap).collect())
    assert got == {1: "Harbour View Centre,Riverside Tech Park", 2: "", 3: None}
