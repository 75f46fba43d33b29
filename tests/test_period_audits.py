"""Punch outcomes, reconciliation, map refresh, office-day hours and range revision on small invented rows."""

import datetime as dt

from timeclock.operators import audits, pairing, reports
from timeclock.plans.identity import refresh_identity_map, store_identities
from timeclock.schemas import ATTENDANCE, EMPLOYEES, ENROLMENTS, IDENTITY_MAP, PUNCHES
from timeclock.session import new_run_dir
from timeclock.sources.tables import Tables


def at(day, hour, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def punch(id, ts, person, direction, source="MSSQL"):
    return (id, ts, person, None, direction, source, "x", None)


def attendance(spark, *rows):
    return spark.createDataFrame([(e, i, o, h, r, None, f) for e, i, o, h, r, f in rows], ATTENDANCE)


def test_every_punch_has_its_outcome(spark):
    rows = [
        punch(1, at(10, 9), 7, "out"),
        punch(2, at(10, 10), 7, "in"),
        punch(3, at(10, 11), 7, "in"),
        punch(4, at(10, 12), 7, "out"),
        punch(5, at(10, 13), 7, "Exit Button"),
        punch(6, at(10, 14), 7, "in"),
        punch(7, at(10, 4), 7, "in"),
        punch(8, None, 7, "in"),
        punch(9, at(10, 9), 8, "in"),
        punch(10, at(10, 9), None, "in"),
        punch(11, at(10, 9), 7, "in", None),
        punch(12, at(10, 9), 7, "in", "LOBBYPAD"),
        punch(13, at(11, 9), 7, "main door In", "MSACCESS"),
        punch(14, at(11, 10), 7, "main door Out", "MSACCESS"),
        punch(15, at(11, 11), 7, None, "MSACCESS"),
        punch(16, at(11, 12), 7, "main door Out", "MSACCESS"),
    ]
    links = spark.createDataFrame([(7, 1, "MSSQL", "a"), (7, 2, "MSSQL", "b"), (7, 3, "MSACCESS", "c")], IDENTITY_MAP)
    got = pairing.punch_outcomes(spark.createDataFrame(rows, PUNCHES), links).collect()
    assert {r["id"]: (r["outcome"], r["partner_id"]) for r in got} == {
        1: ("leading_exit", None),
        2: ("repeated_direction", None),
        3: ("paired", 4),
        4: ("paired", 3),
        5: ("unknown_direction", None),
        6: ("open_entry", None),
        7: ("outside_hours", None),
        8: ("outside_hours", None),
        9: ("unmapped", None),
        10: ("unmapped", None),
        11: ("unknown_source", None),
        12: ("unknown_source", None),
        13: ("paired", 14),
        14: ("paired", 13),
        15: ("unknown_direction", None),
        16: ("surplus_exit", None),
    }
    assert len(got) == len(rows)


def test_direction_texts_are_compared_exactly(spark):
    rows = [
        punch(1, at(1, 9), 7, "in"),
        punch(2, at(1, 9), 7, "in "),
        punch(3, None, 7, "in "),
        punch(4, None, None, None),
        punch(5, at(1, 9), None, ""),
        punch(6, at(1, 9), 7, "in", "MSACCESS"),
        punch(7, at(1, 9), 7, "IN", None),
    ]
    got = {tuple(r) for r in audits.punch_direction_audit(spark.createDataFrame(rows, PUNCHES)).collect()}
    assert got == {
        ("MSSQL", 7, "in ", 2, at(1, 9), at(1, 9)),
        ("MSSQL", None, None, 1, None, None),
        ("MSSQL", None, "", 1, at(1, 9), at(1, 9)),
        ("MSACCESS", 7, "in", 1, at(1, 9), at(1, 9)),
    }


def test_office_day_hours(spark):
    rows = attendance(
        spark,
        (1, at(1, 3, 30), at(1, 14, 30), None, None, None),  # 09:00 to 20:00 local
        (2, at(1, 12, 30), at(3, 5, 30), 1.0, None, "x"),  # 18:00 local to 11:00 two dates later
        (3, at(1, 5), None, None, None, "x"),
        (3, at(1, 5), at(1, 4), None, None, "x"),
        (4, at(1, 5), at(1, 9), 4.0, "LEAVE", "LEAVE"),
    )
    got = {r[0]: (r[1], r[2]) for r in reports.shift_pattern_hours(rows).collect()}
    assert got == {1: (9.0, 2.0), 2: (11.0, 30.0), 3: (0.0, 0.0)}


def test_reconciliation_reports_each_side_once(spark):
    stored = attendance(
        spark,
        (1, at(5, 4), at(5, 12), 8.0, None, "x"),
        (1, at(6, 4), None, None, None, None),
        (2, at(6, 4), at(6, 9), 5.0, None, "x"),
        (2, at(6, 4), at(6, 9), 5.0, None, "x"),
        (2, at(7, 4), at(7, 9), 5.0, "LEAVE", "LEAVE"),
        (3, dt.datetime(2023, 12, 31, 18, 29), None, None, None, "x"),  # 23:59 local on the day before the range
    )
    supported = attendance(
        spark,
        (1, at(5, 4), at(5, 12), None, None, "y"),
        (1, at(6, 4), None, None, None, "y"),
        (2, at(6, 4), at(6, 10), None, None, "y"),
    )
    got = audits.attendance_reconciliation(stored, supported, dt.date(2024, 1, 1), dt.date(2024, 1, 31)).collect()
    assert sorted((tuple(r) for r in got), key=str) == [
        (2, at(6, 4), at(6, 10), "punches"),
        (2, at(6, 4), at(6, 9), "attendance"),
    ]


def test_refresh_keeps_links_of_other_sources(spark):
    stored = [(1, 10, "MSSQL", "old"), (2, 11, "MSSQL", "b"), (1, 10, "LOBBYPAD", "x"), (1, 10, "LOBBYPAD", "x"), (5, 5, None, None)]
    tables = Tables(
        spark,
        "unused",
        {
            "identity_map": spark.createDataFrame(stored, IDENTITY_MAP),
            "punches": spark.createDataFrame([(1, at(1, 9), 3, "e 2", "in", "MSACCESS", None, None)], PUNCHES),
            "enrolments": spark.createDataFrame([(1, "E1")], ENROLMENTS),
            "employees": spark.createDataFrame([(10, "e1", "A", True, 1), (12, "E2", "B", True, 2)], EMPLOYEES),
        },
    )
    after = refresh_identity_map(tables, new_run_dir(spark, "map"))
    assert sorted((tuple(r) for r in after.collect()), key=str) == sorted(
        [(1, 10, "MSSQL", "e1"), (3, 12, "MSACCESS", "E2"), *stored[2:]], key=str
    )
    changes = {tuple(r) for r in audits.identity_link_changes(tables["identity_map"], after).collect()}
    assert changes == {
        ("MSSQL", 1, 10, "kept"),
        ("MSSQL", 2, 11, "removed"),
        ("MSACCESS", 3, 12, "added"),
        ("LOBBYPAD", 1, 10, "kept"),
        (None, 5, 5, "kept"),
    }
    one = store_identities(tables, new_run_dir(spark, "map"), {"MSSQL": after.filter("data_source = 'MSSQL'")})
    assert one.filter("data_source is distinct from 'MSSQL'").count() == 3
