"""Purge options, raw-line quarantine and audit reports on small invented rows."""

import datetime as dt
import os
import tempfile

from timeclock.operators import merge, staging
from timeclock.plans.quarantine import quarantine_raw_lines
from timeclock.schemas import ATTENDANCE, PUNCHES, RAW_PUNCHES

T = dt.datetime(2024, 1, 10, 4, 0)


def att(spark, rows):
    return spark.createDataFrame(rows, ATTENDANCE)


def test_purge_keeps_punched_rows_even_when_remarked(spark):
    rows = [
        (1, T, T, 1.0, "Invalid entries", None, "Riverside Tech Park"),
        (1, T, T, 1.0, "fixed by hand", None, None),
        (1, T, T, 8.0, "public holidays", "h", "PUBLIC_HOLIDAY"),
        (1, T, T, 4.0, "LEAVE", "l", "LEAVE"),
        (1, T, T, 4.0, "  ", None, "Harbour View Centre"),
    ]
    kept = merge.remarked_rows_purge(att(spark, rows)).collect()
    assert sorted(r["remarks"] for r in kept) == ["  ", "Invalid entries", "fixed by hand"]
    literal = merge.remarked_rows_purge(att(spark, rows), literal=True).collect()
    assert [r["remarks"] for r in literal] == ["  "]


def test_quarantine_reasons_and_counts(spark):
    # Made-up raw export lines, some deliberately broken.
    good = (1, "2024-01-10 09:00:00", "12", "e 1", None, None, None, None, None, "main door In", None, None)
    lines = [
        good,
        good,
        (2, "2024-01-10 09:00:00", None, None, None, None, None, None, None, None, "alarm", None),
        (3, "2024-01-10 09:00:00", "12a", "e 1", None, None, None, None, None, "main door In", None, None),
        (4, "2024-01-10 9:00", "12", "e 1", None, None, None, None, None, "main door In", None, None),
        (5, None, "12", "e 1", None, None, None, None, None, "main door In", None, None),
        (6, "2024-01-10 09:00:00", "0012", "e 1", None, None, None, None, None, "main door OUT", None, None),
        (7, "2024-01-10 18:00:00", "0012", "e 1", None, None, None, None, None, "main door Out", None, None),
    ]
    raw = spark.createDataFrame(lines, RAW_PUNCHES)
    result = quarantine_raw_lines(raw, "record_no", tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp")))
    got = sorted((r["record_no"], r["reason"]) for r in result.quarantined.collect())
    assert got == [(1, "repeat"), (2, "no_pid"), (3, "bad_pid"), (4, "bad_datetime"), (5, "bad_datetime"), (6, "unknown_direction")]
    assert result.clean_lines + result.quarantined_lines == result.total_lines == 8
    assert result.clean_lines == 2


def test_resends_group_copies_null_safe(spark):
    rows = [
        (1, T, 7, None, "in", "MSSQL", "x", None),
        (2, T, 7, None, "in", "MSSQL", "x", None),
        (3, T, 7, None, "in", "MSSQL", "x", None),
        (4, T, 7, None, None, "MSSQL", "x", None),
        (5, T, 7, None, None, "MSSQL", "x", None),
        (6, T, 7, None, "IN", "MSSQL", "x", None),
    ]
    got = sorted((tuple(r) for r in staging.punch_resends(spark.createDataFrame(rows, PUNCHES)).collect()), key=lambda r: r[4])
    assert got == [("MSSQL", 7, T, None, 2, 4, 5), ("MSSQL", 7, T, "in", 3, 1, 3)]
