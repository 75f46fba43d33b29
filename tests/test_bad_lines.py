"""Exported lines that can't be read fail the pairing job, even where pairing would skip them."""

import pytest
from pyspark.errors import PySparkException

from timeclock.jobs.pairing import csv_sessions_of
from timeclock.schemas import EMPLOYEES, RAW_PUNCHES
from timeclock.sources.tables import Tables


def lines(spark, *marks):
    """Made-up lines of (time, device id, employee code, direction)."""
    rows = [{"record_no": n, "datetime": f"2024-01-10 {t}", "pid": pid, "first_name": code, "io_status": way} for n, (t, pid, code, way) in enumerate(marks)]
    return spark.createDataFrame([tuple(row.get(name) for name in RAW_PUNCHES.fieldNames()) for row in rows], RAW_PUNCHES)


def paired(spark, *marks):
    employees = spark.createDataFrame([(7, "E7", "Ada", True, 7)], EMPLOYEES)
    return csv_sessions_of(Tables(spark, "", {"raw_punches": lines(spark, *marks), "employees": employees})).collect()


DAY = [("09:00:00", "1", "E7", "main door In"), ("17:00:00", "1", "E7", "main door Out")]


def test_good_lines_are_paired(spark):
    assert [r.employee_id for r in paired(spark, *DAY)] == [7]


def test_bad_device_id_at_night_without_a_code_fails(spark):
    with pytest.raises(PySparkException, match="does not convert"):
        paired(spark, *DAY, ("02:00:00", "1x", None, "main door In"))
