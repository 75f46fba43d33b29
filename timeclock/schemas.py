"""Explicit schemas of every table the engine reads or writes.

Nothing is inferred: a file that does not fit its schema fails the read.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_PUNCH_FIELDS = (
    "datetime",
    "pid",
    "first_name",
    "last_name",
    "card_number",
    "device_name",
    "event_point",
    "verify_type",
    "io_status",
    "event_description",
    "remarks",
)

# One exported punch-file line: eleven strings, by position.
RAW_PUNCH_CSV = T.StructType([T.StructField(n, T.StringType(), True) for n in RAW_PUNCH_FIELDS])

RAW_PUNCHES = T.StructType([T.StructField("record_no", T.LongType(), True)] + list(RAW_PUNCH_CSV.fields))

PUNCHES = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("person_id", T.LongType(), True),
        T.StructField("emp_code", T.StringType(), True),
        T.StructField("direction", T.StringType(), True),
        T.StructField("data_source", T.StringType(), True),
        T.StructField("facility", T.StringType(), True),
        T.StructField("errors_desc", T.StringType(), True),
    ]
)

ENROLMENTS = T.StructType(
    [
        T.StructField("emp_seq_id", T.LongType(), True),
        T.StructField("emp_name", T.StringType(), True),
    ]
)

IDENTITY_MAP = T.StructType(
    [
        T.StructField("person_id", T.LongType(), True),
        T.StructField("employee_id", T.LongType(), True),
        T.StructField("data_source", T.StringType(), True),
        T.StructField("employee_code", T.StringType(), True),
    ]
)

EMPLOYEES = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("emp_id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("active", T.BooleanType(), True),
        T.StructField("resource_id", T.LongType(), True),
    ]
)

RESOURCES = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("active", T.BooleanType(), True),
    ]
)

ATTENDANCE = T.StructType(
    [
        T.StructField("employee_id", T.LongType(), True),
        T.StructField("check_in", T.TimestampNTZType(), True),
        T.StructField("check_out", T.TimestampNTZType(), True),
        T.StructField("worked_hours", T.DoubleType(), True),
        T.StructField("remarks", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("facility", T.StringType(), True),
    ]
)

ATTENDANCE_COLUMNS = tuple(f.name for f in ATTENDANCE.fields)

LEAVES = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("private_name", T.StringType(), True),
        T.StructField("date_from", T.TimestampNTZType(), True),
        T.StructField("date_to", T.TimestampNTZType(), True),
        T.StructField("employee_id", T.LongType(), True),
        T.StructField("number_of_days", T.DoubleType(), True),
        T.StructField("holiday_status_id", T.LongType(), True),
        T.StructField("state", T.StringType(), True),
    ]
)

HOLIDAY_YEARS = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("year", T.IntegerType(), True),
    ]
)

HOLIDAYS = T.StructType(
    [
        T.StructField("year_id", T.LongType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("name", T.StringType(), True),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("code", T.StringType(), True),
    ]
)

LEAVE_TYPES = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
    ]
)

TABLES = {
    "raw_punches": RAW_PUNCHES,
    "punches": PUNCHES,
    "enrolments": ENROLMENTS,
    "identity_map": IDENTITY_MAP,
    "employees": EMPLOYEES,
    "resources": RESOURCES,
    "attendance": ATTENDANCE,
    "leaves": LEAVES,
    "holiday_years": HOLIDAY_YEARS,
    "holidays": HOLIDAYS,
    "accounts": ACCOUNTS,
    "leave_types": LEAVE_TYPES,
}
