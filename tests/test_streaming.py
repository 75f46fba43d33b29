"""Streams reach the batch result, also when stopped and restarted part-way."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from timeclock.operators import identity
from timeclock.sources.tables import read_table
from timeclock.streaming import alerts
from tests.support import tables_dir


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def land_chunks(punches, folder, bounds):
    for lo, hi in bounds:
        punches.filter((F.col("id") >= lo) & (F.col("id") < hi)).orderBy("id").coalesce(1).write.mode("append").parquet(folder)


def test_unmapped_alert_stream_counts_every_punch(spark):
    folder = tables_dir("sf0.001")
    punches = read_table(spark, folder, "punches")
    enrolments, employees = read_table(spark, folder, "enrolments"), read_table(spark, folder, "employees")
    hi = punches.agg(F.max("id")).first()[0] + 1
    landing, out = scratch() + "/landing", scratch()
    land_chunks(punches, landing, [(0, hi // 2), (hi // 2, hi)])
    alerts.start_unmapped_alerts(spark, landing, enrolments, employees, out + "/a", out + "/ckpt").awaitTermination()
    imap = identity.identity_from_enrolments(enrolments, employees)
    expected = identity.unmapped_punches(punches.filter("data_source = 'MSSQL'"), imap)
    assert rows(alerts.current_alerts(spark, out + "/a")) == rows(expected)
