"""Groups above the hot threshold are paired by range positions with the same result as windows."""

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from timeclock.operators import ordering, pairing
from timeclock.policy import DEFAULT
from timeclock.sources.tables import read_table
from tests.support import tables_dir

BOUNDS = (dt.date(2023, 12, 1), dt.date(2024, 1, 31))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("threshold", [0, 12])
@pytest.mark.parametrize("source", ["MSSQL", "MSACCESS"])
def test_range_pairing_equals_window_pairing(spark, source, threshold):
    punches = read_table(spark, tables_dir("sf0.001"), "punches")
    plain = pairing.source_sessions(punches, source, dataclasses.replace(DEFAULT, hot_group_rows=None))
    split = pairing.source_sessions(punches, source, dataclasses.replace(DEFAULT, hot_group_rows=threshold))
    assert rows(split) == rows(plain)


def test_hot_group_without_device_is_split_and_paired_alike(spark):
    punches = read_table(spark, tables_dir("sf0.001"), "punches")
    nobody = F.when(F.col("person_id") % 3 > 0, F.col("person_id"))
    punches = punches.withColumn("person_id", nobody)
    on = dataclasses.replace(DEFAULT, hot_group_rows=12)
    hot = pairing.hot_groups(pairing.with_day(pairing.punch_hours_filter(punches)), on)
    assert hot.where("person_id is null").count() > 0
    plain = pairing.source_sessions(punches, "MSSQL", dataclasses.replace(DEFAULT, hot_group_rows=None))
    split = pairing.source_sessions(punches, "MSSQL", on)
    assert rows(split) == rows(plain)


def test_range_flags_equal_window_flags(spark):
    punches = pairing.punch_hours_filter(read_table(spark, tables_dir("sf0.001"), "punches"))
    plain = pairing.mark_kept(punches, dataclasses.replace(DEFAULT, hot_group_rows=None))
    split = pairing.mark_kept(punches, dataclasses.replace(DEFAULT, hot_group_rows=0))
    cols = ["id", "__collapsed", "__leading_out"]
    assert rows(split.select(*cols)) == rows(plain.select(*cols))


def test_large_tables_are_paired_in_more_tasks(spark, monkeypatch):
    punches = read_table(spark, tables_dir("sf0.001"), "punches")
    plain = pairing.source_sessions(punches, "MSSQL")
    monkeypatch.setattr(ordering, "TASK_ROWS", 100)
    usable = pairing.punch_hours_filter(punches.filter("data_source = 'MSSQL'"))
    spread = pairing.source_sessions(punches, "MSSQL")
    assert spread.rdd.getNumPartitions() == -(-usable.count() // 100) > plain.rdd.getNumPartitions()
    assert rows(spread) == rows(plain)
