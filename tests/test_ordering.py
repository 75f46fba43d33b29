"""Order-preserving positions: unique, consecutive and in order, copies included."""

from timeclock import session
from timeclock.operators import ordering
from timeclock.operators.ordering import number_within, split_groups, with_positions
from timeclock.schemas import ATTENDANCE
from timeclock.sources.tables import read_table


def test_positions_follow_the_order_and_split_copies(spark):
    # A third of the rows share one key, as a large group of copies would.
    rows = [(k,) for k in range(300)] + [(7,)] * 150
    df = spark.createDataFrame(rows, "k long").repartition(5)
    got = with_positions(df, ["k"], "pos").collect()
    assert sorted(r["pos"] for r in got) == list(range(1, len(rows) + 1))
    by_pos = [r["k"] for r in sorted(got, key=lambda r: r["pos"])]
    assert by_pos == sorted(by_pos)


def test_number_within_hot_and_ordinary_groups_agree(spark):
    rows = [(g, i) for g in range(4) for i in range(g * 5 + 1)]
    df = spark.createDataFrame(rows, "g long, i long")
    plain = number_within(df, ["g"], ["i"], "n", None).collect()
    split = number_within(df, ["g"], ["i"], "n", 6).collect()
    assert sorted(tuple(r) for r in plain) == sorted(tuple(r) for r in split)
    assert all(r["n"] == r["i"] + 1 for r in split)


def test_large_tables_are_shuffled_over_more_tasks(spark, monkeypatch, tmp_path):
    partitions = "spark.sql.shuffle.partitions"
    before = spark.conf.get(partitions)
    rows = [(i, None, None, None, None, None, None) for i in range(100)]
    spark.createDataFrame(rows, ATTENDANCE).write.parquet(f"{tmp_path}/attendance.parquet")
    try:
        read_table(spark, str(tmp_path), "attendance")
        assert spark.conf.get(partitions) == before
        monkeypatch.setattr(session, "TASK_ROWS", 2)
        read_table(spark, str(tmp_path), "attendance")
        assert spark.conf.get(partitions) == "50"
        # A smaller table read later leaves the number as it is.
        session.deal_shuffles(spark, 1)
        assert spark.conf.get(partitions) == "50"
    finally:
        spark.conf.set(partitions, before)


def test_shuffles_of_large_tables_are_not_joined_into_a_few_tasks(spark, monkeypatch):
    partitions, joined = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(partitions), spark.conf.get(joined)
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    try:
        spark.conf.set(joined, "64m")
        session.deal_shuffles(spark, 100)
        assert spark.conf.get(joined) == "64m"
        # Also where the session has partitions enough.
        spark.conf.set(partitions, "200")
        session.deal_shuffles(spark, 1000)
        assert int(spark.conf.get(joined).removesuffix("b")) == session.TASK_BYTES
        assert spark.conf.get(partitions) == "200"
    finally:
        spark.conf.set(partitions, before[0])
        spark.conf.set(joined, before[1])


def test_groups_stay_dealt_where_shuffles_have_many_partitions(spark, monkeypatch):
    partitions = "spark.sql.shuffle.partitions"
    before = spark.conf.get(partitions)
    monkeypatch.setattr(ordering, "TASK_ROWS", 100)
    try:
        spark.conf.set(partitions, "64")
        ordinary, hot = split_groups(spark.range(1000), ["id"], 1000)
        assert hot is None
        assert ordinary.rdd.getNumPartitions() == 10
    finally:
        spark.conf.set(partitions, before)
