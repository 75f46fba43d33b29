"""Properties on random small inputs, checked against plain Python models."""

import dataclasses
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from timeclock.operators import pairing, reports
from timeclock.policy import DEFAULT
from timeclock.schemas import ATTENDANCE, PUNCHES

BASE = dt.datetime(2024, 1, 10, 0, 0)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

intervals = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 40), st.integers(1, 12)), min_size=0, max_size=14
)


def overlap_model(rows):
    distinct = sorted({(e, BASE + dt.timedelta(hours=a), BASE + dt.timedelta(hours=a + n)) for e, a, n in rows})
    out = []
    for x in distinct:
        for y in distinct:
            if x[0] == y[0] and (x[1], x[2]) < (y[1], y[2]) and x[1] < y[2] and y[1] < x[2]:
                out.append((x[0], x[1], x[2], y[1], y[2], (min(x[2], y[2]) - y[1]).total_seconds() / 3600))
    return sorted(out)


@SETTINGS
@given(intervals, st.sampled_from([None, 0]))
def test_overlaps_match_the_all_pairs_model(spark, rows, threshold):
    data = [(e, BASE + dt.timedelta(hours=a), BASE + dt.timedelta(hours=a + n), 1.0, None, None, "s") for e, a, n in rows]
    att = spark.createDataFrame(data, ATTENDANCE)
    policy = dataclasses.replace(DEFAULT, hot_group_rows=threshold)
    got = sorted(tuple(r) for r in reports.overlapping_sessions(att, policy).collect())
    assert got == overlap_model(rows)


punch_lists = st.lists(
    st.tuples(st.integers(0, 2), st.integers(4, 23), st.integers(0, 59), st.sampled_from(["in", "out", "IN", None, ""])),
    min_size=1,
    max_size=25,
)


@SETTINGS
@given(punch_lists)
def test_partition_count_never_changes_sessions(spark, marks):
    rows = [
        (i + 1, BASE.replace(hour=h, minute=m), p, None, d, "MSSQL", "site", None) for i, (p, h, m, d) in enumerate(marks)
    ]
    df = spark.createDataFrame(rows, PUNCHES)
    one = sorted(tuple(r) for r in pairing.source_sessions(df.repartition(1), "MSSQL").collect())
    many = sorted(tuple(r) for r in pairing.source_sessions(df.repartition(5), "MSSQL").collect())
    assert one == many
    # Every entry yields one session; exits never outnumber the sessions that use them.
    assert all(r[4] is not None for r in one)
