"""Reports and audits against plain Python over small made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from timeclock.operators import identity, reports
from timeclock.schemas import ATTENDANCE, EMPLOYEES, ENROLMENTS, IDENTITY_MAP

LOCAL = dt.timedelta(minutes=330)
CREDITS = ("PUBLIC_HOLIDAY", "LEAVE")


def attendance_rows():
    rng, rows = random.Random(1), []
    for _ in range(220):
        start = dt.datetime(2024, rng.randrange(1, 3), rng.randrange(1, 12), rng.randrange(24), rng.choice([0, 20, 45]))
        end = None if rng.random() < 0.2 else start + dt.timedelta(minutes=rng.choice([-30, 0, 45, 240, 480, 1500]))
        site = rng.choice(["North", "South", None, *CREDITS])
        rows.append((rng.randrange(4), start, end, rng.choice([None, 0.5, 4.0, 8.0]), None, rng.choice(["Diwali", "Holi"]), site))
    return rows + rows[:25]


ROWS = attendance_rows()


@pytest.fixture(scope="module")
def attendance(spark):
    return spark.createDataFrame(ROWS, ATTENDANCE)


def same(df, want):
    got = [tuple(r) for r in df.collect()]
    assert Counter(got) == Counter(tuple(r) for r in want) and got


def grouped(key, rows=ROWS):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups.items()


def punched(rows):
    return [r for r in rows if r[6] not in CREDITS]


def hours(rows):
    known = [r[3] for r in rows if r[3] is not None]
    return sum(known) if known else None


def local_day(r):
    return (r[1] + LOCAL).date()


def test_daily_muster(attendance):
    want = []
    for (e, day), rows in grouped(lambda r: (r[0], local_day(r)), punched(ROWS)):
        exits = [r[2] for r in rows if r[2]]
        want.append((e, day, min(r[1] for r in rows) + LOCAL, max(exits) + LOCAL if exits else None, len(rows), hours(rows)))
    same(reports.daily_muster(attendance), want)


def test_weekly_worked_hours(attendance):
    monday = lambda r: local_day(r) - dt.timedelta(days=local_day(r).weekday())
    credited = lambda rows: [r for r in rows if r[6] in CREDITS]
    same(
        reports.weekly_worked_hours(attendance),
        [(*k, hours(punched(rows)) or 0.0, hours(credited(rows)) or 0.0) for k, rows in grouped(lambda r: (r[0], monday(r)))],
    )


def test_monthly_hours_by_facility(attendance):
    same(
        reports.monthly_hours_by_facility(attendance),
        [(*k, len(rows), len({r[0] for r in rows}), hours(rows)) for k, rows in grouped(lambda r: (r[6], local_day(r).replace(day=1)))],
    )


def test_late_early_margins(attendance):
    minute = lambda t: (t + LOCAL).hour * 60 + (t + LOCAL).minute
    want = []
    for key, rows in grouped(lambda r: (r[0], r[1].date()), punched(ROWS)):
        late = minute(min(r[1] for r in rows)) - 600
        exits = [r[2] for r in rows if r[2]]
        early = 1140 - minute(max(exits)) if exits else 0
        want.append((*key, float(late) if late > 0 else None, float(early) if early > 0 else None))
    same(reports.late_early_margins(attendance), want)


def test_hourly_occupancy(attendance):
    people = defaultdict(set)
    for r in punched(ROWS):
        if r[6] and r[2] and r[1] < r[2]:
            hour = (r[1] + LOCAL).replace(minute=0)
            while hour < r[2] + LOCAL:
                people[r[6], hour].add(r[0])
                hour += dt.timedelta(hours=1)
    same(reports.hourly_occupancy(attendance), [(*k, len(v)) for k, v in people.items()])


def test_days_with_leave_or_a_holiday_and_work(attendance):
    overlap, conflicts = [], []
    for key, rows in grouped(lambda r: (r[0], r[1].date())):
        leave, holiday = ([r for r in rows if r[6] == kind] for kind in ("LEAVE", "PUBLIC_HOLIDAY"))
        work = punched(rows)
        if leave and work:
            overlap.append((*key, hours(leave), hours(work)))
        if holiday and work:
            conflicts.append((*key, min(r[5] for r in holiday), len(work), hours(work)))
    same(reports.leave_work_overlap(attendance), overlap)
    same(reports.holiday_work_conflicts(attendance), conflicts)


def test_anomalies_and_repeated_keys(attendance):
    kind = lambda r: "open" if not r[2] else "negative" if r[2] < r[1] else "zero" if r[2] == r[1] else None
    same(reports.session_anomalies(attendance), [(*r[:3], r[6], kind(r)) for r in punched(ROWS) if kind(r)])
    same(reports.attendance_key_duplicates(attendance), [(*k, n) for k, n in Counter(r[:3] for r in ROWS).items() if n > 1])


def test_absent_days(spark, attendance):
    first, last = dt.date(2024, 1, 1), dt.date(2024, 1, 31)
    holidays = {local_day(r) for r in ROWS if r[6] == "PUBLIC_HOLIDAY"}
    days = [d for d in (first + dt.timedelta(days=n) for n in range(31)) if d.weekday() < 5 and d not in holidays]
    present = {(r[0], local_day(r)) for r in ROWS}
    employees = spark.createDataFrame([(e, str(e), "n", e != 2, e) for e in range(6)], EMPLOYEES)
    same(reports.absent_days(employees, attendance, first, last), [(e, d) for e in (0, 1, 3, 4, 5) for d in days if (e, d) not in present])


def test_identity_audits(spark):
    links = [(1, 5, "A", "x"), (1, 4, "A", "x"), (1, 4, "A", "x"), (1, 6, "B", "x"), (2, 4, "A", None), (2, 4, "A", "y")]
    same(identity.identity_conflicts(spark.createDataFrame(links, IDENTITY_MAP)).selectExpr("data_source", "person_id", "employee_count", "concat_ws(',', employee_ids)"), [("A", 1, 2, "4,5")])
    codes = [(1, "k 1", True), (2, "K1", False), (3, "K1 ", None), (4, "K2", True), (5, "", True), (6, " ", True), (7, None, True), (8, "K3", False)]
    employees = spark.createDataFrame([(i, c, "n", on, i) for i, c, on in codes], EMPLOYEES)
    same(identity.employee_code_collisions(employees), [("K1", 3, 1)])
    names = [(1, "k1"), (1, "k1"), (2, "K 3"), (3, None), (3, "  "), (4, "K9"), (4, "K9"), (5, "K\t1")]
    same(
        identity.enrolment_rejects(spark.createDataFrame(names, ENROLMENTS), employees),
        [(2, "K 3", "inactive"), (3, None, "blank"), (3, "  ", "blank"), (4, "K9", "no_match"), (5, "K\t1", "no_match")],
    )
