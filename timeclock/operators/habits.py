"""What employees usually do, and what departs from it.

Times are whole microseconds until the end, so ties and limits are exact.
An employee has at most one row per date in each of these, which bounds every
window and array by the length of the calendar.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeclock.functions import micros_of_day, to_local, to_utc
from timeclock.functions.clock import MICROS_PER_HOUR, MICROS_PER_MINUTE
from timeclock.operators.ordering import number_and_next
from timeclock.operators.reports import is_punched
from timeclock.policy import DEFAULT, Policy


def estimated_exits(attendance: DataFrame, site_weight: int = 10, policy: Policy = DEFAULT) -> DataFrame:
    """A likely exit for each open session, from when the employee and the site usually leave.

    The hour of the exit counts from local midnight of the check-in's date. The employee's
    mean is drawn towards that of the site as if ``site_weight`` of their exits had been at
    the site's mean, so employees with few exits follow the site. No estimate lies
    after the employee's next check-in; one not after the own check-in is NULL.
    """
    punched = attendance.filter(is_punched(policy)).select("employee_id", "check_in", "check_out", "facility")
    midnight = F.to_date(to_local("check_in", policy)).cast("timestamp_ntz")
    exits = punched.filter(F.col("check_out") > F.col("check_in")).select(
        "employee_id", "facility", F.timestamp_diff("MICROSECOND", midnight, to_local("check_out", policy)).alias("exit")
    )
    # Both means come from the same sums per employee and site.
    sums = exits.groupBy("employee_id", "facility").agg(F.sum("exit").alias("exit"), F.count("*").alias("n"))
    own = sums.groupBy("employee_id").agg(F.sum("exit").alias("own_exit"), F.sum("n").alias("own_n"))
    site = sums.groupBy(F.col("facility").alias("site")).agg((F.sum("exit") / F.sum("n")).alias("site_exit"))

    times = punched.groupBy("employee_id", "check_in").agg(F.collect_set(F.when(F.col("check_out").isNull(), F.struct("facility"))).alias("open"))
    times = number_and_next(times, ["employee_id"], ["check_in"], "n", ["check_in"], "next_", policy.hot_group_rows)
    rows = times.select("employee_id", "check_in", "next_check_in", F.explode("open").alias("open")).select("*", "open.facility").drop("open")
    rows = rows.join(own, "employee_id", "left").join(site, F.col("facility").eqNullSafe(F.col("site")), "left")
    both = (F.col("own_exit") + site_weight * F.col("site_exit")) / (F.col("own_n") + site_weight)
    hour = F.coalesce(both, F.col("own_exit") / F.col("own_n"), F.col("site_exit")) / F.lit(MICROS_PER_HOUR)
    guess = to_utc(F.timestamp_add("SECOND", F.round(F.col("exit_hour") * 3600).cast("long"), midnight), policy)
    return rows.withColumn("exit_hour", hour).select(
        "employee_id", "check_in", "facility", "exit_hour",
        F.when(guess > F.col("check_in"), F.least(guess, "next_check_in")).alias("estimated_out"),
    )


def _middle_two(values: Column) -> Column:
    """Twice the median of an array of whole numbers."""
    ordered, size = F.array_sort(values), F.size(values)
    return F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))


def unusual_days(sessions: DataFrame, days: int = 28, least: int = 10, spreads: int = 5, policy: Policy = DEFAULT) -> DataFrame:
    """Days whose hours differ from the usual ones by more than ``spreads`` times their usual spread.

    What is usual comes from the employee's worked days among the ``days`` dates
    before, if there are ``least``: the median of their hours, and as spread the median
    distance from it. Unusual days count for later ones.
    """
    worked = F.timestamp_diff("MICROSECOND", F.col("check_in"), F.col("check_out"))
    daily = (
        sessions.filter("check_out is not null")
        .groupBy("employee_id", F.to_date(to_local("check_in", policy)).alias("day"))
        .agg(F.sum(worked).alias("worked"))
    )
    before = Window.partitionBy("employee_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    past = daily.withColumn("past", F.collect_list("worked").over(before)).filter(F.size("past") >= least)
    usual = past.withColumn("usual", _middle_two(F.col("past")))
    # Twice the hours less twice the median is whole, and so is four times the spread.
    spread = usual.withColumn("spread", _middle_two(F.transform("past", lambda h: F.abs(2 * h - F.col("usual")))))
    unusual = 2 * F.abs(2 * F.col("worked") - F.col("usual")) > spreads * F.col("spread")
    return spread.filter(unusual).select(
        "employee_id", "day",
        (F.col("worked") / MICROS_PER_HOUR).alias("hours"),
        (F.col("usual") / (2 * MICROS_PER_HOUR)).alias("usual_hours"),
        (F.col("spread") / (4 * MICROS_PER_HOUR)).alias("spread"),
    )


def distances_from_median(values: list[int]) -> list[int]:
    """For each number of first values, the sum of their distances from their median."""
    low, high, below, above, sums = [], [], 0, 0, []
    for value in values:
        moved = -heapq.heappushpop(low, -value)
        below += value - moved
        heapq.heappush(high, moved)
        above += moved
        if len(high) > len(low):
            moved = heapq.heappop(high)
            heapq.heappush(low, -moved)
            below, above = below + moved, above - moved
        middle = -low[0] if len(low) > len(high) else 0
        sums.append(above - below + middle)
    return sums


def best_split(values: list[int], least: int) -> int | None:
    """Where to cut ``values`` so that both parts lie closest to their medians; None if they are too few."""
    if len(values) < 2 * least:
        return None
    before, after = distances_from_median(values), distances_from_median(values[::-1])
    return min(range(least, len(values) - least + 1), key=lambda cut: before[cut - 1] + after[len(values) - cut - 1])


def arrival_shift_points(sessions: DataFrame, least: int = 10, minutes: int = 30, policy: Policy = DEFAULT) -> DataFrame:
    """The date from which an employee usually arrives at another time, if it changed by ``minutes`` or more.

    The first arrivals of all dates are cut once, into parts of ``least`` days or more, where the
    distances of all arrivals from the median of their part are smallest; of equal
    cuts the earliest counts.
    """
    local = to_local("check_in", policy)
    first = sessions.groupBy("employee_id", F.to_date(local).alias("day")).agg(F.min(micros_of_day(local)).alias("arrival"))
    dated = F.array_sort(F.collect_list(F.struct("day", "arrival")))
    people = first.groupBy("employee_id").agg(dated.alias("dated"))
    people = people.filter(F.size("dated") >= 2 * least).select("employee_id", F.col("dated.day").alias("days"), F.col("dated.arrival").alias("arrivals"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for employee, days, arrivals in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                cut = best_split(arrivals, least)
                before, after = (float(np.median(part)) / MICROS_PER_MINUTE for part in (arrivals[:cut], arrivals[cut:]))
                if abs(after - before) >= minutes:
                    found.append((employee, days[cut], before, after))
            columns = list(zip(*found, strict=True)) if found else [[]] * 4
            types = [pa.int64(), pa.date32(), pa.float64(), pa.float64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["employee_id", "changed_on", "minutes_before", "minutes_after"])

    return people.mapInArrow(split, "employee_id long, changed_on date, minutes_before double, minutes_after double")
