"""Employee codes close to an enrolled name that matches none.

Two short codes at most two edits apart become equal when up to two letters are
left out of each, so codes meet by what is left and only those pairs are
measured. Long codes would leave too much; of their thirds at least one
is unchanged, and they meet by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeclock.functions import norm_code
from timeclock.operators.identity import enrolment_rejects
from timeclock.operators.ordering import broadcast_if_small
from timeclock.policy import DEFAULT, Policy

MOST_EDITS = 2
#: Codes of up to so many letters are compared by what is left of them.
SHORT = 24


def _one_less(code: Column) -> Column:
    """The code without its 1st, 2nd, ... letter."""
    places = F.sequence(F.lit(1), F.length(code))
    return F.when(
        F.length(code) > 0,
        F.transform(places, lambda i: F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.length(code)))),
    ).otherwise(F.array().cast("array<string>"))


def _short_keys(code: Column, edits: int) -> Column:
    """The code and what remains when up to ``edits`` letters are left out."""
    keys = last = F.array(code)
    for _ in range(edits):
        last = F.array_distinct(F.flatten(F.transform(last, _one_less)))
        keys = F.concat(keys, last)
    return F.array_distinct(keys)


def _third(code: Column, length: Column, which: str, shift: int = 0) -> Column:
    """A key from one third of a code of ``length`` letters, as found in ``code``, where edits may have moved the middle."""
    size = F.floor(length / 3).cast("int")
    part = {
        "head": F.substring(code, F.lit(1), size),
        "middle": F.substring(code, size + 1 + shift, size),
        "tail": F.right(code, length - 2 * size),
    }[which]
    return F.concat_ws("|", length, F.lit(which), part)


def _long_keys(code: Column) -> Column:
    return F.array(*[_third(code, F.length(code), which) for which in ("head", "middle", "tail")])


def _long_probes(code: Column, edits: int) -> Column:
    """Every key by which a long code up to ``edits`` away can meet ``code``."""
    keys = []
    for longer in range(-edits, edits + 1):
        length = F.length(code) + longer
        thirds = [_third(code, length, "head"), _third(code, length, "tail")]
        thirds += [_third(code, length, "middle", shift) for shift in range(-edits, edits + 1)]
        keys += [F.when(length > SHORT, key) for key in thirds]
    return F.array_distinct(F.array_compact(F.array(*keys)))


def _close_codes(wanted: DataFrame, known: DataFrame, edits: int, policy: Policy) -> DataFrame:
    """Pairs of a ``wanted`` and a ``known`` code exactly ``edits`` apart."""
    code, other = F.col("wanted"), F.col("known")
    none = F.array().cast("array<string>")
    probes = F.concat(
        F.when(F.length(code) <= SHORT + edits, _short_keys(code, edits)).otherwise(none),
        F.when(F.length(code) > SHORT - edits, _long_probes(code, edits)).otherwise(none),
    )
    keys = F.when(F.length(other) <= SHORT, _short_keys(other, edits)).otherwise(_long_keys(other))
    probes = broadcast_if_small(wanted.select("wanted", F.explode(probes).alias("key")), policy.broadcast_row_limit)
    pairs = known.select("known", F.explode(keys).alias("key")).join(probes, "key")
    near = pairs.filter(F.levenshtein("wanted", "known", edits) == edits)
    return near.select("wanted", "known", F.lit(edits).cast("long").alias("distance")).distinct()


def enrolment_suggestions(
    enrolments: DataFrame, employees: DataFrame, identity_map: DataFrame, policy: Policy = DEFAULT
) -> DataFrame:
    """The active employees with the closest code for each enrolment that matches none.

    Codes are compared normalised, and only those one or two edits away count; an exchange
    of neighbouring letters is two. All employees at the smallest distance
    are listed. ``enrolled`` tells whether ``identity_map`` has a device of the employee.

    Codes one edit away are looked for first; only what has none goes on to two.
    """
    rejects = enrolment_rejects(enrolments, employees).filter(F.col("reason") != "blank").withColumn("wanted", norm_code("emp_name"))
    active = employees.filter(F.col("active") == F.lit(True)).select(
        F.col("id").alias("employee_id"), F.col("emp_id").alias("employee_code"), norm_code("emp_id").alias("known")
    )
    codes = active.select("known").filter("known <> ''").distinct()
    left, found = rejects.select("wanted").distinct(), None
    for edits in range(1, MOST_EDITS + 1):
        close = _close_codes(left, codes, edits, policy)
        found = close if found is None else found.unionByName(close)
        left = left.join(close.select("wanted").distinct(), "wanted", "left_anti")
    mapped = identity_map.select("employee_id").distinct().withColumn("__mapped", F.lit(True))
    return (
        rejects.join(found, "wanted")
        .join(active, "known")
        .join(mapped, "employee_id", "left")
        .select(
            "emp_seq_id", "emp_name", "reason", "employee_id", "employee_code", "distance",
            F.col("__mapped").isNotNull().alias("enrolled"),
        )
    )
