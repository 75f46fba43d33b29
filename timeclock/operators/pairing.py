"""Punches to sessions.

The unit of pairing is one device person's local day in one source. All
windows of a pairing share the partitioning on (data_source, person_id,
day), so the whole chain (run collapse, leading-exit drop, per-direction
numbering and the k-th-entry/k-th-exit pairing) costs one exchange.

Order matters and follows the file systems' own rules: a run of equal
directions collapses to its last punch in arrival (id) order, while the
opening punch and the numbering use punch time, ties broken by id.

A group holding more punches than ``Policy.hot_group_rows`` would make one
window task; such groups are numbered from range positions instead, with
neighbours found by equi-joins on those unique positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeclock.functions import hours_between, is_blank, to_utc
from timeclock.operators.ordering import broadcast_if_small, hot_keys, join_group, split_groups, with_positions
from timeclock.policy import DEFAULT, Policy

GROUP = ["data_source", "person_id", "day"]


def with_day(punches: DataFrame) -> DataFrame:
    """Add ``day``: the calendar date of the (local) punch time."""
    return punches.withColumn("day", F.to_date("ts"))


def person_days(punches: DataFrame) -> DataFrame:
    """Distinct (data_source, person_id, local day) over all punches."""
    return punches.select("data_source", "person_id", F.to_date("ts").alias("day")).distinct()


def punch_hours_filter(punches: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Punches whose local hour lies in the accepted range; a NULL time is dropped."""
    return punches.filter(F.hour("ts").between(policy.first_punch_hour, policy.last_punch_hour))


def punch_error_filter(punches: DataFrame) -> DataFrame:
    """Punches with no error text (NULL, empty or only spaces)."""
    return punches.filter(is_blank("errors_desc"))


def _out_token(policy: Policy):
    return (
        F.when(F.col("data_source") == F.lit(policy.csv_source), F.lit(policy.csv_out_token))
        .when(F.col("data_source") == F.lit(policy.staged_source), F.lit(policy.staged_out_token))
    )


def _in_token(policy: Policy):
    return (
        F.when(F.col("data_source") == F.lit(policy.csv_source), F.lit(policy.csv_in_token))
        .when(F.col("data_source") == F.lit(policy.staged_source), F.lit(policy.staged_in_token))
    )


def _flags_by_windows(grouped: DataFrame, policy: Policy) -> DataFrame:
    by_id = Window.partitionBy(*GROUP).orderBy("id")
    by_time = Window.partitionBy(*GROUP).orderBy("ts", "id")
    direction = F.coalesce(F.col("direction"), F.lit(""))
    following = F.lead(direction).over(by_id)
    return grouped.withColumn("__collapsed", F.coalesce(following == direction, F.lit(False))).withColumn(
        "__leading_out",
        (F.row_number().over(by_time) == 1) & F.coalesce(F.col("direction") == _out_token(policy), F.lit(False)),
    )


def _neighbour(ordered: DataFrame, pos: str, step: int, cols: list[str], prefix: str) -> DataFrame:
    """Attach columns of the row ``step`` positions away, by an equi-join on the unique position."""
    other = ordered.select((F.col(pos) - F.lit(step)).alias(pos), *[F.col(c).alias(prefix + c) for c in cols])
    return ordered.join(other, pos, "left")


def _same_group(prefix: str):
    cond = F.lit(True)
    for c in GROUP:
        cond = cond & F.col(c).eqNullSafe(F.col(prefix + c))
    return cond


def _flags_by_ranges(grouped: DataFrame, policy: Policy) -> DataFrame:
    """The same flags as the windows, for groups too large for one task.

    Rows get consecutive positions in (group, id) and in (group, ts, id)
    order through range exchanges; the next and previous rows are then found
    by equi-joins on the unique positions, which spread evenly over tasks.
    """
    direction = F.coalesce(F.col("direction"), F.lit(""))
    by_id = with_positions(grouped.withColumn("__dir", direction), [*GROUP, "id"], "__pos_id")
    nxt = _neighbour(by_id, "__pos_id", 1, [*GROUP, "__dir"], "__n_")
    collapsed = _same_group("__n_") & (F.col("__n___dir") == F.col("__dir"))
    flagged = nxt.withColumn("__collapsed", F.coalesce(collapsed, F.lit(False))).select(
        *grouped.columns, "__collapsed"
    )
    by_time = with_positions(flagged, [*GROUP, "ts", "id"], "__pos_t")
    prev = _neighbour(by_time, "__pos_t", -1, GROUP, "__p_")
    first = ~F.coalesce(_same_group("__p_"), F.lit(False))
    leading_out = first & F.coalesce(F.col("direction") == _out_token(policy), F.lit(False))
    return prev.withColumn("__leading_out", leading_out).select(*grouped.columns, "__collapsed", "__leading_out")


def hot_groups(grouped: DataFrame, policy: Policy = DEFAULT) -> DataFrame | None:
    """Pairing groups with more than ``policy.hot_group_rows`` punches, or None when there are none."""
    return hot_keys(grouped, GROUP, policy.hot_group_rows)


def mark_kept(punches: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Add ``__collapsed`` and ``__leading_out`` flags over hour-filtered punches.

    ``__collapsed`` is true when the next punch of the group in id order has
    the same direction (NULL read as ''), so only the last punch of a run is
    kept. ``__leading_out`` is true for the group's first punch by (ts, id)
    when it is the source's exit token. Ordinary groups use windows on one
    shared partitioning; groups above the hot threshold use range positions.
    """
    normal, heavy = split_groups(with_day(punches), GROUP, policy.hot_group_rows)
    flagged = _flags_by_windows(normal, policy)
    return flagged if heavy is None else flagged.unionByName(_flags_by_ranges(heavy, policy))


def punch_run_collapse(punches: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Hour-filtered punches minus those followed, in id order, by the same direction."""
    return mark_kept(punches, policy).filter(~F.col("__collapsed")).select(*punches.columns)


def leading_out_drop(punches: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Hour-filtered punches minus a group's first punch when it is an exit."""
    return mark_kept(punches, policy).filter(~F.col("__leading_out")).select(*punches.columns)


def _number_by_windows(kept: DataFrame, side: str = "direction") -> DataFrame:
    order = Window.partitionBy(*GROUP, side).orderBy("ts", "id")
    return kept.withColumn("k", F.row_number().over(order).cast("long"))


def _number_by_ranges(kept: DataFrame, side: str = "direction") -> DataFrame:
    """k from consecutive positions in (group, side, ts, id) order minus each run's first position.

    The first positions form one row per hot group and side, a set bounded
    by the hot-group count, and are broadcast.
    """
    ordered = with_positions(kept, [*GROUP, side, "ts", "id"], "__pos_k")
    starts = ordered.groupBy(*GROUP, side).agg(F.min("__pos_k").alias("__start"))
    return (
        join_group(ordered, F.broadcast(starts), [*GROUP, side])
        .withColumn("k", (F.col("__pos_k") - F.col("__start") + F.lit(1)).cast("long"))
        .drop("__pos_k", "__start")
    )


def punch_pairing(punches: DataFrame, in_token: str, out_token: str, policy: Policy = DEFAULT) -> DataFrame:
    """Pair the k-th entry with the k-th exit of each group, in local time.

    ``punches`` are hour-filtered punches of one source. Entries and exits are
    numbered separately by (ts, id) among the punches kept by both the run
    collapse and the leading-exit drop. One row per entry; a spare entry stays
    open and a spare exit is dropped. For ordinary groups the pairing
    aggregates on (group, k), which the window partitioning already
    satisfies, so the chain costs one exchange.
    """
    normal, heavy = split_groups(with_day(punches), GROUP, policy.hot_group_rows)
    usable = F.col("direction").isin(in_token, out_token)

    def kept(flags: DataFrame) -> DataFrame:
        return flags.filter(~F.col("__collapsed") & ~F.col("__leading_out") & usable)

    numbered = _number_by_windows(kept(_flags_by_windows(normal, policy)))
    if heavy is not None:
        numbered = numbered.unionByName(_number_by_ranges(kept(_flags_by_ranges(heavy, policy))))
    is_in = F.col("direction") == F.lit(in_token)
    is_out = ~is_in
    sessions = numbered.groupBy(*GROUP, "k").agg(
        F.max(F.when(is_in, F.col("id"))).alias("in_id"),
        F.max(F.when(is_in, F.col("ts"))).alias("check_in"),
        F.max(F.when(is_in, F.col("facility"))).alias("facility"),
        F.max(F.when(is_out, F.col("id"))).alias("out_id"),
        F.max(F.when(is_out, F.col("ts"))).alias("check_out"),
    )
    return sessions.filter(F.col("in_id").isNotNull())


def _paired_outcomes(punches: DataFrame, policy: Policy) -> DataFrame:
    """Outcome and partner of hour-filtered punches of known sources."""
    lost = F.col("__collapsed") | F.col("__leading_out")
    end = F.when(~lost & (F.col("direction") == _in_token(policy)), F.lit("entry")).when(
        ~lost & (F.col("direction") == _out_token(policy)), F.lit("exit")
    )
    normal, heavy = split_groups(with_day(punches), GROUP, policy.hot_group_rows)
    numbered = _number_by_windows(_flags_by_windows(normal, policy).withColumn("__end", end), "__end")
    if heavy is not None:
        numbered = numbered.unionByName(_number_by_ranges(_flags_by_ranges(heavy, policy).withColumn("__end", end), "__end"))
    # At most one entry, one exit and one lost punch share a number.
    same_number = Window.partitionBy(*GROUP, "k")
    entry = F.max(F.when(F.col("__end") == "entry", F.col("id"))).over(same_number)
    leave = F.max(F.when(F.col("__end") == "exit", F.col("id"))).over(same_number)
    partner = F.when(F.col("__end") == "entry", leave).when(F.col("__end") == "exit", entry)
    outcome = (
        F.when(F.col("__collapsed"), F.lit("repeated_direction"))
        .when(F.col("__leading_out"), F.lit("leading_exit"))
        .when(F.col("__end").isNull(), F.lit("unknown_direction"))
        .when(F.col("partner_id").isNotNull(), F.lit("paired"))
        .when(F.col("__end") == "entry", F.lit("open_entry"))
        .otherwise(F.lit("surplus_exit"))
    )
    return numbered.withColumn("partner_id", partner).withColumn("outcome", outcome)


def punch_outcomes(punches: DataFrame, identity_map: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """What became of every punch, and the punch it is paired with.

    Punches of unknown sources, of devices mapped to nobody and outside the
    accepted hours are told apart first; the rest are flagged and paired as
    sessions are, each source with its own tokens.
    """
    devices = identity_map.select("data_source", "person_id", F.lit(True).alias("__mapped")).distinct()
    known = F.coalesce(F.col("data_source").isin(policy.csv_source, policy.staged_source), F.lit(False))
    timely = F.coalesce(F.hour("ts").between(policy.first_punch_hour, policy.last_punch_hour), F.lit(False))
    early = (
        F.when(~known, F.lit("unknown_source"))
        .when(F.col("__mapped").isNull(), F.lit("unmapped"))
        .when(~timely, F.lit("outside_hours"))
    )
    used = punches.select("id", "ts", "person_id", "direction", "data_source")
    looked_up = used.join(broadcast_if_small(devices, policy.broadcast_row_limit), ["data_source", "person_id"], "left")
    judged = looked_up.withColumn("outcome", early).drop("__mapped")
    set_aside = judged.filter(F.col("outcome").isNotNull()).withColumn("partner_id", F.lit(None).cast("long"))
    paired = _paired_outcomes(judged.filter(F.col("outcome").isNull()).drop("outcome"), policy)
    columns = ["id", "data_source", "person_id", "outcome", "partner_id"]
    return set_aside.select(*columns).unionByName(paired.select(*columns))


def sessions_to_utc(sessions: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Both ends shifted from local time to UTC; NULL stays NULL."""
    return sessions.withColumn("check_in", to_utc("check_in", policy)).withColumn(
        "check_out", to_utc("check_out", policy)
    )


def session_hours(sessions: DataFrame) -> DataFrame:
    """Worked hours from the local ends, exact and unrounded; NULL when open."""
    return sessions.withColumn("worked_hours", hours_between("check_in", "check_out"))


def source_sessions(punches: DataFrame, source: str, policy: Policy = DEFAULT) -> DataFrame:
    """Local sessions of one source's punches: hour filter, collapse, drop, pairing."""
    scoped = punch_hours_filter(punches.filter(F.col("data_source") == F.lit(source)), policy)
    return punch_pairing(scoped, policy.in_token(source), policy.out_token(source), policy)


def employee_sessions(
    sessions: DataFrame,
    identity_map: DataFrame,
    with_hours: bool,
    facility: str | None = None,
    policy: Policy = DEFAULT,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Fan local sessions out to their mapped employees and convert them to UTC.

    ``with_hours`` computes worked hours from the local ends before the shift;
    otherwise hours stay NULL. ``facility`` overrides the check-in punch's own.
    """
    from timeclock.operators.identity import punch_employee_resolve

    timed = session_hours(sessions) if with_hours else sessions.withColumn("worked_hours", F.lit(None).cast("double"))
    if facility is not None:
        timed = timed.withColumn("facility", F.lit(facility))
    fanned = punch_employee_resolve(timed, identity_map, policy)
    utc = sessions_to_utc(fanned, policy)
    return utc.select(
        F.col("in_id").alias("punch_id"),
        "employee_id",
        "check_in",
        "check_out",
        "worked_hours",
        "facility",
        *keep,
    )
