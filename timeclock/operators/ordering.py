"""Order-preserving row numbers and size-checked broadcasts.

``with_positions`` numbers rows 1..n in a given order without a window over
the whole table: a range exchange spreads the rows (copies with equal keys
included, through a per-row tie-breaker) over many tasks, each task counts its
rows, and a table of one row per partition supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeclock.session import TASK_ROWS, ensure_checkpoint_dir

_TIE = "__tie"
_PART = "__part"
_MONO = "__mono"

# Hash buckets in which groups are counted when hot ones are looked for.
_BUCKETS = 16_384


def with_positions(df: DataFrame, order: list[str | Column], name: str, start: int = 1) -> DataFrame:
    """Add ``name``: a unique consecutive position (from ``start``) in ``order``.

    Rows equal in ``order`` receive distinct, adjacent positions. The ranged and
    sorted rows are checkpointed so that every later read sees the same
    partition layout, also after an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(c) if isinstance(c, str) else c for c in order] + [F.col(_TIE)]
    ranged = (
        df.withColumn(_TIE, F.monotonically_increasing_id())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MONO, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition: bounded by the partition count, so it is broadcast.
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"), F.min(_MONO).alias("__first"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col("__offset") + F.col(_MONO) - F.col("__first") + F.lit(start))
        .drop(_TIE, _PART, _MONO, "__first", "__offset")
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint only when the side holds at most ``max_rows`` rows.

    The count is one cheap job over a lookup-sized side. A larger side is
    left to a shuffle join, where adaptive execution splits skewed keys.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def join_group(df: DataFrame, other: DataFrame, group: list[str], how: str = "inner") -> DataFrame:
    """Join on equal ``group`` columns, where NULL equals NULL; they are taken from ``df``."""
    keys = {c: f"__key_{c}" for c in group}
    same = F.lit(True)
    for c, key in keys.items():
        same = same & F.col(c).eqNullSafe(F.col(key))
    return df.join(other.withColumnsRenamed(keys), same, how).drop(*keys.values())


def _bucket_of(group: list[str]) -> Column:
    return F.pmod(F.xxhash64(*group), F.lit(_BUCKETS)).cast("int")


def _bucket_rows(df: DataFrame, group: list[str]) -> dict[int, int]:
    """Rows per hash bucket of ``group``, which fold to few rows in each task."""
    sizes = df.groupBy(_bucket_of(group).alias("__bucket")).agg(F.count(F.lit(1)).alias("__n"))
    return {r["__bucket"]: r["__n"] for r in sizes.collect()}


def _hot_in_buckets(df: DataFrame, group: list[str], threshold: int, rows: dict[int, int]) -> DataFrame | None:
    spark = df.sparkSession
    full = [(bucket,) for bucket, n in rows.items() if n > threshold]
    if not full:
        return None
    ensure_checkpoint_dir(spark)
    suspects = df.withColumn("__bucket", _bucket_of(group)).join(
        F.broadcast(spark.createDataFrame(full, "__bucket int")), "__bucket", "left_semi"
    )
    counts = suspects.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"))
    hot = counts.filter(F.col("__n") > F.lit(threshold)).select(*group).checkpoint(eager=True)
    return None if hot.isEmpty() else F.broadcast(hot)


def hot_keys(df: DataFrame, group: list[str], threshold: int | None) -> DataFrame | None:
    """Keys of ``group`` holding more than ``threshold`` rows, or None when there are none.

    Rows are first counted per hash bucket of the key: a group is hot only if its
    bucket is. Keys are counted in hot buckets alone. Every hot key holds more than the threshold, so the hot set
    has at most total / threshold rows and is broadcast. NULL is a value like
    others here; ``join_group`` finds the rows of such keys.
    """
    return None if threshold is None else _hot_in_buckets(df, group, threshold, _bucket_rows(df, group))


def split_groups(df: DataFrame, group: list[str], threshold: int | None) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ordinary groups, and those of groups above ``threshold`` rows (None when there are none).

    Ordinary groups are dealt over so many tasks that each sorts about ``TASK_ROWS``
    rows, however large the table is. Without a threshold nothing is counted or dealt.
    """
    if threshold is None:
        return df, None
    rows = _bucket_rows(df, group)
    hot = _hot_in_buckets(df, group, threshold, rows)
    normal = df if hot is None else join_group(df, hot, group, "left_anti")
    tasks = -(-sum(rows.values()) // TASK_ROWS)
    # Adaptive execution may join other partitions until there is only one for each core.
    spark = df.sparkSession
    if tasks > min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))):
        normal = normal.repartition(tasks, *group)
    return normal, None if hot is None else join_group(df, hot, group, "left_semi")


def number_within(df: DataFrame, group: list[str], order: list, name: str, threshold: int | None) -> DataFrame:
    """Add ``name``: the 1-based row number within ``group`` in ``order`` (unique order assumed).

    Ordinary groups use a window; groups above ``threshold`` rows are numbered
    from range positions minus each group's first position, so no group is
    confined to one task.
    """
    normal, heavy = split_groups(df, group, threshold)
    window = Window.partitionBy(*group).orderBy(*order)
    normal = normal.withColumn(name, F.row_number().over(window).cast("long"))
    if heavy is None:
        return normal
    heavy = with_positions(heavy, [*group, *order], "__pos")
    starts = heavy.groupBy(*group).agg(F.min("__pos").alias("__start"))
    heavy = (
        join_group(heavy, F.broadcast(starts), group)
        .withColumn(name, (F.col("__pos") - F.col("__start") + F.lit(1)).cast("long"))
        .drop("__pos", "__start")
    )
    return normal.unionByName(heavy)


def next_within(
    df: DataFrame, group: list[str], seq: str, cols: list[str], prefix: str, threshold: int | None = None
) -> DataFrame:
    """Attach ``cols`` of the next row (``seq`` + 1) of the same group as ``prefix + col``.

    Ordinary groups use ``lead`` over the group partitioning. Groups above
    ``threshold`` rows pair each row with its successor by an equi-join on
    (group, seq); those keys are unique, so even the largest group spreads
    over all tasks.
    """
    window = Window.partitionBy(*group).orderBy(seq)

    def by_window(part: DataFrame) -> DataFrame:
        for c in cols:
            part = part.withColumn(prefix + c, F.lead(c).over(window))
        return part

    def by_join(part: DataFrame) -> DataFrame:
        following = part.select(
            *group, (F.col(seq) - F.lit(1)).alias(seq), *[F.col(c).alias(prefix + c) for c in cols]
        )
        return join_group(part, following, [*group, seq], "left")

    normal, heavy = split_groups(df, group, threshold)
    return by_window(normal) if heavy is None else by_window(normal).unionByName(by_join(heavy))


def number_and_next(
    df: DataFrame, group: list[str], order: list, name: str, cols: list[str], prefix: str, threshold: int | None
) -> DataFrame:
    """``number_within`` and ``next_within`` in one pass, with one hot-key check.

    Ordinary groups get the row number and the next row's ``cols`` from one
    window sort; hot groups get range positions and a successor join on the
    unique (group, number).
    """
    window = Window.partitionBy(*group).orderBy(*order)

    def by_window(part: DataFrame) -> DataFrame:
        part = part.withColumn(name, F.row_number().over(window).cast("long"))
        for c in cols:
            part = part.withColumn(prefix + c, F.lead(c).over(window))
        return part

    normal, heavy = split_groups(df, group, threshold)
    if heavy is None:
        return by_window(normal)
    heavy = with_positions(heavy, [*group, *order], "__pos")
    starts = heavy.groupBy(*group).agg(F.min("__pos").alias("__start"))
    heavy = (
        join_group(heavy, F.broadcast(starts), group)
        .withColumn(name, (F.col("__pos") - F.col("__start") + F.lit(1)).cast("long"))
        .drop("__pos", "__start")
    )
    following = heavy.select(*group, (F.col(name) - F.lit(1)).alias(name), *[F.col(c).alias(prefix + c) for c in cols])
    return by_window(normal).unionByName(join_group(heavy, following, [*group, name], "left"))


def latest_before(
    df: DataFrame, group: list[str], order: list[str], wanted: dict[str, tuple[Column, list[str]]], threshold: int | None
) -> DataFrame:
    """Attach, for each name in ``wanted``, values of the latest earlier row of the group that meets a condition.

    ``wanted`` maps the new column to the condition and the columns to take,
    which arrive as a struct, NULL where no earlier row qualifies. ``order`` must be
    unique within a group. Groups above ``threshold`` rows are cut into ranges
    of rows; the last qualifying row of each range is carried into the next ones.
    """

    def carried(name: str):
        condition, cols = wanted[name]
        return F.when(condition, F.struct(*cols))

    def by_window(part: DataFrame) -> DataFrame:
        earlier = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return part.select("*", *[F.last(carried(name), True).over(earlier).alias(name) for name in wanted])

    def by_ranges(part: DataFrame) -> DataFrame:
        key = F.struct(*group)
        placed = with_positions(part.withColumn("__key", key), [*group, *order], "__pos")
        # Rows of one range are neighbours; a range holds at most ``threshold`` of them.
        ranged = placed.withColumn("__range", F.floor(F.col("__pos") / F.lit(threshold + 1)))
        tagged = {name: F.when(carried(name).isNotNull(), F.struct("__key", carried(name).alias("row"))) for name in wanted}
        earlier = Window.partitionBy("__range").orderBy("__pos").rowsBetween(Window.unboundedPreceding, -1)
        # One row per range.
        ends = ranged.groupBy("__range").agg(*[F.max_by(tag, F.when(tag.isNotNull(), F.col("__pos"))).alias(name) for name, tag in tagged.items()])
        before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
        carry = ends.select("__range", *[F.last(name, True).over(before).alias(f"__carry_{name}") for name in wanted])
        inner = ranged.select("*", *[F.last(tag, True).over(earlier).alias(name) for name, tag in tagged.items()])
        joined = inner.join(carry, "__range")
        found = {name: F.coalesce(name, f"__carry_{name}") for name in wanted}
        return joined.select(*df.columns, *[F.when(f["__key"].eqNullSafe(F.col("__key")), f["row"]).alias(name) for name, f in found.items()])

    normal, heavy = split_groups(df, group, threshold)
    return by_window(normal) if heavy is None else by_window(normal).unionByName(by_ranges(heavy))
