"""Exported lines to typed staged punches, and checks of the raw and staged rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeclock.policy import DEFAULT, Policy
from timeclock.schemas import PUNCHES, RAW_PUNCH_FIELDS


def punch_stage(raw: DataFrame, order_col: str, policy: Policy = DEFAULT, id_base: Column | None = None) -> DataFrame:
    """Typed punches of the file source from raw lines.

    ``order_col`` is a unique, line-ordered number and becomes ``id``, plus
    ``id_base`` when given (a scalar, such as the highest id already staged).
    Lines without a pid are dropped.
    With ANSI casts a non-NULL datetime or pid that does not convert fails the
    job, so a bad file never half-loads. The code typed on the reader
    (``first_name``) is the employee code.
    """
    staged = raw.filter(F.col("pid").isNotNull())
    ident = F.col(order_col).cast("long")
    if id_base is not None:
        ident = ident + id_base
    # The guards fail the job on a value that does not convert, also in a
    # session that runs without ANSI casts.
    parsed = F.to_timestamp_ntz(F.col("datetime"), F.lit(policy.csv_datetime_format))
    ts = F.when(
        F.col("datetime").isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("punch datetime does not convert: "), F.col("datetime"))),
    ).otherwise(parsed)
    person = F.col("pid").try_cast("long")
    person = F.when(
        person.isNull(), F.raise_error(F.concat(F.lit("punch device id does not convert: "), F.col("pid")))
    ).otherwise(person)
    out = staged.select(
        ident.alias("id"),
        ts.alias("ts"),
        person.alias("person_id"),
        F.col("first_name").alias("emp_code"),
        F.col("io_status").alias("direction"),
        F.lit(policy.csv_source).alias("data_source"),
        F.lit(policy.csv_facility).alias("facility"),
        F.lit(None).cast("string").alias("errors_desc"),
    )
    return out.select([F.col(f.name).cast(f.dataType) for f in PUNCHES.fields])


def next_id_base(punches: DataFrame) -> Column:
    """Scalar subquery: the highest id present, 0 when there is none."""
    return punches.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("id_base")).scalar()


def source_slice_replace(table: DataFrame, rows: DataFrame, source: str) -> DataFrame:
    """Every row of other sources (NULL included), then the new rows of ``source``."""
    kept = table.filter(~F.col("data_source").eqNullSafe(F.lit(source)))
    return kept.unionByName(rows)


def punch_resends(punches: DataFrame) -> DataFrame:
    """Groups of two or more punches equal in source, person, time and direction.

    Map-side partial aggregation folds the copies before the shuffle, so even a
    group holding a large share of all rows costs one small partial row per task.
    """
    keys = ["data_source", "person_id", "ts", "direction"]
    return (
        punches.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .filter(F.col("copies") >= 2)
    )


def raw_punch_quarantine(raw: DataFrame, order_col: str, policy: Policy = DEFAULT) -> DataFrame:
    """Every raw line with the first reason it cannot be staged or paired, NULL when clean.

    Reasons in order: no_pid, bad_pid (not only ASCII digits), bad_datetime
    (NULL, or not a valid ``yyyy-MM-dd HH:mm:ss``), unknown_direction, repeat
    (an earlier line has equal values in every column). Copies are equal in
    every column, so any one of them can be the first: each line gets a
    per-row tag from its scan position, one aggregate finds the lowest tag of
    every group of copies, and a join on that unique tag marks the first
    copies. No group of copies is ever gathered into one task. ``raw`` must be
    a plain scan so that both reads assign the same tags.
    """
    cols = [order_col, *RAW_PUNCH_FIELDS]
    tagged = raw.withColumn("__tag", F.monotonically_increasing_id())
    first_tags = tagged.groupBy(*cols).agg(F.min("__tag").alias("__tag")).select("__tag", F.lit(True).alias("__first"))
    parsed = F.try_to_timestamp(F.col("datetime"), F.lit(policy.csv_datetime_format))
    # The layout check keeps the parse strict: a lenient parse of a shorter
    # field does not count as the file's layout.
    strict_layout = F.col("datetime").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    reason = (
        F.when(F.col("pid").isNull(), F.lit("no_pid"))
        .when(~F.col("pid").rlike(r"\A[0-9]+\z"), F.lit("bad_pid"))
        .when(F.col("datetime").isNull() | ~strict_layout | parsed.isNull(), F.lit("bad_datetime"))
        .when(
            ~F.coalesce(F.col("io_status").isin(policy.csv_in_token, policy.csv_out_token), F.lit(False)),
            F.lit("unknown_direction"),
        )
        .when(F.col("__first").isNull(), F.lit("repeat"))
    )
    return tagged.join(first_tags, "__tag", "left").select(*cols, reason.alias("reason"))
