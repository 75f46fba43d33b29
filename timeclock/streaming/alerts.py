"""Unmapped staged devices raised as punches stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclock.operators import identity
from timeclock.policy import DEFAULT, Policy
from timeclock.schemas import PUNCHES


def start_unmapped_alerts(
    spark: SparkSession,
    punch_dir: str,
    enrolments: DataFrame,
    employees: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    policy: Policy = DEFAULT,
    files_per_batch: int = 1,
    trigger: dict | None = None,
):
    """Streaming count, first and last punch per unmapped device; each batch's changed devices are appended.

    The static identity map is anti-joined to the stream before the
    stateful aggregation, so state holds only unmapped devices.
    """
    identity_map = identity.identity_from_enrolments(enrolments, employees, policy).select("person_id").distinct()
    stream = (
        spark.readStream.schema(PUNCHES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(punch_dir)
        .filter(F.col("data_source") == F.lit(policy.staged_source))
    )
    unmapped = stream.join(identity_map, "person_id", "left_anti")
    counts = unmapped.groupBy("data_source", "person_id").agg(
        F.count(F.lit(1)).alias("punch_count"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_alerts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The latest figures of every unmapped device."""
    stored = spark.read.parquet(sink_dir)
    newest = stored.groupBy("data_source", "person_id").agg(F.max("batch").alias("batch"))
    same = [stored[c].eqNullSafe(newest[c]) for c in ("data_source", "person_id", "batch")]
    return stored.join(newest, same, "left_semi").select(
        "data_source", "person_id", "punch_count", "first_ts", "last_ts"
    )
