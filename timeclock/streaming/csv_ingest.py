"""Stage exported punch files as they land in a folder, each file once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclock.operators.staging import punch_stage
from timeclock.policy import DEFAULT, Policy
from timeclock.schemas import RAW_PUNCH_CSV
from timeclock.sources.punch_csv import number_lines

# Ids are the batch id in the high bits and the line number within the batch
# below them; a batch of up to 2**36 lines keeps them unique.
LINE_BITS = 36


def start_csv_ingest(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    policy: Policy = DEFAULT,
    files_per_batch: int = 1,
    trigger: dict | None = None,
):
    """Start the ingest; returns the running ``StreamingQuery``.

    Each micro-batch reads new files with the fixed eleven-string schema,
    numbers their lines, stages them as file-source punches and writes them
    to ``sink_dir/batch=<id>``. A replayed batch overwrites its own folder.
    """
    lines = (
        spark.readStream.schema(RAW_PUNCH_CSV)
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(landing_dir)
    )

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(batch)
        base = F.lit(batch_id << LINE_BITS).cast("long")
        staged = punch_stage(numbered, "line_no", policy, id_base=base)
        staged.write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")

    return (
        lines.writeStream.foreachBatch(stage_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def ingested_punches(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Every punch staged so far."""
    from timeclock.schemas import PUNCHES

    return spark.read.schema(PUNCHES).parquet(sink_dir).select(*[f.name for f in PUNCHES.fields])
