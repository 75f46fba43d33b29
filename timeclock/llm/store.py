"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from timeclock.session import new_run_dir

# Shuffle files of a finished write are not needed again: its result is read from storage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared folder and return it as read back.

    This cuts the lineage: later jobs read the files, whatever executors are
    lost meanwhile. The shuffle files behind the write are released with it.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
