"""New table versions written below one run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from timeclock.sources.tables import Tables, read_path, table_path, write_table


def materialize(tables: Tables, run_dir: str, name: str, df: DataFrame, stage: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` of the run (or of one of its stages) and read it back.

    Reading back cuts the lineage: later steps start from the written files,
    which live in the shared folder and survive the loss of any executor.
    """
    folder = f"{run_dir}/{stage}" if stage else run_dir
    path = table_path(folder, name)
    write_table(df, path)
    return read_path(tables.spark, path, name)


def materialize_frame(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate frame of any schema and read it back."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
