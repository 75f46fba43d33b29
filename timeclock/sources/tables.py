"""Parquet tables of the engine, read with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from timeclock.schemas import TABLES
from timeclock.session import deal_shuffles


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table, projecting and casting to its declared schema.

    Columns the schema does not declare are dropped; a declared column the
    file lacks fails the read.
    """
    schema = TABLES[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    if name in GROWING:
        deal_shuffles(spark, df.count())
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Tables that grow every day; shuffles are dealt over tasks by their size.
GROWING = {"raw_punches", "punches", "attendance"}

# Tables a folder may lack; they start empty.
OPTIONAL = {"identity_map"}


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table written by a job, with the declared schema of ``name``."""
    schema = TABLES[name]
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Named tables of one directory, each read on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            try:
                self._frames[name] = read_table(self.spark, self.tables_dir, name)
            except AnalysisException as error:
                if name not in OPTIONAL or error.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._frames[name] = self.spark.createDataFrame([], TABLES[name])
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.tables_dir, merged)


def write_table(df: DataFrame, path: str) -> None:
    """Write a table to a new path; an existing path is an error, so no run overwrites another."""
    df.write.mode("errorifexists").parquet(path)
