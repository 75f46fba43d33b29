"""Employee records merged in every table that names them."""

from __future__ import annotations

from pyspark.sql import functions as F

from timeclock.operators import corrections
from timeclock.operators.ordering import broadcast_if_small
from timeclock.plans.store import materialize, materialize_frame
from timeclock.policy import DEFAULT, Policy
from timeclock.sources.tables import Tables


def merge_employees(tables: Tables, run_dir: str, policy: Policy = DEFAULT) -> Tables:
    """The tables with one record per employee code in attendance, leaves and the identity map.

    Records that are merged into another stay in ``employees``, but inactive.
    """
    records = materialize_frame(corrections.merged_records(tables["employees"]), f"{run_dir}/stage/merged.parquet")
    records = broadcast_if_small(records, policy.broadcast_row_limit)
    former = records.filter("employee_id <> survivor").select(F.col("employee_id").alias("id"), F.lit(False).alias("__active"))
    employees = tables["employees"].join(former, "id", "left").withColumn("active", F.coalesce("__active", "active"))
    changed = {
        "employees": employees.select(*tables["employees"].columns),
        "leaves": corrections.renamed_employees(tables["leaves"], records),
        "identity_map": corrections.renamed_employees(tables["identity_map"], records),
        "attendance": corrections.merge_attendance(tables["attendance"], records),
    }
    return tables.with_tables(**{name: materialize(tables, run_dir, name, df) for name, df in changed.items()})
