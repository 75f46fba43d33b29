"""The stored identity map, refreshed source by source."""

from __future__ import annotations

from pyspark.sql import DataFrame

from timeclock.operators import identity
from timeclock.operators.staging import source_slice_replace
from timeclock.plans.store import materialize
from timeclock.policy import DEFAULT, Policy
from timeclock.sources.tables import Tables


def store_identities(tables: Tables, run_dir: str, slices: dict[str, DataFrame]) -> DataFrame:
    """Write the stored map with the rows of each source in ``slices`` replaced; other rows stay as they are."""
    refreshed = tables["identity_map"]
    for source, rows in slices.items():
        refreshed = source_slice_replace(refreshed, rows, source)
    return materialize(tables, run_dir, "identity_map", refreshed)


def refresh_identity_map(tables: Tables, run_dir: str, policy: Policy = DEFAULT) -> DataFrame:
    """The stored map with both door-reader systems mapped anew."""
    slices = {
        policy.csv_source: identity.identity_from_punches(tables["punches"], tables["employees"], policy),
        policy.staged_source: identity.identity_from_enrolments(tables["enrolments"], tables["employees"], policy),
    }
    return store_identities(tables, run_dir, slices)
