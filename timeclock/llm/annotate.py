"""Add what is computed from each row's text as one column, without moving any row."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has the name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def annotate(
    df: DataFrame, compute: Callable[[pa.Array], list[pa.Array]], fields: T.StructType, name: str, column: str = "text"
) -> DataFrame:
    """``df`` with a struct column ``name`` of ``fields``, computed batch by batch from ``column``.

    ``compute`` gets the values of one Arrow batch and returns an array for
    each field. An existing column ``name`` is replaced.
    """
    others = [c for c in df.columns if c.lower() != name.lower()]
    kept = df.select([df[c] for c in dict.fromkeys([*others, column])])
    schema = T.StructType([kept.schema[c] for c in others] + [T.StructField(name, fields)])
    names = fields.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.StructArray.from_arrays(compute(batch.column(batch.schema.get_field_index(column))), names)
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in others]
            yield pa.RecordBatch.from_arrays([*arrays, found], [*others, name])

    return kept.mapInArrow(run, schema)
