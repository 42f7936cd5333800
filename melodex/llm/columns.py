"""Add columns that numpy computes from the texts of whole Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from melodex.llm.bytes import SLICE_BYTES, slices


def add_columns(frame: DataFrame, text_column: str, fields: str, compute: Callable[[pa.RecordBatch], list[pa.Array]],
                slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Append the columns that `compute` returns for each run of rows; `fields` declares them.

    Columns of the frame with the name of a new one, in any case, are replaced.
    """
    new = StructType.fromDDL(fields)
    names = {f.name.lower() for f in new}
    kept = [f for f in frame.schema if f.name.lower() not in names]
    keep = [k for k, f in enumerate(frame.schema) if f.name.lower() not in names]
    out_names = [f.name for f in kept] + [f.name for f in new]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, text_column, slice_bytes):
            yield pa.RecordBatch.from_arrays([*(rows.column(k) for k in keep), *compute(rows)], out_names)

    return frame.mapInArrow(run, StructType([*kept, *new]))


def lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    """A list column from its values in row order and each row's number of them."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), values)
