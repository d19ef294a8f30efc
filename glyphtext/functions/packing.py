"""Arrays of numbers kept as bytes.

Fits pass over the same rows many times. Python tasks get a column of bytes by
one copy per row, where an array column is converted number by number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def as_bytes(numbers: Column, kind: str) -> Column:
    """An array column as bytes of the numpy type ``kind``; a null array has none."""
    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = np.ascontiguousarray(batch.flatten().to_numpy(zero_copy_only=False), kind)
            ends = np.cumsum([0, *batch.value_lengths().fill_null(0).to_numpy()]) * values.itemsize
            yield pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])

    return packed(numbers)


def from_bytes(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of an Arrow column made by :func:`as_bytes`, one row after the other, and how many each row has."""
    _, ends, data = column.cast(pa.binary()).buffers()
    size = np.dtype(kind).itemsize
    ends = np.frombuffer(ends, np.int32, len(column) + 1, column.offset * 4) if len(column) else np.zeros(1, np.int32)
    count = int(ends[-1] - ends[0]) // size
    return np.frombuffer(data, kind, count, int(ends[0])) if count else np.empty(0, kind), np.diff(ends) // size
