"""Helpers for operators that read texts as Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each slice hold about ``limit`` bytes at most (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.slice(start, stop - start)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, one after the other, and the offset of each text; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def add_columns(docs: DataFrame, text_col: str, new: str, compute: Callable[[pa.Array], list[pa.Array]],
                keep: list[str] | None = None) -> DataFrame:
    """Add the columns declared in ``new`` (a DDL string), computed slice by slice from the texts.

    ``keep`` names the columns returned beside them (default: all).  Columns of
    the input that are named like a new one are replaced.
    """
    added = T.StructType.fromDDL(new)
    taken = {name.lower() for name in added.names}
    kept = [f for f in docs.schema.fields if f.name.lower() not in taken and (keep is None or f.name in keep)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            columns = compute(batch.column(text_col))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *columns], [*names, *added.names])

    return docs.select(*dict.fromkeys([*names, text_col])).mapInArrow(run, T.StructType(kept + added.fields))
