"""Arrow batches in and out of tasks, shared by the operators that work on whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text that a task works on at a time; a longer text is taken alone.
PIECE_BYTES = 2 << 20


def with_column(df: DataFrame, source: str, into: str, kind: T.DataType, column: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``df`` with column ``into`` made from column ``source``, piece by piece."""
    kept = [f for f in df.schema.fields if f.name != into]
    names = [f.name for f in kept]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, source):
                made = column(piece.column(source))
                yield pa.RecordBatch.from_arrays([piece.column(n) for n in names] + [made], names=[*names, into])

    return df.mapInArrow(rows, T.StructType([*kept, T.StructField(into, kind)]))


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES, most_rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """Runs of at most ``most_rows`` rows whose texts (or lists) hold about ``limit`` bytes (or
    entries) together."""
    values = batch.column(column)
    if batch.num_rows == 0:
        return
    measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    total = np.cumsum(pc.fill_null(measure(values), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start, before = 0, 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
        end = min(end, start + (most_rows or batch.num_rows))
        yield batch.slice(start, end - start)
        start, before = end, int(total[end - 1])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts on end, and where each begins (one entry more than texts)."""
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]
