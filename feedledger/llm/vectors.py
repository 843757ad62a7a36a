"""Tables of embedding vectors: which rows can take part, and vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector has components, none of them null, NaN or infinite."""
    def odd(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, odd), F.lit(False))


def comparable(rows: DataFrame, vector: str = "embedding", row_id: str = "vec_id") -> DataFrame:
    """Rows with an id and a finite vector as long as that of the smallest id; vectors of other
    lengths cannot be compared with it and are left out."""
    finite = rows.where(F.col(row_id).isNotNull() & is_finite(vector))
    length = finite.agg(F.min_by(F.size(vector), row_id)).first()[0]
    return finite.where(F.size(vector) == (length or 0))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)
