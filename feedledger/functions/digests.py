"""NULL-safe, engine-portable content digests.

Each value is written as ``N`` when NULL, otherwise as ``<character count>:<text>``; the
pieces are concatenated and hashed with MD5 (lower-case hex).  The length prefix makes the
encoding unambiguous, so ``('a', NULL)`` and ``(NULL, 'a')`` or NULL and an empty list never
collide the way a NULL-skipping hash would.  Text forms: integers in decimal, timestamps as
``yyyy-MM-dd HH:mm:ss.SSSSSS``, arrays as their encoded elements concatenated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _encode(text: Column) -> Column:
    return F.when(text.isNull(), F.lit("N")).otherwise(
        F.concat(F.char_length(text).cast("string"), F.lit(":"), text)
    )


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, TIMESTAMP_TEXT)
    if isinstance(dtype, T.ArrayType):
        elem = dtype.elementType
        return F.array_join(F.transform(c, lambda e: _encode(_as_text(e, elem))), "")
    return c.cast("string")


def encoded_text(c: Column, dtype: T.DataType) -> Column:
    """The digest encoding of one typed value."""
    return _encode(_as_text(c, dtype))


def digest(df: DataFrame, columns: list[str] | tuple[str, ...]) -> Column:
    """MD5 digest over the given columns of ``df``, in the given order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [encoded_text(F.col(c), types[c]) for c in columns]
    return F.md5(F.concat(*parts))


def digest_of_null() -> Column:
    """Key of the unknown member: the digest of a single NULL value."""
    return F.md5(F.lit("N"))


def key_digest(c: Column, dtype: T.DataType = T.StringType()) -> Column:
    """Digest of a single value, used as a surrogate key."""
    return F.md5(encoded_text(c, dtype))
