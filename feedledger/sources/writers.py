"""Sinks: NDJSON, bounded JSON-array files, CSV with header, dated landing folders, and the
schema of the raw staging table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Records per JSON-array file: bounds the size of each collected group.
ARRAY_FILE_RECORDS = 500

RAW_STAGING_SCHEMA = T.StructType([
    T.StructField("raw_id", T.LongType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("source_date", T.DateType()),
    T.StructField("raw_data", T.StringType()),
])


def write_ndjson(lines: DataFrame, path: str) -> None:
    """One JSON object per line (column ``line``); replaces the folder, even when empty."""
    lines.select("line").write.mode("overwrite").text(path)


def write_json_arrays(lines: DataFrame, path: str, n_records: int) -> None:
    """The records as JSON arrays, each file holding at most about ``ARRAY_FILE_RECORDS``
    records, so no single group ever holds a whole pull."""
    buckets = max(1, math.ceil(n_records / ARRAY_FILE_RECORDS))
    grouped = (lines.withColumn("_b", F.pmod(F.xxhash64("line", F.monotonically_increasing_id()), F.lit(buckets)))
               .groupBy("_b").agg(F.concat(F.lit("["), F.array_join(F.collect_list("line"), ","), F.lit("]")).alias("value")))
    grouped.select("value").write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)


def read_back_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Records of JSON-array files written by ``write_json_arrays`` (one variant each)."""
    text = spark.read.text(path, wholetext=True)
    return text.select(F.explode(F.try_variant_get(F.try_parse_json("value"), "$", "array<variant>")).alias("record"))


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; arrays are written as JSON text (CSV has no list type).  Quotes,
    commas and newlines are quoted so a multi-line read gives the same text back."""
    out = df.select(*[F.to_json(c).alias(c) if isinstance(df.schema[c].dataType, (T.ArrayType, T.MapType, T.StructType)) else F.col(c)
                      for c in df.columns])
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # an empty field is NULL and a quoted empty one is empty text, unless the two look alike
    return (spark.read.schema(schema).option("header", True).option("multiLine", True).option("nullValue", "\0")
            .option("escape", '"').option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss").csv(path))
