"""File-stream sources over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedledger.sources.tables import read_table


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files of table ``name`` landing in ``folder``, with the table's
    declared schema.  ``<name>.parquet`` and any further ``<name>*.parquet`` are each a file or a
    folder of files; new files in such a folder belong to the stream, too.  A table partitioned by
    columns is one folder."""
    schema = read_table(spark, folder, name).schema
    # Without a base path, a stream over a pattern takes no columns from folder names.
    reader = spark.readStream.format("parquet").schema(schema).option("basePath", folder)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(f"{folder.rstrip('/')}/{name}*.parquet")


def run_until_caught_up(stream_writer) -> None:
    """Process everything available now, then stop (a scheduled incremental run)."""
    q = stream_writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
