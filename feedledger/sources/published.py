"""Tables that jobs publish below a warehouse folder and that any later session can open.

Each version of a table is written to a folder of its own; then a small numbered file that
names the folder is added, and the highest number wins.  Rows added to a table go to one more
folder, named beside those before it.  Nothing is replaced or written to again, so readers see the
old version or the new one, never a half-written or a missing table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from feedledger.sources import fs


def _current(spark: SparkSession, base: str) -> tuple[int, list[str]]:
    """Number and folders of the newest version."""
    names = [n for n in fs.list_names(spark, f"{base}/_published") if n.isdigit()]
    return (int(names[-1]), fs.read_text(spark, f"{base}/_published/{names[-1]}").splitlines()) if names else (0, [])


def publish(df: DataFrame, base: str) -> DataFrame:
    """Make ``df`` the new contents of the table at ``base``."""
    return _add_version(df, base, keep=False)


def extend(df: DataFrame, base: str) -> DataFrame:
    """Add the rows of ``df`` to the table at ``base``, which is created if missing."""
    return _add_version(df, base, keep=True)


def _add_version(df: DataFrame, base: str, keep: bool) -> DataFrame:
    spark, path = df.sparkSession, f"{base}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    number, folders = _current(spark, base)
    folders = [*folders, path] if keep else [path]
    fs.write_text(spark, f"{base}/_published/{number + 1:09d}", "\n".join(folders))
    return spark.read.schema(df.schema).parquet(*folders)


def open_table(spark: SparkSession, base: str) -> DataFrame | None:
    """The newest version of the table at ``base``; None if it was never published."""
    folders = _current(spark, base)[1]
    return spark.read.parquet(*folders) if folders else None
