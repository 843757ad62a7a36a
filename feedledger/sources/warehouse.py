"""Opening a stored warehouse by its names, in a session that knows only the folder.

Tables are found where they were published.  Views are stored as SQL text over other names, so
that they show whatever the log holds when a session opens them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedledger.sources import fs, published
from feedledger.sources.log_store import LogStore

LOG, LAYERS, VIEWS = "dwh/jobs_base", ("dm", "sta"), "_views"


def define_view(spark: SparkSession, folder: str, name: str, sql: str) -> None:
    """Stores a view once; a stored definition stays as it is."""
    path = f"{folder}/{VIEWS}/{name}.sql"
    if not fs.exists(spark, path):
        fs.write_text(spark, path, sql)


def open_names(spark: SparkSession, folder: str, log_schema: T.StructType) -> dict[str, DataFrame]:
    """Registers the log, all published tables and then the views of the warehouse under their
    names in this session.  A view may use any table, and views that come before it by name."""
    found = {"jobs_base": LogStore(spark, f"{folder}/{LOG}", log_schema).read()}
    for layer in LAYERS:
        for name in fs.list_names(spark, f"{folder}/{layer}"):
            table = published.open_table(spark, f"{folder}/{layer}/{name}")
            if table is not None:
                found[name] = table
    for name, table in found.items():
        table.createOrReplaceTempView(name)
    for file in fs.list_names(spark, f"{folder}/{VIEWS}"):
        if file.endswith(".sql") and not file.startswith("."):
            name = file.removesuffix(".sql")
            found[name] = spark.sql(fs.read_text(spark, f"{folder}/{VIEWS}/{file}"))
            found[name].createOrReplaceTempView(name)
    return found
