"""Files and values at the edges: large array files, blanks in CSV, broken files, JSON nulls."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from feedledger.functions.timeparse import parse_feed_timestamp
from feedledger.operators.validate import record_id
from feedledger.sources.writers import read_back_json_arrays, read_csv, write_csv, write_json_arrays


def test_every_array_file_is_one_json_document(spark, scratch):
    lines = spark.range(2600).select(F.to_json(F.struct("id")).alias("line"))
    write_json_arrays(lines, f"{scratch}/arrays", 2600)
    files = [f for f in os.listdir(f"{scratch}/arrays") if f.startswith("part-")]
    found = [r["id"] for f in files for r in json.load(open(f"{scratch}/arrays/{f}"))]
    assert sorted(found) == list(range(2600)) and read_back_json_arrays(spark, f"{scratch}/arrays").count() == 2600


def test_csv_keeps_blanks_empty_text_and_null(spark, scratch):
    rows = [(1, " both sides "), (2, ""), (3, None), (4, "two\nlines, \"quoted\"")]
    df = spark.createDataFrame(rows, "id long, text string")
    write_csv(df, f"{scratch}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/csv", df.schema).collect())) == rows


def test_dates_with_a_newline_and_json_null_ids_are_rejected(spark):
    rows = spark.createDataFrame([("2026-05-03T14:22:10", '{"id": null}'), ("2026-05-03T14:22:10\n", '{"id": 7}')], "d string, j string")
    number, reason = record_id(F.parse_json("j"))
    assert [tuple(r) for r in rows.select(parse_feed_timestamp(F.col("d")), number, reason).collect()] == [
        (dt.datetime(2026, 5, 3, 14, 22, 10), None, "missing id"), (None, 7, None)]
