"""Fetching wide rows late: a job first decides on narrow columns which rows it needs, then
reads only those in full."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places of the filter.  It is sent to every task as at most a 64th as many numbers.
PLACES = 1 << 26


def _place(keys: list[str]) -> tuple[Column, Column]:
    """The number that holds the place of a row's keys, and the place's bit in it."""
    place = F.pmod(F.xxhash64(*keys), F.lit(PLACES))
    return F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))


def likely(rows: DataFrame, wanted: DataFrame, keys: list[str], keep: bool = True) -> DataFrame:
    """The ``rows`` whose keys are among those of ``wanted``, and few others; with ``keep`` false,
    all the rest.

    The keys of ``wanted`` are hashed to places of a bit map of fixed size, which every task
    gets; rows at an empty place are dropped where they are read, before any shuffle.  An exact
    join must follow.  Keys that are all NULL match each other here."""
    number, bit = _place(keys)
    bits = wanted.select(number.alias("_number"), bit.alias("_bit")).groupBy("_number").agg(F.bit_or("_bit").alias("_bits"))
    return rows.join(F.broadcast(bits), (number == F.col("_number")) & (F.col("_bits").bitwiseAND(bit) != 0), "left_semi" if keep else "left_anti")
