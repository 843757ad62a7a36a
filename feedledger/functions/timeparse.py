"""Parsing of the feed's ISO-like timestamps and the day arithmetic of the lookback."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spelling of an API timestamp: date, then 'T' or a space, then the time.
FEED_TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})\z"


def parse_feed_timestamp(text: Column) -> Column:
    """Text to timestamp_ntz; NULL unless it names a real instant in the accepted spelling.

    Built from the matched fields, so the result does not depend on the session time zone
    and impossible dates (Feb 30, second 60, hour 24) give NULL instead of rolling over.
    One pattern match validates the text, one split yields the six fields.
    """
    part = F.split(text, "[-T: ]")

    def field(i: int) -> Column:
        return part.getItem(i).cast("int")

    return F.when(
        text.rlike(FEED_TIMESTAMP_PATTERN) & (field(5) <= 59),
        F.try_make_timestamp_ntz(field(0), field(1), field(2), field(3), field(4), field(5)),
    )


def is_bad_timestamp_text(text: Column) -> Column:
    """True when text is present but does not parse (empty, impossible or other spelling)."""
    return text.isNotNull() & parse_feed_timestamp(text).isNull()


def midnight_minus_days(run_ts: dt.datetime, days: int) -> dt.datetime:
    """Midnight of the run's date minus ``days`` days: the lookback cutoff."""
    return dt.datetime.combine(run_ts.date() - dt.timedelta(days=days), dt.time())


def day_number(c: Column) -> Column:
    """Days since 1970-01-01 of a date or timestamp (integer, comparable across engines)."""
    return F.datediff(F.to_date(c), F.lit(dt.date(1970, 1, 1)))


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp_ntz literal holding exactly this wall-clock time.

    Built from text, so neither the session time zone nor the Python process's zone can
    shift it (a plain ``lit`` of a naive datetime is a zoned timestamp)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def ts_lits(values) -> list[Column]:
    return [ts_lit(v) for v in values]
