"""Column expressions built only from Spark built-ins (they stay inside whole-stage codegen)."""

from feedledger.functions.digests import digest, encoded_text
from feedledger.functions.timeparse import parse_feed_timestamp, midnight_minus_days
from feedledger.functions.salary import salary_estimate, salary_numbers, has_bonus_words

__all__ = [
    "digest", "encoded_text", "parse_feed_timestamp", "midnight_minus_days",
    "salary_estimate", "salary_numbers", "has_bonus_words",
]
