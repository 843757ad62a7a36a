"""Description of a keyed snapshot feed: key, tracked columns, event time and lookback."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FeedSpec:
    """What the history operators need to know about a feed.

    key: the business key column (one row per key per snapshot).
    tracked: columns whose change makes a new version, in digest order (the key first).
    event_time: timestamp column the lookback window applies to, or None.
    lookback_days: snapshot rows and state rows older than this many days before the
        run date take no part in change detection; None turns the window off.
    payload: every value column kept in the log, in log column order.
    """

    key: str
    tracked: tuple[str, ...]
    payload: tuple[str, ...]
    event_time: str | None = None
    lookback_days: int | None = None
    meta: tuple[str, ...] = field(
        default=("meta_insert_date", "meta_hash", "meta_business_key_hash", "meta_is_deleted")
    )

    @property
    def log_columns(self) -> list[str]:
        return list(self.payload) + list(self.meta)

    def with_lookback(self, days: int | None) -> "FeedSpec":
        return FeedSpec(self.key, self.tracked, self.payload, self.event_time, days, self.meta)


# Column order of the postings change log (the 12 payload columns, then the metadata).
POSTING_PAYLOAD = (
    "job_id", "title", "category", "job_type", "url", "company", "company_logo",
    "publication_date", "candidate_location", "salary", "description", "tags",
)

# Columns that define a posting's content, in the order they enter the content digest.
# The logo is deliberately not tracked: a logo-only change is not a new version.
POSTING_TRACKED = (
    "job_id", "title", "company", "category", "url", "job_type", "publication_date",
    "candidate_location", "salary", "description", "tags",
)

POSTINGS = FeedSpec(
    key="job_id",
    tracked=POSTING_TRACKED,
    payload=POSTING_PAYLOAD,
    event_time="publication_date",
    lookback_days=60,
)
