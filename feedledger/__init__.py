"""feedledger: a PySpark warehouse for repeated full snapshots of a keyed JSON feed.

A feed that only ever returns its complete current list (no history) is turned into an
append-only change log by comparing each snapshot with stored state.  From the log the
library derives current state, a type-2 history, a star schema (facts, dimensions and a
tag bridge), lifecycle metrics, snapshot profiles and data-quality checks.  Job postings
are the worked example; the history operators work on any keyed snapshot feed.
"""

from feedledger.spec import FeedSpec, POSTINGS

__all__ = ["FeedSpec", "POSTINGS"]
