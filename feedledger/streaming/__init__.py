"""Structured Streaming jobs: the warehouse kept up to date as pulls and files land.

Sources are file streams over the folders the tables land in; progress lives in each
query's checkpoint.  Sinks write one folder per micro-batch id, so a batch replayed after
a failure overwrites its own output instead of duplicating it, and the change log only
ever takes whole pulls through the idempotent log store.
"""
