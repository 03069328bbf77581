"""Structured Streaming jobs that keep the published tables current as
commits or lake files arrive.

Every job checkpoints its progress (files seen, aggregation state) to a
caller-given folder, so a restarted query resumes without losing or
double-counting rows.  Results go to keyed, versioned tables through
``foreachBatch``; each batch's upsert is idempotent, so a batch replayed after
a failure leaves the same table.
"""
