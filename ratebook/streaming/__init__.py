"""Structured Streaming ingest of price feeds.

Shards arrive as files in any order and any batch split, possibly twice.
Each micro-batch is merged into a stored table by an idempotent,
order-independent merge, and progress is kept in the query's checkpoint, so
a restart neither loses nor repeats rows and re-delivered shards change
nothing.
"""
