"""Structured Streaming jobs.

Each `start_*` function takes a streaming DataFrame and starts a query that keeps a store's tables
up to date. The matching `stream_*` function replays a source table through it in micro-batches
and returns the result. No job uses a watermark, since late rows and late duplicates are expected.
"""
