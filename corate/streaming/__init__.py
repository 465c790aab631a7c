"""Structured Streaming jobs that incrementally update the tables of a store.

Each job returns a ``DataStreamWriter``, so the caller sets the trigger and starts the query. All
jobs recover from a restart without losing or duplicating rows. None uses a watermark, because
ratings may arrive months late and must still count; the only streaming state is the set of event
ids used for deduplication.
"""
