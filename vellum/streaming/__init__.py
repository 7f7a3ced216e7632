"""Structured Streaming versions of the monitoring operators.

Each stream is a function from a streaming DataFrame to a streaming DataFrame (or a
``foreachBatch`` writer), plus a runner that writes it with a checkpoint, so a stopped job
restarts where it left off. :func:`vellum.streaming.replay.replay_in_order` feeds a stored
table through a stream in arrival order, for backfills.
"""
