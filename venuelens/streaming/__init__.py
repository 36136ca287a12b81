"""Structured Streaming jobs over message-bus records and app activity.

Every transform is a plain DataFrame function that works on batch and
streaming input alike; the jobs wire them between a stream source and an
idempotent ``foreachBatch`` sink, so a replayed micro-batch or a redelivered
record never adds a row twice.
"""
