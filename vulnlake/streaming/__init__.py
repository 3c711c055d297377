"""Structured Streaming jobs over landed tables: restartable from a
checkpoint, replay-safe (every write is keyed by micro-batch id) and equal
in their final tables to the batch jobs."""
