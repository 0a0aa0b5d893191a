"""Incremental jobs on Structured Streaming: landed files are read with a durable checkpoint and each
micro-batch is laid over a table with one row per key, or appended to a log. Batch boundaries,
restarts and late rows never change the final answer."""
