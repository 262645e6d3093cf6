"""Structured Streaming jobs that keep catalog state current as inputs arrive.

Every job reads a folder of arriving files with a file stream source, keeps its running
state in Spark's state store (durable through the query checkpoint) and publishes the
state to a versioned table with ``foreachBatch``: batch ``b`` writes version ``b + 1``
and a replayed batch overwrites its own version, so a restart after a stop neither loses
nor double-applies a batch.
"""
