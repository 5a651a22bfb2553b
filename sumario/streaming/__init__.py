"""Structured Streaming jobs over the fleet tables.

Sources are folders where table files arrive (``<table>.parquet`` or
``<table>-<anything>.parquet``).  Every query keeps its progress in a
checkpoint, so a restart resumes without loss or double counting, and writes
through ``foreachBatch`` into a log partitioned by batch id: replaying a batch
after a failure overwrites the same partition, which makes the sink
idempotent.
"""
