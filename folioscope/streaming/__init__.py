"""Continuous versions of the jobs (Structured Streaming).

Every stream reads arriving Parquet files with a declared schema, keeps its
progress in a checkpoint under the shared folder, and writes its sink from
``foreachBatch`` with idempotent writes (anti-join appends, or runs of
changes), so a micro-batch replayed after a failure or restart changes
nothing. Stateful jobs keep per-key state either in Spark's state store
(streaming aggregations) or in tables beside the checkpoint.
"""
