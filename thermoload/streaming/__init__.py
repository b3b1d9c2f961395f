"""Structured Streaming versions of the hourly and daily flows.

Raw observation lines and load pages arrive as files in landing folders.
Each stream keeps its per-key aggregates in Spark's checkpointed state store
(no watermark: a line that arrives a year late still counts) and emits, per
micro-batch, the absolute values of the keys that changed. A ``foreachBatch``
sink upserts those rows into a stored table, rewriting only the partitions
they touch. Because the emitted values are absolute, replaying a micro-batch
after a failure rewrites the same rows, so a restart from the checkpoint
neither loses nor double counts input.

For large state, run the session with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""
