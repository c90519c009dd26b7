"""Structured Streaming versions of the change-driven jobs.

Each job reads a table's files as they land in a folder, handles every
micro-batch with ``foreachBatch``, and publishes its results to a versioned
store in one commit that records the batch id. A batch replayed after a
restart finds its id already committed and is skipped, so a restart neither
loses nor repeats rows. State that must outlive a batch is either Spark's own
checkpointed aggregation state or a small table in the same store.
"""
