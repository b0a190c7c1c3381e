"""Structured Streaming versions of the incremental jobs.

Each job hands its micro-batches to ``foreachBatch``, which reuses the batch
operators and writes one partition per micro-batch (``batch_id=<n>``) with
dynamic partition overwrite. A replayed micro-batch after a restart rewrites
the same partition, so the output is exactly-once together with the
checkpointed source offsets. The fuel mix and the spike alerts keep landed rows
in such a log too and need no streaming state; the demand ingest keeps its best
landing per key in a streaming aggregation. The current result is a read of the
change log.
"""
