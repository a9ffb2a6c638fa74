"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off.  Sinks are either Spark's exactly-once file sink
(append-only outputs) or ``foreachBatch`` writers that are idempotent per
batch id: a batch that is re-run after a failure overwrites exactly what its
first attempt wrote.
"""
