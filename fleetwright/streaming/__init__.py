"""Structured Streaming versions of the recurring jobs.

Late and duplicate rows must be counted exactly once, however late they arrive, so no watermark can
expire their state. The jobs therefore keep state in partitioned tables, not on the executors, and
each micro-batch rewrites only the affected partitions. Batch processing is idempotent, so a job can
resume from its checkpoint after a failure at any point.

When the maximum delay is known, it can be passed to the session and feed alerts as ``lateness``.
They then use Spark's state store, with a watermark to bound the state size.
"""
