"""Structured Streaming jobs that update tables incrementally as raw files arrive.

Rows can arrive days late and sessions can be idle indefinitely, so no watermark would be both
correct and useful. The jobs therefore avoid Spark's state store, which would grow without bound.
Each micro-batch is reduced to one row per key and merged into the target table, which serves as
the state. Results are independent of batch boundaries, and replaying a batch is idempotent.
"""
