"""Structured Streaming jobs that keep warehouse tables up to date as files arrive.

A job that must accept arbitrarily late data cannot use a watermark, and without one the state store
grows unbounded. Such jobs keep their state in time-partitioned tables, and each micro-batch reads only
the affected partitions. Batch writes are idempotent, which together with Spark's checkpoint gives
each job exactly-once semantics.
"""
