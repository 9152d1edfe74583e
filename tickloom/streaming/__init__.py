"""Structured Streaming jobs.

Every job takes a ``checkpoint`` directory to resume from and returns its running query. With a
trigger ``interval`` such as ``"10 seconds"`` it runs until stopped; without one it processes all
available data and terminates.

State bounded by a watermark lives in Spark's state store. Jobs that accept arbitrarily late ticks
would grow that store without bound, so they keep state in their own date-partitioned table
instead. Each micro-batch lists, reads and rewrites only the affected partitions.
"""
