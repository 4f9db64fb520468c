"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Late rows must never be dropped, which rules out watermarks, so a state store would grow without bound.
These jobs keep their state in partitioned tables instead, and each micro-batch overwrites only the affected
partitions. Every batch is idempotent, which gives exactly-once results across restarts.
"""
