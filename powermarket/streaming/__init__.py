"""Structured Streaming jobs that keep lake tables up to date.

Data can arrive years late and must never be dropped, so no watermark could evict state and a
state store would grow into a second copy of the lake. These jobs therefore use their stored
tables as state: each micro-batch reads only the affected partitions and updates them
idempotently, which together with checkpointing gives exactly-once semantics.
"""
