"""Structured Streaming jobs that incrementally update tables.

Rows can arrive months late and must still be counted, so no job uses a watermark. State is kept in
partitioned tables because a state store could never evict it. Each commit records its micro-batch,
which makes replaying a batch after a failure idempotent.
"""
