"""Structured Streaming jobs that incrementally update tables as feed files arrive.

Data can arrive days late and must not be dropped, so no job uses a watermark. State is stored in
tables partitioned by day, lane or bucket, and each micro-batch rewrites only the partitions it
affects. Results are the same regardless of how the feed is split into micro-batches.
"""
