"""Streaming jobs: each processes the files that landed since its last run, updates its tables and stops.

Records can be restated months later, so there is no watermark. Stream state is stored in a date-partitioned table,
and each micro-batch reads and rewrites only the affected partitions.

All pending files form one micro-batch unless `files_per_batch` sets a limit. Pass the same `warehouse` to every call:
it holds both the stream's checkpoint and its tables.
"""
