"""Structured Streaming versions of the incremental jobs.

Message and pending-change rows arrive as Parquet files; each job keeps its
progress in a checkpoint folder, processes what is available and stops
(``availableNow``), and resumes from the checkpoint on the next run without
losing or repeating rows.
"""
