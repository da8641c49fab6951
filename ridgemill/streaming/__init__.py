"""Structured Streaming jobs.

Each job reads a table's files as they arrive and updates its result tables in ``out_dir``. By
default it processes all available data and stops; when restarted on the same directory, it resumes
from its checkpoint. If ``every`` sets a trigger interval (such as "1 minute"), it keeps running,
and any job or SQL client can query its tables for the latest results.

Rows can arrive weeks late and must not be dropped, so no job uses a watermark.
"""
