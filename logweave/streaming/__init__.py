"""Restartable Structured Streaming jobs.

Each job reads its input as a file stream, keeps progress and state under a
checkpoint folder, and writes to an exactly-once file sink or an idempotent
keyed table.  Running a job again with the same folders resumes where it
stopped: only records not yet processed are read.
"""
