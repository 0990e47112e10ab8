"""Structured Streaming jobs.

Each job takes its own ``JobFolder`` and streaming DataFrames, starts its queries and returns them.
With a trigger interval ``every`` (such as ``"1 minute"``) it keeps running; otherwise it processes
the available data and stops. A job restarted on the same folder resumes without data loss or
duplicates.
"""
