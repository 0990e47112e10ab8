"""Batch jobs. Each takes a ``JobFolder`` and its input tables, and commits its results atomically.

Jobs are idempotent: an interrupted run leaves no partial output, and a rerun skips completed work.
"""
