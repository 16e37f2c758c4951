"""Structured Streaming jobs that keep lake tables up to date.

Each function starts a query and returns it. Checkpoints are stored under the lake's ``_progress``,
and every micro-batch is idempotent, so a stopped query resumes without data loss or duplicates.
"""
