"""Structured Streaming jobs that keep stored tables up to date.

Corrections can arrive weeks late, so no job uses a watermark or drops late data. Most keep their
state in the output table itself: each micro-batch is merged into it idempotently, so replaying a
batch after a restart is safe.
"""
