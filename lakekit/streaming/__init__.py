"""Structured Streaming jobs.

Each job reads new files as they land, processes every micro-batch with
idempotent writes (so a re-run of a micro-batch after a failure leaves the
same result), and records progress in a checkpoint folder so a stopped job
resumes after the last committed micro-batch.
"""
