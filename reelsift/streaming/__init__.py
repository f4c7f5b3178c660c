"""Structured Streaming jobs that keep stored tables up to date.

Each job returns its configured writer, so the caller chooses the trigger. Corrections can arrive
years late, so there are no watermarks. State is persisted in stored tables instead, and every
write is idempotent, so it is safe to replay after a restart.
"""
