"""Structured Streaming jobs for incoming workbooks and sent lines.

Late data is accepted for any month, so no job sets a watermark. Each job resumes from the checkpoint
in its own folder after a restart, and writes every batch idempotently so that replays are safe.
"""
