"""Structured Streaming jobs that keep stored tables up to date.

Exported rows can arrive up to a month late and must not be dropped, so no job sets a watermark.
Late rows update the stored table instead.
"""
