"""Structured Streaming jobs that incrementally update a stored table.

None of them sets a watermark, so late data is never dropped.
"""
