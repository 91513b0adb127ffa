"""Structured Streaming jobs that keep tables current.

No row is ever too late to count, so none of them uses a watermark. What they must remember lives
in stored tables instead of stream state, which would grow without bound. Every batch can be
replayed after a stop without losing or repeating anything.
"""
