"""Structured Streaming jobs that incrementally update tables from incoming feeds.

No job sets a watermark, because late data must never be dropped. Every sink is idempotent, so a
micro-batch that Spark replays after a restart is not applied twice.
"""
