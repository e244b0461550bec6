"""Structured Streaming jobs that incrementally maintain history tables.

Histories accept arbitrarily late data, so these jobs set no watermark. Each returns a
``DataStreamWriter``: choose a trigger and start it, or pass it to ``batches.run_available_now``.
"""
