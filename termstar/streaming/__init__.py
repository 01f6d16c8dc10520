"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

The jobs use no watermarks, because late rows must never be dropped. Each job commits its
micro-batches to a table store exactly once, so results are independent of batch boundaries, arrival
order and restarts.
"""
