"""Structured Streaming versions of the recurring jobs that keep warehouse tables up to date.

No query sets an event-time watermark, because late-arriving changes must not be dropped. Each
micro-batch is committed atomically with its batch id, which gives exactly-once processing across
restarts.
"""
