"""Streaming jobs that incrementally update tables from raw rows.

Duplicates and corrections can arrive arbitrarily late, so no event-time watermark could expire state without losing
rows. State is therefore kept in warehouse tables rather than in executors' state stores. Micro-batches are applied
idempotently, and conflicts are resolved by the rows' ordering columns rather than arrival order, so results do not
depend on restarts or micro-batch boundaries.
"""
