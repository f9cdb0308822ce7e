"""Structured Streaming jobs. Each starts a query and returns it.

Pages can arrive days late and must still be processed, so no job uses a watermark. Per-card and
per-link state is kept in tables with idempotent batch writes rather than in the state store, where
it could never be evicted. A stream can be stopped at any time and restarted from its checkpoint.
"""
