"""Structured Streaming versions of the rollup, deduplication, quarantine and enrichment."""

__all__ = [
]
