"""Whole jobs composed from the operators: enrichment, writes and refreshes."""

from cellcast.plans.enrichment import ENRICHED_COLUMNS, enrich, prepare_hotels, run

__all__ = ["ENRICHED_COLUMNS", "enrich", "prepare_hotels", "run"]
