"""DataFrame operators of the enrichment: hotels, geocoding, cells, weather and analytics."""
