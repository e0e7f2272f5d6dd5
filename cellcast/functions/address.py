"""Geocoder query text from address parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUERY_SEPARATOR = ", "


def address_query(*parts: Column | str) -> Column:
    """Join the non-NULL parts with a comma and a space; NULL when all are NULL.

    Parts are used exactly as written: no trimming or case change.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    any_part = F.lit(False)
    for c in cols:
        any_part = any_part | c.isNotNull()
    return F.when(any_part, F.concat_ws(QUERY_SEPARATOR, *cols))
