"""Words and shingles of texts, in Spark expressions and in Python workers.

A word is a run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage
return). A NULL text has no words.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t-\r]+"


def words(text: Column) -> Column:
    """The words of a text as an array, empty for NULL or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def raw_words(text: str | None) -> list[bytes]:
    """The same words as UTF-8 bytes, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def hash_words(parts: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, parts), dtype=np.uint64, count=len(parts))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    hashes = hash_words(raw_words(text))
    if not len(hashes):
        return hashes
    runs = max(1, len(hashes) - size + 1)
    total = np.full(runs, min(size, len(hashes)), dtype=np.uint64)
    for offset in range(min(size, len(hashes))):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + hashes[offset : offset + runs])
    return np.unique(total)
