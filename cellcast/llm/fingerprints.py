"""Document fingerprints by I-Match with randomised lexicons.

Terms that occur in a middling share of all documents tell texts apart and
survive small edits. A document's distinct terms inside that band are
sorted, intersected with several random lexicons, and each intersection is
hashed. Two documents are alike as far as these hashes agree: a small edit
leaves most sparse lexicons untouched, while other texts share none. How
sparse a lexicon must be for that depends on the length of the text, so there
are lexicons of many densities, and those that suit both texts are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.texts import hash_words, mix, raw_words
from cellcast.sources.shipping import ship_package

#: A term counts when at least 1 in 2,000 and at most 1 in 20 documents hold it. The
#: lower bound keeps the lexicon small whatever the corpus: it cannot hold more
#: terms than 2,000 times the mean number of distinct terms of a document.
BAND = (1 / 2000, 1 / 20)
#: Shares of the band's terms in the random lexicons, and how many lexicons there are of each. Every lexicon holds
#: the next sparser one of its kind, so that one hash per term and kind settles all of them.
SHARES = tuple(1 / 2**power for power in range(4, 13))
KINDS = 16
#: Lexicons of a share are compared when at most this part of them has terms in the two texts.
MOST_FILLED = 0.75

_SALTS = mix(np.arange(1, KINDS + 1, dtype=np.uint64))
_LIMITS = np.array([int(share * 2**64) for share in SHARES], dtype=np.uint64)


def distinct_terms(text: str | None) -> np.ndarray:
    return np.unique(hash_words(raw_words(text)))


def learn_lexicon(docs: DataFrame, text_col: str = "text", band: tuple[float, float] = BAND) -> np.ndarray:
    """Sorted hashes of the terms in the band, from the document frequencies of all terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def flush() -> pa.RecordBatch:
            terms, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], names=["term", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.append(distinct_terms(text))
                size += len(held[-1])
                if size > 4_000_000:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    total = docs.count()
    frequent = (
        docs.select(text_col).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        .where(F.col("n").between(max(2, band[0] * total), max(2, band[1] * total)))
    )
    return np.sort(np.array([row["term"] for row in frequent.select("term").collect()], dtype=np.int64).view(np.uint64))


def fingerprint(text: str, lexicon: np.ndarray) -> str:
    """One hash per random lexicon, ``-`` where it holds none of the terms; a digest of the text if all are so."""
    terms = distinct_terms(text)
    if len(lexicon) and len(terms):
        at = np.minimum(np.searchsorted(lexicon, terms), len(lexicon) - 1)
        terms = terms[lexicon[at] == terms]
        ranks = mix(terms[None, :] ^ _SALTS[:, None])
        kinds, places = np.nonzero(ranks < _LIMITS[0])
        if len(kinds):
            ranks, terms = ranks[kinds, places], terms[places]
            marks = []
            for limit in _LIMITS:
                inside = ranks < limit
                kinds, ranks, terms = kinds[inside], ranks[inside], terms[inside]
                data, ends = terms.tobytes(), (8 * np.searchsorted(kinds, np.arange(KINDS + 1))).tolist()
                marks += [xxhash.xxh32_hexdigest(data[a:b]) if a < b else "-" for a, b in zip(ends, ends[1:])]
            return " ".join(marks)
    return xxhash.xxh3_128_hexdigest(text.encode("utf-8"))


def likeness(one: str, two: str) -> float:
    """Share of equal hashes among the lexicons that suit the texts' lengths and that either text has terms in."""
    if one == two:
        return 1.0
    pairs = list(zip(one.split(), two.split()))
    same = held = 0
    # From the sparsest lexicons on, until most of them are filled.
    for start in range(len(pairs) - KINDS, -1, -KINDS):
        level = pairs[start : start + KINDS]
        filled = sum((a != "-") + (b != "-") for a, b in level)
        if held and filled > 2 * KINDS * MOST_FILLED:
            break
        held += sum(a != "-" or b != "-" for a, b in level)
        same += sum(a == b != "-" for a, b in level)
    return same / held if held else 0.0


def add_fingerprints(docs: DataFrame, lexicon: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``; a NULL text counts as empty, equal texts get equal values."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("string")
    def add(texts):
        return texts.map(lambda text: fingerprint(text or "", sent.value))

    return docs.withColumn("fingerprint", add(F.coalesce(text_col, F.lit(""))))
