"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its five-word shingles. Instead of hashing every
set afresh for every table, a few small collections of minhashes are
computed, and each *pair* of collections forms one table's key: twelve
collections of two minhashes give 66 tables of four from 24 minhashes
instead of 264. Two documents meet in a table when both collections agree,
which at a similarity of 0.75 fails in every table once in 1,200 pairs.

Documents with equal sets are put in one class first, so exact copies cost
one row. Then links are found in two passes over the tables. In the first,
each member of a group that shares a key is held against one member of it,
a different one in each table, and its most promising partners are checked,
which settles nearly all copies at a cost linear in the group. The second
pass takes only groups whose members are still in different components. Rows
outside a group's largest component are held against all of its rows, by the
shingles themselves (a sample of them for long texts). A large group is dealt
over a grid of bounded cells. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.llm.texts import mix, shingle_set
from cellcast.operators.components import connected_components
from cellcast.sources.shipping import ship_package
from cellcast.sources.workspace import stage_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
COLLECTIONS, PER_COLLECTION = 12, 2

#: Bits of the 24 minhashes that a sketch keeps: 5 each, 12 minhashes in a long.
SKETCH_BITS = 5
#: Fewest equal minhashes in two sketches for a pair to be checked. Pairs at
#: the similarity bound have 18 on average; 1 in 20,000 has under 10.
SKETCH_AGREES = 10
#: Partners that each document is checked with in the first pass.
PARTNERS = 3
#: Shingles of a document that the second pass compares: all of a set up to this size.
SAMPLE = 1024
#: Rows on each side of a cell of the second pass, about.
CELL_ROWS = 1024
#: Distinct shingles that are counted at a time within a cell.
COLUMNS = 4096

_RANDOM = np.random.default_rng(20240501)
_FACTORS = _RANDOM.integers(1, 2**63, COLLECTIONS * PER_COLLECTION, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, COLLECTIONS * PER_COLLECTION, dtype=np.uint64)

SIGNATURE_SCHEMA = "id long, n_shingles long, digest string, parts array<long>, s1 long, s2 long"
KEY_SCHEMA = "key long, id long, s1 long, s2 long"
MEETING_SCHEMA = "key long, id long, partner long, agree int"
SET_SCHEMA = "id long, shingles array<long>, sample binary"
PAIR_SCHEMA = "a long, b long"


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set, by blocks of the set."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        block = shingles[start : start + 4096]
        hashed = block[None, :] * _FACTORS[:, None] + _SHIFTS[:, None]
        np.minimum(least, (hashed ^ (hashed >> np.uint64(32))).min(axis=1), out=least)
    return mix(least)


def _sketch(values: np.ndarray) -> tuple[int, int]:
    low = values & np.uint64(2**SKETCH_BITS - 1)
    half = len(low) // 2
    shifts = np.arange(half, dtype=np.uint64) * np.uint64(SKETCH_BITS)
    return int(np.bitwise_or.reduce(low[:half] << shifts)), int(np.bitwise_or.reduce(low[half:] << shifts))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for ident, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            shingles = shingle_set(text, SHINGLE_WORDS)
            if not len(shingles):
                rows.append((ident, 0, None, None, None, None))
                continue
            values = minhashes(shingles)
            parts = mix(values[0::2] * np.uint64(31) + values[1::2]).view(np.int64).tolist()
            digest = set_digest(shingles)
            rows.append((ident, len(shingles), digest, parts, *_sketch(values)))
        columns = list(zip(*rows)) if rows else [()] * 6
        types = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=["id", "n_shingles", "digest", "parts", "s1", "s2"]
        )


def set_digest(shingles: np.ndarray) -> str:
    """A 128-bit digest of a whole set."""
    return xxhash.xxh3_128_hexdigest(shingles.tobytes())


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            sets = [shingle_set(t, SHINGLE_WORDS) for t in part.column(1).to_pylist()]
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            values = np.concatenate(sets).view(np.int64) if sets else np.empty(0, np.int64)
            samples = [sample(s).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(values)), pa.array(samples, pa.binary())],
                names=["id", "shingles", "sample"],
            )


def sample(shingles: np.ndarray) -> np.ndarray:
    """The least shingles of a sorted set, by their upper 32 bits."""
    return (shingles[:SAMPLE] >> np.uint64(32)).astype(np.uint32)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each table and class: the tables' keys are pairs of collections."""
    tables = list(combinations(range(COLLECTIONS), 2))
    first, second = (np.array(side) for side in zip(*tables))
    salt = mix(np.arange(1, len(tables) + 1, dtype=np.uint64))
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            parts = part.column(1).flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(-1, COLLECTIONS)
            keys = mix(parts[:, first] * np.uint64(0x9E3779B97F4A7C15) + parts[:, second] + salt).view(np.int64)
            repeat = [np.repeat(part.column(c).to_numpy(zero_copy_only=False), len(tables)) for c in (0, 2, 3)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), *map(pa.array, repeat)], names=["key", "id", "s1", "s2"]
            )


def _agree(s1: np.ndarray, s2: np.ndarray, t1: np.ndarray, t2: np.ndarray) -> np.ndarray:
    """How many minhashes of two sketches are equal."""
    equal = np.zeros(len(s1), dtype=np.int32)
    mask = np.int64(2**SKETCH_BITS - 1)
    for x in (s1 ^ t1, s2 ^ t2):
        for shift in range(0, SKETCH_BITS * COLLECTIONS * PER_COLLECTION // 2, SKETCH_BITS):
            equal += ((x >> np.int64(shift)) & mask) == 0
    return equal


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of keys that two or more documents share, each with the first row of its key.

    Only that first row is carried from batch to batch. It appears once for
    each batch that its key reaches into.
    """
    first: list[np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        now = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if first is not None:
            now = [np.concatenate(pair) for pair in zip(first, now)]
        key, ident, s1, s2 = now
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.concatenate([starts, [len(key)]]))
        lead = np.repeat(starts, sizes)
        met = np.flatnonzero(np.repeat(sizes, sizes) > 1)
        lead = lead[met]
        agree = _agree(s1[met], s2[met], s1[lead], s2[lead])
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[met]), pa.array(ident[met]), pa.array(ident[lead]), pa.array(agree)],
            names=["key", "id", "partner", "agree"],
        )
        first = [c[starts[-1] : starts[-1] + 1] for c in now]


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The rows of one cell after the other, from batches sorted by cell."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        now = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            now = [np.concatenate(pair) for pair in zip(held, now)]
        if not len(now[0]):
            continue
        starts = np.concatenate([[0], np.flatnonzero(now[0][1:] != now[0][:-1]) + 1])
        for start, end in zip(starts[:-1], starts[1:]):
            yield [c[start:end] for c in now]
        held = [c[starts[-1] :] for c in now]
    if held is not None and len(held[0]):
        yield held


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set on the left shares with each set on the right."""
    one, two = np.concatenate(left), np.concatenate(right)
    known = np.intersect1d(one, two)
    counts = np.zeros((len(left), len(right)), dtype=np.float32)
    sides = []
    for values, sets in ((one, left), (two, right)):
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.searchsorted(known, values)
        hit = np.flatnonzero(at < len(known))
        hit = hit[known[at[hit]] == values[hit]]
        order = hit[np.argsort(at[hit], kind="stable")]
        sides.append((row[order], at[order]))
    for start in range(0, len(known), COLUMNS):
        width = min(COLUMNS, len(known) - start)
        tables = []
        for (row, at), sets in zip(sides, (left, right)):
            low, high = np.searchsorted(at, [start, start + width])
            table = np.zeros((len(sets), width), dtype=np.float32)
            table[row[low:high], at[low:high] - start] = 1
            tables.append(table)
        counts += tables[0] @ tables[1].T
    return counts


def least_shared(sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Fewest sampled shingles that two sets of these sizes share if they are similar enough.

    Exact where both samples are whole sets, else five standard deviations
    below the number expected.
    """
    both, larger = sizes + others, np.maximum(sizes, others)
    needed = SIMILARITY_PERCENT * both / (100 + SIMILARITY_PERCENT)
    share = np.minimum(needed / larger, 1.0)
    expected = share * SAMPLE
    return np.where(larger <= SAMPLE, needed - 0.01, expected - 5 * np.sqrt(expected * (1 - share) + 1))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the visiting and the resident rows of each cell whose labels differ.

    Of links found on whole sets, one is enough for each visitor and label.
    """
    for _, ident, label, visits, size, packed in _cells(batches):
        guests, hosts = np.flatnonzero(visits), np.flatnonzero(~visits.astype(bool))
        if not len(guests) or not len(hosts):
            continue
        sets = [np.frombuffer(p, dtype=np.uint32) for p in packed]
        shared = shared_counts([sets[i] for i in guests], [sets[i] for i in hosts])
        enough = shared >= least_shared(size[guests][:, None], size[hosts][None, :])
        x, y = np.nonzero(enough & (label[guests][:, None] != label[hosts][None, :]))
        x, y = guests[x], hosts[y]
        whole = np.maximum(size[x], size[y]) <= SAMPLE
        _, once = np.unique(np.stack([x[whole], label[y[whole]]]), axis=1, return_index=True)
        kept = np.concatenate([np.flatnonzero(whole)[once], np.flatnonzero(~whole)])
        a, b = ident[x[kept]], ident[y[kept]]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    shared = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
        .where(100 * shared >= SIMILARITY_PERCENT * (F.size("left") + F.size("right") - shared))
        .select("a", "b")
    )


def _promising(meetings: DataFrame) -> DataFrame:
    """Each document with the few partners whose sketches are most like its own."""
    met = meetings.where((F.col("id") != F.col("partner")) & (F.col("agree") >= SKETCH_AGREES))
    # At most one partner for each table, so the lists are short.
    best = met.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("agree", "partner")), False).alias("met"))
    partner = best.select("id", F.explode(F.slice("met", 1, PARTNERS)).alias("p")).select("id", "p.partner")
    return partner.select(F.least("id", "partner").alias("a"), F.greatest("id", "partner").alias("b")).distinct()


def _unsettled(meetings: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows of keys with several labels, dealt over cells of bounded size.

    A key's residents are all its rows and its visitors those outside its
    most frequent label. Both are cut into parts, and each part of the one
    meets each part of the other in a cell of its own.
    """
    named = (
        meetings.select("key", "id").join(labels.withColumnRenamed("node", "id"), "id", "left")
        .select("key", "id", F.coalesce("component", "id").alias("label"))
    )
    sizes = (
        named.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("key").agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.max_by("label", F.struct("n", "label")).alias("main"))
        .where("n > most")
        .select("key", "main", F.ceil(F.col("n") / CELL_ROWS).alias("across"), F.ceil((F.col("n") - F.col("most")) / CELL_ROWS).alias("down"))
    )
    open_rows = named.join(sizes, "key")

    def part(of: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(of))

    def every(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1))

    residents = open_rows.select("key", "id", "label", F.lit(False).alias("visits"), part("across").alias("x"), every("down").alias("y"))
    visitors = open_rows.where("label <> main").select(
        "key", "id", "label", F.lit(True).alias("visits"), every("across").alias("x"), part("down").alias("y")
    )
    return residents.unionAll(visitors).join(sets.select("id", F.size("shingles").alias("size"), "sample"), "id").select(
        F.xxhash64("key", "x", "y").alias("cell"), "id", "label", "visits", "size", "sample"
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked when their shingle sets have a Jaccard
    similarity of at least 0.75. ``component_id`` is the smallest id that is
    reachable over links, and ``kept`` marks the document that bears it. A
    text of fewer than five words is one shingle; a NULL or blank text has
    none and stays alone. Ids are integers that identify documents: rows
    that repeat an id get equal results, and a row without an id stays alone
    with a NULL component and is kept.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stage_table(texts.mapInArrow(_sign, SIGNATURE_SCHEMA), "signatures")
    usable = signed.where(F.col("id").isNotNull() & F.col("digest").isNotNull())
    # Written, so that the join with it has plain shuffles on both sides and Spark can split a large group of copies.
    first = stage_table(usable.groupBy("digest").agg(F.min("id").alias("class_id")), "set-classes")
    member = usable.select("id", "digest").join(first, "digest").select("id", "class_id").distinct()
    classes = usable.join(
        first, (usable["digest"] == first["digest"]) & (F.col("id") == F.col("class_id")), "left_semi"
    ).dropDuplicates(["id"])

    keys = classes.select("id", "parts", "s1", "s2").mapInArrow(_keys, KEY_SCHEMA)
    # The order within a key differs from table to table, and so does its first row.
    ordered = keys.repartition("key").sortWithinPartitions("key", F.xxhash64("key", "id"))
    meetings = stage_table(ordered.mapInArrow(_meet, MEETING_SCHEMA), "near-meetings")
    needed = meetings.select("id").distinct()
    sets = stage_table(texts.join(needed, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(_sets, SET_SCHEMA), "shingles")

    links = stage_table(_confirm(_promising(meetings), sets), "near-links")
    labels = connected_components(links).checkpoint()
    cells = _unsettled(meetings, labels, sets).repartition("cell").sortWithinPartitions("cell")
    others = stage_table(cells.mapInArrow(_compare, PAIR_SCHEMA).distinct(), "near-others")
    if not others.isEmpty():
        labels = connected_components(links.unionAll(_confirm(others, sets)))

    reached = (
        member.join(labels.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select(F.col("id"), F.coalesce("component", "class_id").alias("component_id"))
        .groupBy("id").agg(F.min("component_id").alias("component_id"))
    )
    return (
        signed.select("id", "n_shingles")
        .join(reached, "id", "left")
        .select(
            F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
            F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns unchanged.

    The document with the smallest id stays; of rows that repeat its id, one.
    Rows without an id stay.
    """
    groups = stage_table(near_duplicates(docs, id_col, text_col), "near-groups")
    rest = docs.join(groups.where(~F.col("kept")).select(id_col).distinct(), id_col, "left_anti").select(*docs.columns)
    repeated = groups.where(F.col("kept") & F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1")
    if repeated.isEmpty():
        return rest
    return rest.where(F.col(id_col).isNotNull()).dropDuplicates([id_col]).unionAll(rest.where(F.col(id_col).isNull()))
