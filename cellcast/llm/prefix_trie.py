"""A trie of the turns that conversations begin with, from fingerprints alone.

Conversations that share their first turns can share the work of reading
them. Each may also begin with the head of another conversation; such texts
are never put together. Instead every turn gets a digest, and every run of
turns a fingerprint that composes: the fingerprint of one run followed by
another follows from the two and their lengths. So the fingerprint of a
borrowed head, followed by a conversation's own later turns, comes from
fingerprints that both conversations already have.

A node is a distinct run of first turns. Its values over the whole subtree are
sums along single conversations: each node is counted in the conversation that
stands for it (its smallest member), added up from the last turn to the first,
and the sums of all members meet in their common nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast.llm.texts import words
from cellcast.sources.workspace import stage_table

#: Fingerprints are taken modulo this prime, whose products fit into 64 bits.
PRIME = 2**31 - 1
#: One base for each of the parts of a fingerprint, 124 bits together.
BASES = (1_103_515_245, 1_299_709_871, 1_566_083_941, 1_812_433_253)
#: Powers are taken for numbers of turns below two to this.
LENGTH_BITS = 32
PARTS = tuple(f"f{i}" for i in range(len(BASES)))
NODE = ("depth", *PARTS)
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _power(base: int, exponent: str) -> Column:
    """``base`` to a whole number of turns (an SQL expression), modulo the prime, from its digits to base 16."""
    product = "1L"
    for shift in range(0, LENGTH_BITS, 4):
        powers = ", ".join(f"{pow(base, digit << shift, PRIME)}L" for digit in range(16))
        product = f"{product} * get(array({powers}), int(shiftright({exponent}, {shift}) & 15L)) % {PRIME}L"
    return F.expr(product)


def _number(digest: Column, start: int, length: int) -> Column:
    """Some hexadecimal digits of a digest as a number."""
    return F.conv(F.substring(digest, start, length), 16, 10).cast("long")


def _fingerprinted(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation and the fingerprint of the run up to it.

    A run's fingerprint is the sum of its digests, each times a power of the
    base for its place, so that a running sum yields the fingerprints of all runs.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    placed = (
        turns.where("conv_id IS NOT NULL")
        .select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumn("place", F.row_number().over(order).cast("long"))
        .select(
            "conv_id",
            "place",
            F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256).alias("digest"),
            F.size(words(F.col("text"))).cast("long").alias("words"),
        )
    )
    upto = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    terms = {
        part: F.sum(_number(F.col("digest"), 1 + 7 * i, 7) * _power(base, "place") % PRIME).over(upto) % PRIME
        for i, (part, base) in enumerate(zip(PARTS, BASES))
    }
    return placed.withColumns(terms).withColumn("check", _number(F.col("digest"), 29, 15)).drop("digest")


def _members(turns: DataFrame, recipes: DataFrame) -> DataFrame:
    """One row for each conversation and number of first turns: the node it is in there.

    Carried along are the number of words and a second digest of the last turn.
    """
    heads = (
        recipes.join(turns.withColumnRenamed("conv_id", "base_id"), "base_id")
        .where(F.col("place") <= F.col("head"))
        .select("conv_id", F.col("place").alias("depth"), *PARTS, "words", "check")
    )
    # Where a conversation's own turns set in: after ``kept`` turns of the head, in place of its own first ``head``.
    borrowed = heads.groupBy("conv_id").agg(F.max_by(F.struct("depth", *PARTS), "depth").alias("front"))
    replaced = recipes.join(turns, "conv_id").where(F.col("place") == F.col("head")).select("conv_id", F.struct(*PARTS).alias("cut"))
    own = turns.join(
        recipes.join(borrowed, "conv_id", "left").join(replaced, "conv_id", "left").select("conv_id", "head", "front", "cut"), "conv_id"
    ).where(F.col("place") > F.col("head"))
    kept = F.coalesce(F.col("front.depth"), F.lit(0))

    def joined(part: str, base: int) -> Column:
        rest = (F.col(part) - F.coalesce(F.col(f"cut.{part}"), F.lit(0)) + PRIME) % PRIME
        # The turns move up by as many places as the borrowed head is shorter than the replaced one.
        moved = rest * _power(pow(base, -1, PRIME), "head - coalesce(front.depth, 0)") % PRIME
        return (F.coalesce(F.col(f"front.{part}"), F.lit(0)) + moved) % PRIME

    tails = own.select(
        "conv_id",
        (F.col("place") - F.col("head") + kept).alias("depth"),
        *[joined(part, base).alias(part) for part, base in zip(PARTS, BASES)],
        "words",
        "check",
    )
    zero = F.lit(0).cast("long")
    roots = recipes.select("conv_id", *[zero.alias(name) for name in (*NODE, "words", "check")])
    return roots.unionByName(heads).unionByName(tails)


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted, comma-joined ids of the conversations that end in each node.

    The ids of a node pass through one digest in order and are never held together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if key == node:
                    digest.update(b",%d" % conv_id)
                    continue
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(b"%d" % conv_id)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*NODE, "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], names=[*NODE, "ends_sha256"])

    ordered = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ordered.mapInArrow(run, ", ".join(f"{name} long" for name in NODE) + ", ends_sha256 string")


def prefix_trie(turns: DataFrame, recipes: DataFrame | None = None) -> DataFrame:
    """The trie of the first turns of all conversations, one row for each node.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's
    turns are ordered by ``turn`` (NULL first, ties by role and text), and a
    NULL role or text counts as empty. Repeated rows are repeated turns; rows
    without a ``conv_id`` are left out. ``recipes`` (``conv_id``, ``base_id``,
    ``head``) lets conversations begin with the first ``head`` turns of another
    one in place of as many of their own; there must be one recipe for each
    conversation that is to be in the trie, and by default all stand as they are.

    Columns: ``conv_id`` (the node's smallest member) and ``depth`` (its number
    of turns) name a node; ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes in its subtree),
    ``saved_tokens`` (words that members after the first need not read again,
    over the subtree) and ``ends_sha256`` (digest of the members that end
    here). No conversations give no rows.
    """
    if recipes is None:
        recipes = turns.where("conv_id IS NOT NULL").select("conv_id", F.col("conv_id").alias("base_id"), F.lit(0).alias("head")).distinct()
    members = stage_table(_members(stage_table(_fingerprinted(turns), "turns"), recipes), "trie-members")
    lengths = members.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("end"))
    before = Window.partitionBy("conv_id").orderBy("depth")
    parents = [F.lag(name).over(before).alias(f"parent_{name}") for name in NODE]

    nodes = members.select("conv_id", *NODE, "words", "check", F.struct(*parents).alias("parent")).groupBy(*NODE).agg(
        F.min("conv_id").alias("first_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.max("words").alias("words"),
        F.max("parent").alias("parent"),
        (F.min("check") == F.max("check")).alias("equal"),
    )
    # Members of a node have equal last turns in equal places; the digest kept out of the fingerprint must agree.
    nodes = nodes.withColumn(
        "n_convs", F.when(F.col("equal"), F.col("n_convs")).otherwise(F.raise_error(F.lit("two different turns share a fingerprint")))
    )
    nodes = stage_table(nodes.select(*NODE, "first_id", "n_convs", "words", "parent.*"), "trie-nodes")

    up = [f"parent_{name}" for name in NODE]
    children = nodes.where("depth > 0").groupBy(*[F.col(a).alias(b) for a, b in zip(up, NODE)]).agg(F.count(F.lit(1)).alias("n_children"))
    counted = nodes.join(children, list(NODE), "left").fillna(0, ["n_children"])
    above = nodes.select(*[F.col(b).alias(a) for a, b in zip(up, NODE)], F.col("first_id").alias("parent_conv_id"))
    named = counted.join(above, up, "left")

    own = counted.select(
        F.col("first_id").alias("conv_id"),
        "depth",
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        (F.col("n_children") == 0).cast("long").alias("leaf"),
    )
    below = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    sums = members.join(own, ["conv_id", "depth"], "left").select(
        *NODE, F.sum("saved").over(below).alias("saved"), F.sum("leaf").over(below).alias("leaf")
    )
    subtrees = sums.groupBy(*NODE).agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = _digests_of_ends(lengths.select("conv_id", "end.*"))
    return (
        named.join(subtrees, list(NODE))
        .join(ends, list(NODE), "left")
        .select(
            F.col("first_id").alias("conv_id"),
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"),
            F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
        )
    )
