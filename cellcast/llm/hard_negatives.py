"""Hard negatives for contrastive training, mined by exact integer products.

Every anchor is held against every row. Rows and anchors are dealt into
blocks of bounded size, and each pair of blocks is one tile of scores: the
product of two integer matrices, computed by Strassen's recursion. A first
pass over the tiles finds each anchor's positives, a second one the negatives
that lie in the score window of each positive. A tile hands on only the first
few of each list, and lists of several tiles merge into the first few of all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast.sources.shipping import ship_package

#: Rows and anchors in one tile; its scores take 32 MB.
ROWS_PER_BLOCK, ANCHORS_PER_BLOCK = 4096, 1024
#: Below this size of any side, Strassen's additions cost more than the multiplication they save.
SMALLEST_SPLIT = 32
#: Scaled components are held within this size, so that products of 2,048 components fit into 64 bits.
LARGEST = 2**26
#: Doubles hold every whole number up to here.
EXACT_DOUBLE = 2**53


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of two int64 matrices of any shape.

    Odd sides are padded with zeros. Sums that leave 64 bits on the way wrap
    around and come back, so the result is right whenever it fits itself.
    """
    rows, inner = a.shape
    columns = b.shape[1]
    if min(rows, inner, columns) <= SMALLEST_SPLIT:
        largest = [int(np.abs(m).max(initial=0)) for m in (a, b)]
        if 0 <= largest[0] * largest[1] * inner < EXACT_DOUBLE:
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    if rows % 2 or inner % 2 or columns % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
        return multiply(a, b)[:rows, :columns]
    i, j, k = rows // 2, inner // 2, columns // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])


def _sizes(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().value_lengths().to_numpy()


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """The vectors of a table as rows of whole numbers, short ones filled up with zeros."""
    vectors, sizes = table["vector"].combine_chunks(), _sizes(table)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _tile(anchors: pa.Table, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and labels of the rows by ascending id, and their scores with every anchor."""
    rows = rows.sort_by("id")
    width = int(max(_sizes(anchors).max(), _sizes(rows).max()))
    scores = multiply(_matrix(anchors, width), np.ascontiguousarray(_matrix(rows, width).T))
    return rows["id"].to_numpy(), rows["label"].to_numpy(), scores


def _first(scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the highest scores, ties in the order given."""
    if len(scores) > 4 * count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        among = np.flatnonzero(scores >= least)
        return among[np.argsort(-scores[among], kind="stable")[:count]]
    return np.argsort(-scores, kind="stable")[:count]


def _positives(count: int):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if anchors.num_rows and rows.num_rows:
            ids, labels, scores = _tile(anchors, rows)
            members = {label: np.flatnonzero(labels == label) for label in set(anchors["label"].to_pylist())}
            for anchor, label, line in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), scores):
                same = members[label]
                same = same[ids[same] != anchor]
                best = same[_first(line[same], count)]
                out += zip([anchor] * len(best), line[best].tolist(), ids[best].tolist())
        return pa.table([list(c) for c in zip(*out)] or [[]] * 3, schema=pa.schema([(n, pa.int64()) for n in ("anchor_id", "positive_score", "positive_id")]))

    return find


def _negatives(count: int, low: int, high: int):
    names = ("anchor_id", "positive_id", "positive_score", "negative_score", "negative_id")

    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if anchors.num_rows and rows.num_rows:
            ids, labels, scores = _tile(anchors, rows)
            for anchor, label, positives, line in zip(*(anchors[c].to_pylist() for c in ("id", "label", "positives")), scores):
                other = np.flatnonzero(labels != label)
                line = line[other]
                for positive in positives:
                    score = positive["positive_score"]
                    # 100 * negative lies between low and high times the positive's score.
                    within = np.flatnonzero((line >= -(-low * score // 100)) & (line <= high * score // 100))
                    best = within[_first(line[within], count)]
                    out += [(anchor, positive["positive_id"], score, int(line[b]), int(ids[other[b]])) for b in best]
        return pa.table([list(c) for c in zip(*out)] or [[]] * 5, schema=pa.schema([(n, pa.int64()) for n in names]))

    return find


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
) -> DataFrame:
    """For every anchor and each of its positives, the hardest negatives within a score window.

    A component ``x`` counts as ``floor(scale * x)`` (within ``LARGEST``), and a
    row's score is its inner product with the anchor; a shorter vector counts
    as followed by zeros. Higher scores come first, ties by smaller id. An
    anchor's positives are its first ``positives`` other rows of the same
    label, and each one's negatives the first ``negatives`` rows of other
    labels with ``low`` to ``high`` percent of its score. All of them are
    returned where there are fewer.

    Rows with a NULL id, label, vector or component, or with a component that
    is not finite, take no part. Ids should be unique: an anchor listed twice
    counts once, any other repeated row as often as it occurs. An empty table
    gives an empty result. Columns: ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    """
    ship_package(vectors.sparkSession)
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull() & finite)

    def whole(x: Column) -> Column:
        scaled = F.lit(float(scale)) * x.cast("double")
        return F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), scaled))).cast("int")

    columns = [
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.transform(vector, whole).alias("vector")
    ]
    rows, chosen = usable.select(*columns), usable.where(is_anchor).dropDuplicates([id_col]).select(*columns)
    # Counts of ids alone; they only set the number of blocks.
    row_blocks = -(-vectors.count() // ROWS_PER_BLOCK) or 1
    anchor_blocks = -(-vectors.where(is_anchor).count() // ANCHORS_PER_BLOCK) or 1

    def block(count: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    dealt = rows.withColumn("row_block", block(row_blocks, 1)).withColumn("anchor_block", every(anchor_blocks))
    tiles = dealt.groupBy("row_block", "anchor_block")

    def against_all(asked: DataFrame, find, schema: str) -> DataFrame:
        spread = asked.withColumn("anchor_block", block(anchor_blocks, 2)).withColumn("row_block", every(row_blocks))
        return spread.groupBy("row_block", "anchor_block").cogroup(tiles).applyInArrow(find, schema)

    def first(found: DataFrame, keys: list[str], score: str, number: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), number)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    close = first(
        against_all(chosen, _positives(positives), "anchor_id long, positive_score long, positive_id long"),
        ["anchor_id"], "positive_score", "positive_id", positives,
    )
    listed = close.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    hard = against_all(
        chosen.join(listed, "id"),
        _negatives(negatives, low, high),
        "anchor_id long, positive_id long, positive_score long, negative_score long, negative_id long",
    )
    return first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
