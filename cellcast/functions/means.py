"""Order-independent means.

A plain ``avg`` over doubles depends on the order in which partial sums
meet, so the same readings can give means that differ in the last bit
depending on partitioning. These aggregates cut each value into whole
numbers that add up exactly: millionths, in an upper and a lower part, and
what lies beyond six decimals. The parts of a value are small, so sums do not
overflow. Equal sets of values then give identical means, however the rows
are partitioned, as long as they add up to less than about 9e15; beyond that
the last bits are rounded. NULLs are skipped, a NaN makes the mean NaN, and infinities
behave as in floating-point addition; values from 1e300 count as infinite.
Every part is a plain sum or count, so aggregation stays hash-based and
map-side combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 1_000_000.0
#: Millionths in one unit of the upper part.
UPPER = float(2**20)
#: Resolution of the rest beyond six decimals.
REST = 1e13
#: From here on a double has no six decimals, and so no rest.
NO_REST = float(2**33)
INFINITE = 1e300

_PARTS = ("h", "l", "r", "n", "nan", "pinf", "ninf")


def mean_parts(c: Column | str, name: str) -> list[Column]:
    """Aggregate columns whose combination by ``mean_of`` is the mean of ``c``.

    ``rint`` rounds with plain double arithmetic. The upper part is summed as
    a double, which is exact for whole numbers up to 2**53 and never overflows.
    """
    c = F.col(c) if isinstance(c, str) else c
    value = F.when(F.abs(c) < F.lit(INFINITE), c).otherwise(F.lit(0.0))
    millionths = F.rint(value * F.lit(SCALE))
    upper = F.rint(millionths / F.lit(UPPER))
    rest = F.when(F.abs(value) < F.lit(NO_REST), value - millionths / F.lit(SCALE)).otherwise(F.lit(0.0))
    return [
        F.sum(upper).alias(f"_{name}_h"),
        F.sum((millionths - upper * F.lit(UPPER)).cast("long")).alias(f"_{name}_l"),
        F.sum(F.rint(rest * F.lit(REST)).cast("long")).alias(f"_{name}_r"),
        F.count(c).alias(f"_{name}_n"),
        F.count_if(F.isnan(c)).alias(f"_{name}_nan"),
        F.count_if((c >= F.lit(INFINITE)) & ~F.isnan(c)).alias(f"_{name}_pinf"),
        F.count_if(c <= F.lit(-INFINITE)).alias(f"_{name}_ninf"),
    ]


def merge_parts(name: str) -> list[Column]:
    """Re-aggregate the parts of ``mean_parts`` over coarser groups."""
    return [
        F.sum(f"_{name}_{p}").alias(f"_{name}_{p}") for p in _PARTS
    ]


def mean_of(name: str) -> Column:
    """The mean from the parts made by ``mean_parts``; NULL when there were no values."""

    def part(p):
        return F.col(f"_{name}_{p}")

    total = part("h") * F.lit(UPPER) + part("l").cast("double") + part("r").cast("double") * F.lit(SCALE / REST)
    exact = total / (part("n").cast("double") * F.lit(SCALE))
    return (
        F.when(F.coalesce(part("n"), F.lit(0)) == 0, F.lit(None).cast("double"))
        .when((part("nan") > 0) | ((part("pinf") > 0) & (part("ninf") > 0)), F.lit(float("nan")))
        .when(part("pinf") > 0, F.lit(float("inf")))
        .when(part("ninf") > 0, F.lit(float("-inf")))
        .otherwise(exact)
    )
