"""Bringing the written output up to date with a new hotel list.

The day folders hold every cell-day with its means and point, so a changed
hotel list needs no weather: the cell-days are taken from the output, the new
hotels attached, and the days whose rows differ written again.

From the moment a day folder is replaced, the output is the only place that
holds its means. So they are first set aside under ``_pending`` in the output
folder. Should a run stop while it swaps folders, the next one takes the days
that are missing from there.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcast.operators.hotels import HOTEL_COLUMNS, further_columns, quoted, with_clear_names
from cellcast.plans.enrichment import ENRICHED_SCHEMA, attach_hotels_by_day, enriched_schema, prepare_hotels
from cellcast.sources.folders import read_daily, write_daily
from cellcast.sources.workspace import remove_own_folder, scratch_path

CELL_DAY_COLUMNS = ("geohash", "wthr_date", "avg_tmpr_f", "avg_tmpr_c", "lat", "lng")
#: What stands for a list of hotels: their number and two sums over their hashes.
DIGEST = ("hotels", "high", "low")

PENDING_SCHEMA = T.StructType(
    [*[ENRICHED_SCHEMA[name] for name in CELL_DAY_COLUMNS], *[T.StructField(name, T.LongType()) for name in DIGEST]]
)


def _digest(columns: list[str]) -> list[Column]:
    """Aggregates that are equal for equal lists of hotels, in any order, repeats counted.

    Every hotel with a cell has a latitude; the row of a cell-day without hotels has none.
    """
    # A hash passes over NULLs, so where they stand is hashed too.
    row = F.xxhash64(*[F.col(quoted(c)) for c in columns], *[F.col(quoted(c)).isNull() for c in columns])
    hotel = F.col("Latitude").isNotNull()
    return [
        F.count_if(hotel).alias("hotels"),
        F.coalesce(F.sum(F.when(hotel, F.shiftright(row, 32))), F.lit(0)).alias("high"),
        F.coalesce(F.sum(F.when(hotel, row.bitwiseAND(F.lit(0xFFFFFFFF)))), F.lit(0)).alias("low"),
    ]


def _set_aside(spark: SparkSession, folder: str) -> DataFrame | None:
    """Cell-days that runs stopped part-way left behind; None when there never was one."""
    try:
        return spark.read.schema(PENDING_SCHEMA).parquet(f"{folder}/run=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _cell_days(spark: SparkSession, output_path: str, schema: T.StructType, pending: str) -> DataFrame:
    """Every cell-day of the output with the digest of its hotels.

    Days that only an earlier, stopped run still knows come without a digest.
    """
    columns = [f.name for f in schema.fields if f.name not in CELL_DAY_COLUMNS]
    written = read_daily(spark, output_path, schema)
    days = written.groupBy("geohash", "wthr_date").agg(
        *[F.any_value(name).alias(name) for name in CELL_DAY_COLUMNS[2:]], *_digest(columns)
    )
    left = _set_aside(spark, pending)
    if left is None:
        return days
    lost = left.join(written.select("wthr_date").distinct(), "wthr_date", "left_anti").dropDuplicates(["geohash", "wthr_date"])
    return days.unionByName(lost.withColumns({name: F.lit(None).cast("long") for name in DIGEST}))


def refresh_hotel_list(
    spark: SparkSession, hotels: DataFrame, provider, output_path: str, precision: int = 4
) -> DataFrame:
    """Replace the hotels in the written output with a new list; returns the output read back.

    The result equals a run of the whole job with the new list, while no
    reading is read. New hotels stand on every date of their cell and
    withdrawn ones on none. Only day folders whose rows change are written, so
    a second run with the same list writes nothing. ``precision`` must be the
    one that the output was written with.
    """
    tagged = prepare_hotels(with_clear_names(hotels), provider, precision, scratch_path(spark, "hotels-repaired"))
    schema = enriched_schema(tagged)
    pending = f"{output_path.rstrip('/')}/_pending"
    own = f"{pending}/run={uuid.uuid4().hex}"
    _cell_days(spark, output_path, schema, pending).write.parquet(own)
    days = spark.read.schema(PENDING_SCHEMA).parquet(own)

    columns = [*HOTEL_COLUMNS, *further_columns(tagged)]
    lists = tagged.where(F.col("geohash").isNotNull()).groupBy("geohash").agg(*_digest(columns))
    new = lists.select("geohash", *[F.col(name).alias(f"_{name}") for name in DIGEST])
    same = [F.col(name).eqNullSafe(F.coalesce(F.col(f"_{name}"), F.lit(0))) for name in DIGEST]
    changed = days.join(new, "geohash", "left").where(~(same[0] & same[1] & same[2])).select("wthr_date").distinct()
    rewritten = days.join(changed, "wthr_date", "left_semi").select(*CELL_DAY_COLUMNS)
    write_daily(attach_hotels_by_day(rewritten, tagged), output_path, "wthr_date", True)
    remove_own_folder(spark, own)
    return read_daily(spark, output_path, schema)
