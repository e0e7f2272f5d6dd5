"""Locating and reading the job's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.coordinates import parse_coordinate
from cellcast.sources.workspace import stage_table


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(table_path(root, name))


def read_weather(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """Read weather readings, optionally only those filed under one year.

    The filter is on the filing column ``year``: on a ``year=/month=/day=``
    folder tree it prunes whole folders, and on a flat table it is pushed to
    the Parquet reader. Coordinates kept as text are parsed; text that is no
    number, such as ``NA``, becomes NULL. The parsed readings are staged, since
    every later filter on a coordinate would otherwise parse its text again.
    """
    df = spark.read.parquet(path)
    text = [name for name, kind in df.dtypes if name in ("lat", "lng") and kind == "string"]
    if year is not None:
        df = df.where(F.col("year") == int(year))
    if text:
        df = stage_table(df.withColumns({name: parse_coordinate(F.col(name)) for name in text}), "readings-parsed")
    return df
