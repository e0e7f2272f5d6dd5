"""Geocoding addresses: request batches, providers and logged responses.

A provider turns a table of distinct ``query`` texts into one row per
query with ``lat``, ``lng`` and ``status`` ('ok' or 'not_found'). The
lookup provider is a join with an offline geocoder table. The HTTP
provider calls a web geocoder from the executors and writes its answers
to a table once, so later actions send no further requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.functions.coordinates import haversine_km, valid_point
from cellcast.operators.hotels import coerce_coordinates, incomplete_hotels, with_address_query

OK, NOT_FOUND, ERROR, MALFORMED = "ok", "not_found", "error", "malformed"


def request_batch(hotels: DataFrame) -> DataFrame:
    """Each distinct query of incomplete hotels once, with the rows and Ids needing it."""
    return (
        incomplete_hotels(hotels)
        .where(F.col("query").isNotNull())
        .groupBy("query")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("Id").alias("ids"))
    )


def distinct_queries(hotels: DataFrame) -> DataFrame:
    """Distinct non-NULL queries of incomplete hotel rows."""
    return incomplete_hotels(hotels).where(F.col("query").isNotNull()).select("query").distinct()


class LookupGeocoder:
    """Resolves queries by exact match against a table of (query, lat, lng).

    The table must hold at most one row per query.
    """

    def __init__(self, lookup: DataFrame, query: str = "query", lat: str = "lat", lng: str = "lng"):
        self.lookup = lookup.select(
            F.col(query).alias("query"), F.col(lat).alias("_g_lat"), F.col(lng).alias("_g_lng")
        )

    def resolve(self, queries: DataFrame) -> DataFrame:
        """One row per query: the lookup's lat and lng as stored, and the status.

        status is 'ok' when both values exist. A row with only one value
        keeps it, so coordinate repair can still fill that axis.
        """
        found = F.col("_g_lat").isNotNull() & F.col("_g_lng").isNotNull()
        return queries.select("query").join(self.lookup, "query", "left").select(
            "query",
            F.col("_g_lat").alias("lat"),
            F.col("_g_lng").alias("lng"),
            F.when(found, F.lit(OK)).otherwise(F.lit(NOT_FOUND)).alias("status"),
        )


def resolved_points(answers: DataFrame) -> DataFrame:
    """Provider answers with lat and lng kept only where the status is 'ok'."""
    ok = F.col("status") == OK
    return answers.select(
        "query", F.when(ok, F.col("lat")).alias("lat"), F.when(ok, F.col("lng")).alias("lng"), "status"
    )


def parse_responses(responses: DataFrame, body: str = "body", status: str = "http_status") -> DataFrame:
    """Classify each logged call and take the first match's point.

    outcome is 'error' for a non-200 status, 'malformed' for a NULL or
    invalid JSON body, 'ok' when the first entry of ``results`` has numeric
    ``geometry.lat`` and ``geometry.lng``, else 'not_found'. The body is
    parsed as a variant, so a truncated body is rejected as a whole rather
    than read up to the cut.
    """
    v = F.try_parse_json(F.col(body))
    lat_v = F.try_variant_get(v, "$.results[0].geometry.lat", "variant")
    lng_v = F.try_variant_get(v, "$.results[0].geometry.lng", "variant")
    numeric = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

    def is_num(x):
        return F.coalesce(F.schema_of_variant(x).rlike(numeric), F.lit(False))

    outcome = (
        F.when(F.col(status) != 200, F.lit(ERROR))
        .when(v.isNull(), F.lit(MALFORMED))
        .when(is_num(lat_v) & is_num(lng_v), F.lit(OK))
        .otherwise(F.lit(NOT_FOUND))
    )
    ok = outcome == OK
    return responses.select(
        "query",
        "requested_at",
        F.col(status).alias("http_status"),
        F.when(ok, F.try_variant_get(v, "$.results[0].geometry.lat", "double")).alias("lat"),
        F.when(ok, F.try_variant_get(v, "$.results[0].geometry.lng", "double")).alias("lng"),
        outcome.alias("outcome"),
    )


def failure_report(parsed: DataFrame) -> DataFrame:
    """Per query: calls, successes, first and last call, last outcome, resolved."""
    latest_first = F.struct((-F.unix_micros("requested_at")).alias("t"), F.col("outcome").alias("o"))
    return parsed.groupBy("query").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("outcome") == OK).alias("ok_calls"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.min(latest_first)["o"].alias("last_outcome"),
        (F.count_if(F.col("outcome") == OK) > 0).alias("resolved"),
    )


def merge_answers(lookup: DataFrame, parsed: DataFrame) -> DataFrame:
    """Merge successful logged answers into a lookup table, newest answer winning.

    Ties on time go to the smallest lat, then lng. Queries without answers
    keep their lookup row, and so do those whose row has a later ``updated_at``,
    so that logs may be merged in any order. Merging the same answers again
    changes nothing.
    """
    newest = (
        parsed.where(F.col("outcome") == OK)
        .groupBy("query")
        .agg(
            F.min(
                F.struct(
                    (-F.unix_micros("requested_at")).alias("t"),
                    F.col("lat").alias("lat"),
                    F.col("lng").alias("lng"),
                    F.col("requested_at").alias("at"),
                )
            ).alias("u")
        )
    )
    dated = F.col("updated_at") if "updated_at" in lookup.columns else F.lit(None).cast("timestamp")
    base = lookup.select("query", F.col("lat").alias("_b_lat"), F.col("lng").alias("_b_lng"), dated.alias("_b_at"))
    merged = base.join(newest, "query", "full")
    has_update = F.col("u").isNotNull() & ~F.coalesce(F.col("_b_at") > F.col("u.at"), F.lit(False))
    return merged.select(
        "query",
        F.when(has_update, F.col("u.lat")).otherwise(F.col("_b_lat")).alias("lat"),
        F.when(has_update, F.col("u.lng")).otherwise(F.col("_b_lng")).alias("lng"),
        F.when(has_update | F.col("_b_at").isNotNull(), F.lit("response")).otherwise(F.lit("lookup")).alias("source"),
        F.when(has_update, F.col("u.at")).otherwise(F.col("_b_at")).alias("updated_at"),
    )


def write_merged_lookup(lookup: DataFrame, parsed: DataFrame, output_path: str) -> DataFrame:
    """Merge answers into the lookup and write the result as the new lookup table.

    ``output_path`` is replaced as a whole. It must not be the folder the
    old lookup is read from: write the new table beside it and point
    readers at it, so a failed write never leaves a half-replaced lookup.
    """
    merge_answers(lookup, parsed).write.mode("overwrite").parquet(output_path)
    return lookup.sparkSession.read.parquet(output_path)


def disagreement(hotels: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distance between each complete hotel's own point and the geocoder's point."""
    parsed = with_address_query(coerce_coordinates(hotels)).where(valid_point("Latitude", "Longitude"))
    points = lookup.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select("query", "lat", "lng")
    return parsed.join(points, "query", "inner").select(
        "Id",
        "query",
        "Latitude",
        "Longitude",
        "lat",
        "lng",
        haversine_km(F.col("Latitude"), F.col("Longitude"), F.col("lat"), F.col("lng")).alias("distance_km"),
    )
