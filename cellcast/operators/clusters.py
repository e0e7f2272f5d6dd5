"""Clusters of hotel Ids that share an address, directly or through chains.

Every Id is linked to the smallest Id of each of its addresses, one link per
Id and address however many Ids share it, and the clusters are the connected
components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.functions.address import address_query
from cellcast.operators.components import connected_components


def normalised_query() -> F.Column:
    """Address query lower-cased, with white-space runs turned into one space, trimmed."""
    q = address_query("Address", "City", "Country")
    return F.trim(F.regexp_replace(F.lower(q), r"\s+", " "))


def id_clusters(hotels: DataFrame) -> DataFrame:
    """One row per distinct non-NULL Id: its cluster (smallest Id) and the cluster size."""
    with_id = hotels.where(F.col("Id").isNotNull()).select("Id", normalised_query().alias("q"))
    addresses = with_id.where(F.col("q").isNotNull()).distinct()
    first = addresses.groupBy("q").agg(F.min("Id").alias("first"))
    shared = addresses.join(first, "q").select(F.col("Id").alias("a"), F.col("first").alias("b"))
    alone = with_id.select(F.col("Id").alias("a"), F.col("Id").alias("b")).distinct()
    labels = connected_components(shared.unionAll(alone)).checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("Id"), F.col("component").alias("cluster_id"), "size"
    )
