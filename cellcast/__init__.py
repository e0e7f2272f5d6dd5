"""cellcast: hotel and weather enrichment on Spark.

The library repairs hotel coordinates by geocoding their addresses, tags
hotels and daily weather readings with geohash cells, averages the readings
per cell and day, attaches the hotels of each cell and writes the result as
Parquet folders per day. Every step is a function from DataFrame to
DataFrame built from Spark's own column expressions, so Catalyst plans and
optimises the whole job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
