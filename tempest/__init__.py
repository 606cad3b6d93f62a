"""tempest: weather ingestion, reporting and trip-weather analytics on Spark.

Payloads fetched from a weather service are staged as raw JSON, flattened
into a typed readings table, reported on per city, and matched to delivery
trips with as-of and nearest-in-time joins. Everything is expressed with the
DataFrame API so that Catalyst plans it and the work spreads over a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
