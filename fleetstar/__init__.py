"""fleetstar: multi-fleet taxi trips to a star schema and dashboard reports, on Spark.

The package turns raw trip tables of several fleets (metered yellow and green
cabs, for-hire vehicles) into a bronze / silver / gold star schema with stable
content-derived keys, attaches zone coordinates computed from zone polygons,
publishes the star, and answers date-range reports over it.

Layout:
    schemas     declared source schemas and per-fleet descriptions
    sources/    readers and writers: source tables, the lake, the warehouse
    functions/  column expressions: calendar, keys, rounding, geometry
    operators/  DataFrame-to-DataFrame building blocks
    plans/      named jobs: ingest, silver, gold, reports, checks
    streaming/  Structured Streaming versions of the landing and a dimension
"""

__all__ = ["schemas"]
