"""clickpath: a Spark-native clickstream analytics library.

Events travel through a message topic, land in an hour-partitioned JSON lake,
are cleaned, counted per product, enriched from a product catalog and loaded
into a warehouse table.  Every job here is a DataFrame / Structured Streaming
plan: Catalyst and the shuffle do the work, so the same code runs on a laptop
and on a cluster.
"""

__version__ = "0.1.0"
