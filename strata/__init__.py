"""strata: a Spark-native retail analytics engine.

Raw retail feeds (customers, products, regions, orders and later order
deliveries) are ingested into a bronze layer with lineage, refined into
cleaned, deduplicated silver tables, joined into a star, and aggregated into
gold reporting tables, with data-quality reports along the way. Every
operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
