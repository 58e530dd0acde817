"""bookpulse: review and catalogue analytics for an e-book store, built on Spark.

The library turns raw review and catalogue feeds into a cleaned silver table,
a curated base joined to product metadata, lifetime and monthly summaries, a
rule-based enrichment sample with sentiment and topics, and exports. Every
operator is a ``DataFrame -> DataFrame`` function over Spark SQL expressions;
composite jobs in :mod:`bookpulse.plans` write partitioned Parquet and register
catalog tables.
"""

__version__ = "0.1.0"
