"""valuelens: customer-value analytics on Spark.

Turns order history into customer-value groups: validates delivered order
rows, scores every customer on recency, frequency and spend (RFM), assigns
rule-based tiers, clusters customers with k-means into named segments, and
reports revenue per group.  Every step is a DataFrame -> DataFrame function
that composes with ``DataFrame.transform`` and runs as ordinary Spark jobs.

Layout:

* ``valuelens.functions``  column expressions: text parsing, rounding, tier rules
* ``valuelens.sources``    readers, writers and reporting views
* ``valuelens.operators``  quality checks, metrics, ranking, scoring, clustering
* ``valuelens.plans``      end-to-end jobs built from the operators
* ``valuelens.streaming``  Structured Streaming ingest and running metrics
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
