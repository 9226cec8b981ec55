"""tillroll: retail order analytics on Spark DataFrames.

Every job is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so Catalyst plans it and the same code runs on a laptop
or a cluster.  Sub-packages:

* ``sources``   -- table schemas, table loading, feed-line parsing, text files
* ``functions`` -- column expressions (strict field tests, device types, amounts)
* ``operators`` -- reusable multi-step building blocks (enrichment, ranking,
  top-k, latest-record merge, shipment periods, table versions)
* ``plans``     -- the reports, checks and ingestion jobs
* ``streaming`` -- Structured Streaming jobs over the landing feed
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
