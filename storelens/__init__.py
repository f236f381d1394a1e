"""Spark-native analytics for an online store and its ad account.

The package turns raw landed records (orders, customers, checkouts, products
and ad exports, appended by every landing run) into typed warehouse tables,
and computes revenue, customer, lead, inventory and advertising reports as
lazy DataFrame plans. Purchase conversion events with hashed e-mail addresses
are produced in delivery batches, by a batch job or a Structured Streaming
job.

Layout:

- ``functions``: column expressions (parsing, money, exact ratios, periods,
  hashing, tiers and stock labels, display labels).
- ``sources``: raw schemas, landed-table readers, versioned warehouse tables
  (replaced only after a commit), SQL views and CSV export.
- ``operators``: ``DataFrame -> DataFrame`` building blocks: version choice,
  typing, quarantine, revenue, customer, lead, inventory, ads, overview and
  event reports, and merges.
- ``plans``: every query as a ``(spark, landing_dir)`` function (reports,
  loads, the refresh job, run merges), plus reference SQL for DuckDB.
- ``streaming``: incremental jobs over landed files with checkpoints.
- ``session``: recommended session settings and partition sizing.
"""

DEFAULT_AS_OF = "2024-06-20T12:00:00Z"
