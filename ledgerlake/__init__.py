"""ledgerlake: change-data-capture analytics for payments on Apache Spark.

Change feeds of transactions and merchants (inserts, updates, deletes) are
validated, reduced to the newest version per key, applied to keyed state
tables, and rolled up into a daily revenue mart that is kept current as late
and corrected records arrive.  Every step is a DataFrame operator, so Catalyst
plans the joins, shuffles and scans.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
