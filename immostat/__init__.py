"""Property-sale price analytics on Spark.

Lands delimited or zipped sale files in a partitioned raw zone, cleans Paris
flat sales, computes exact price-per-m2 statistics per postal code and for the
whole market, keeps them in monthly tables through idempotent upserts, and
derives district rankings and month-over-month trends.
"""

__version__ = "0.1.0"
