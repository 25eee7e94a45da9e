"""isobar: daily weather analytics on Spark.

Cleans landed station readings into a typed table, aggregates them into
district, monthly and weekly climate figures, audits data quality, fits
least-squares evapotranspiration models and keeps result tables current as
new readings land.  Every job is a composition of DataFrame operations that
Spark plans and distributes; Python only assembles the plans.
"""

__all__ = ["schemas"]
