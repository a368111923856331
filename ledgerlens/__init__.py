"""ledgerlens: payment-transaction analytics on Spark DataFrames.

The library reads a digital wallet's transactions (two yearly fact tables and
four lookups in a star schema) and builds reports, data-quality checks,
customer analytics, time series, models and streaming jobs from them.  Every
job is a declarative DataFrame plan, so Catalyst prunes columns, pushes
filters into the Parquet scan and picks join strategies.
"""

from ledgerlens.sources.tables import Tables

__all__ = ["Tables"]
