"""spendlens: public-expenditure analytics on Spark.

Loads yearly municipal expenditure declarations (zipped, Latin-1, Brazilian
number format) into a year-partitioned Parquet ledger, classifies accounts
into the function / subfunction hierarchy, and computes budget-execution,
unprocessed-payables, per-capita, composition and reporting-coverage
indicators as lazy ``DataFrame -> DataFrame`` operations.
"""

__version__ = "0.1.0"
