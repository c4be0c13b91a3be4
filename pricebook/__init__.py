"""pricebook: price history and collection valuation on Spark DataFrames.

The package is a set of functions from DataFrames to DataFrames:

* ``sources``   read and write tables and landed files with fixed schemas,
* ``functions`` column expressions (dates, money, text),
* ``operators`` reusable steps (as-of lookups, first-wins ranking, keyed appends and upserts),
* ``plans``     the jobs: price changes, portfolio, quote ingest, catalogue, assets, request logs,
* ``streaming`` incremental versions of the ingest jobs.

Every job takes its inputs as DataFrames; the ``*_job(spark, root)`` helpers read the tables
stored under ``root`` and call the DataFrame function.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
