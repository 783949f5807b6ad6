"""layerline: layered (bronze, silver, gold) lakehouse pipelines as Spark DataFrame jobs.

The package is organised by what a piece of code does:

* ``sources``   - reading raw exports (CSV, Parquet, files named by URL) and message feeds.
* ``functions`` - column-level helpers (date text parsing, column-name cleaning, SQL text).
* ``operators`` - DataFrame -> DataFrame operators (projections, filters, row changes,
  quality measures) that compose with ``DataFrame.transform``.
* ``tables``    - versioned tables over plain Parquet: commits, history and time travel.
* ``plans``     - the exam lakehouse jobs (bronze, silver, gold, quality, registry replay)
  built from the pieces above.
* ``streaming`` - the same transforms run incrementally with Structured Streaming.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
