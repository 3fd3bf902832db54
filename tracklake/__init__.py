"""tracklake: a Spark warehouse for vehicle trajectory recordings.

The package loads delimited trajectory files idempotently into audited raw
tables, reshapes wide one-line-per-vehicle recordings into tracks and samples,
publishes typed staging views and per-run / per-vehicle-type marts, answers the
dashboard reports, evaluates not-null quality rules, and exports redacted JSON
report documents.  Every step is a DataFrame or Spark SQL job.

Layout:

* ``functions``  column expressions (strict casts, payload lookup, JSON helpers)
* ``sources``    file listing, delimited and wide readers, raw table storage, JDBC
* ``operators``  staging, marts, reports, quality rules, wide reshaping, documents
* ``plans``      whole jobs: the idempotent load, the warehouse run, mart upserts
* ``streaming``  Structured Streaming versions of the load and the marts
* ``jobs``       each job as a function of (spark, folder of input tables)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
