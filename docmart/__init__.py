"""docmart: turn nested shop documents into a typed, month-partitioned analytics warehouse.

The package is a set of DataFrame -> DataFrame functions with I/O at the edges:

* ``sources``   - declared document schemas, collection scans and the Parquet warehouse
* ``functions`` - column expressions (durations, exact rounding, JSON lists, ...)
* ``operators`` - first-arrival dedup, constraint checks, key upserts
* ``plans``     - table loads, marts, the daily job, analytics, models and generators
* ``streaming`` - Structured Streaming versions of dedup, windows, visits and upserts

``python -m docmart daily ...`` runs the daily job from a shell or ``spark-submit``.
"""

from docmart.session import prepare

__all__ = ["prepare"]
