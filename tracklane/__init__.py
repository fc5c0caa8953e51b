"""tracklane: shipment tracking and SLA analytics on Apache Spark.

Carrier status events land as files; tracklane ingests them incrementally,
cleans and validates them, folds them into one current-state row per
shipment even when events arrive late or out of order, flags shipments that
are overdue or close to their delivery deadline, and reports weekly carrier
success rates.  Everything is expressed with Spark DataFrames, SQL
expressions and Structured Streaming over Parquet.

Layout:

* ``functions``  - column expressions (time parsing, status rules, SLA hours)
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning, latest
  per key, conditional upsert, the state fold and its history, reports,
  audits, table layout jobs)
* ``sources``    - table readers and the JSON landing-file source
* ``streaming``  - Structured Streaming jobs (ingest, clean, state, scorecard,
  alerts)
* ``plans``      - named jobs that read a folder of tables and return a
  result DataFrame
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
