"""ledgerline: batch analytics for a consumer-lending warehouse on Apache Spark.

The package computes the daily loan-portfolio balance and aging report, the weekly
staff allowance and the calendar context of a run, and it maintains the tables behind
them: full and incremental replication through dated extracts, schema conformance,
keyed upserts, monthly archiving and dated snapshots.

Every job is a composition of DataFrame operations with an explicit run date
(``as_of``); nothing reads the wall clock.

Layout:

- ``sources``   reading tables: Parquet folders, JDBC, incremental change sets,
  newline-delimited JSON extracts.
- ``sinks``     writing tables safely: ensure, guarded overwrite, upsert, append,
  copy, reset and snapshot freeze.
- ``operators`` relational building blocks: schema conformance, code lookups,
  band joins, NOT IN anti-joins, latest-per-group.
- ``functions`` column expressions: defaults, strict parsing of notes, names,
  calendar fields.
- ``plans``     the business jobs built from the pieces above.
- ``streaming`` the same figures maintained continuously with Structured Streaming.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
