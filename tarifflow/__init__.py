"""Spark jobs that consolidate electricity-tariff review data.

A review lead lists agents (distribution companies) on cover sheets, each with a
review year and month. The jobs here turn those sheets and six source tables
into the report extracts the team works from, plus monitoring views, histories
for technical notes and streaming jobs that keep results current.

Subpackages:

* ``sources``   -- declared schemas, table readers (Parquet, CSV, JDBC), writers.
* ``functions`` -- column expressions: code profiles, text comparison, labels.
* ``operators`` -- reusable DataFrame operators with no tariff knowledge.
* ``plans``     -- the extracts, the report run and the monitoring views.
* ``streaming`` -- Structured Streaming jobs over arriving uploads and facts.
"""

__version__ = "0.1.0"
