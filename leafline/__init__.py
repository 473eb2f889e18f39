"""leafline: plant-health sensor telemetry analytics on Apache Spark.

The library turns polled sensor readings (nested JSON records, one per plant
per poll) into clean, flagged rows, loads them incrementally into a
normalised store of eight dimensions and one fact table, and derives daily
summaries, dashboard data sets, alert feeds and sensor-health reports.

Everything is expressed as DataFrame transformations so that Catalyst plans
the work: filters reach the Parquet scans, aggregations are partial before
they shuffle, and dimension lookups become broadcast joins only when the
planner's size estimate allows it.

Sub-packages:

* ``functions``  column expressions (title case, phone and email repair,
  ISO-8601 parsing, JSON paths)
* ``sources``    readers and writers (store tables, HTTP responses, raw JSON
  landing, clean CSV, an HTTP range data source)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs over a data folder, one per report or load
* ``streaming``  Structured Streaming versions of ingest and live panels
"""

__version__ = "0.1.0"
