"""larkspur: JSON feeds to queryable tables on Apache Spark.

The package lands REST payloads and Kafka messages in raw (bronze), cleaned
(silver) and reporting (gold) layers, flattens nested documents, extracts
market quotes from stored pages, joins streams to static lookups, splits
records into date-partitioned tables, computes per-window price aggregates and
evaluates JSON alert rules over telemetry tables.  Every job is a DataFrame
plan, so the same transform runs as a batch query or inside Structured
Streaming.

Layout:

* ``functions``  - column expressions (name splitting, number cleaning, ...)
* ``sources``    - readers: Kafka, landed Kafka-shaped files, tables, HTTP
* ``sinks``      - writers: path and catalog tables, Kafka, complete-mode gold
* ``operators``  - DataFrame -> DataFrame transforms of each job
* ``streaming``  - checkpointed stream jobs wiring sources, operators, sinks
* ``plans``      - end-to-end jobs that read a folder of tables by name
"""

__version__ = "0.1.0"
