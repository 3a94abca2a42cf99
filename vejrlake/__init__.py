"""vejrlake: weather telemetry on Spark.

Turns forecast responses and JSON message streams into validated, partitioned
tables, keeps daily and monthly temperature reports current as new or late
readings arrive, and answers hourly, local-time and latest-reading questions for
any number of towns. Every step is a DataFrame transform or a Structured
Streaming query; rows stay on the executors.

Subpackages:

* ``functions``  - column expressions (unit conversion, rounding, time buckets)
* ``sources``    - readers and writers (tables, town list, responses, messages)
* ``operators``  - DataFrame -> DataFrame transforms (joins, aggregates, views)
* ``plans``      - multi-step jobs over a data folder or an observation store
* ``streaming``  - micro-batch ingest, relay and latest-reading streams
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
