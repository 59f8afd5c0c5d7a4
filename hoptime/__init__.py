"""hoptime: stop-to-stop bus travel times on Spark.

The package turns vehicle-monitoring snapshots into stop-to-stop travel
segments, then learns robust per-cell statistics (median, MAD, 10th and 90th
percentiles) per route, direction, stop pair, UTC weekday and hour.

Layout
------
- ``sources``    readers for landed feed payloads and stored tables, sinks.
- ``functions``  column expressions (JSON unwrapping, ISO-8601 times, buckets).
- ``operators``  lazy DataFrame -> DataFrame building blocks.
- ``plans``      jobs over stored tables: each reads inputs, wires operators,
                 and writes or returns results.
- ``streaming``  Structured Streaming versions of the collector.
"""

__version__ = "0.1.0"
