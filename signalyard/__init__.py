"""signalyard: telemetry analytics on Spark.

Logs, metrics and traces arrive as OTLP/JSON messages or as flat tables. The
package turns them into DataFrames and answers the questions an operator of a
web fleet asks: error alerts per minute, request rates and latency quantiles,
log search, trace trees and the links between the three signals.

Layout:

* ``functions`` - column expressions (JSON parsing, severities, series names).
* ``sources`` - readers and writers for message landings and stored tables.
* ``operators`` - DataFrame -> DataFrame transforms, one module per signal.
* ``plans`` - named jobs that read the stored tables of a folder and run the
  operators end to end.
* ``streaming`` - Structured Streaming versions of the alert, counting,
  forwarding, ingest and per-minute jobs.
"""

__version__ = "0.1.0"
