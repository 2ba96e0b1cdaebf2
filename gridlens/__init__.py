"""gridlens: anomaly analytics for distributed-energy telemetry on Apache Spark.

The library turns inverter and grid-device telemetry into labelled evaluation
data, rolling features, detector flags, votes and scores, both as batch
DataFrame jobs and as Structured Streaming queries.

Layout:

* ``gridlens.sources``   readers and writers: tables, vendor exports, run logs,
  broker messages.
* ``gridlens.functions`` column helpers: value coercion, topic matching,
  deterministic random draws.
* ``gridlens.operators`` DataFrame -> DataFrame building blocks: series
  positions, injection, rolling features, detectors, scoring, monitoring,
  training.
* ``gridlens.plans``     end-to-end jobs over a folder of tables.
* ``gridlens.streaming`` the live forms of enrichment, logging and status.
"""

__version__ = "0.1.0"
