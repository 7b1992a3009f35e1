"""cityzones: city-grid telecom activity zoning and air-quality analytics on Spark.

The package is a set of DataFrame -> DataFrame operators (``cityzones.operators``),
column expressions (``cityzones.functions``), table readers and writers
(``cityzones.sources``), end-to-end jobs over a folder of input tables
(``cityzones.plans``) and Structured Streaming jobs (``cityzones.streaming``).

Operators never create a session, change session settings or collect rows;
the caller owns the SparkSession.
"""

__version__ = "0.1.0"
