"""xmlyard: turn large collections of XML into Spark tables.

The package scans landed files (plain, gzipped, zipped and nested archives),
unpacks them on the executors, flattens XML into typed rows and writes CSV,
sending damaged inputs to a rejects table. For XML of irregular shape it
offers a node table that is navigated, counted, edited and printed back as
XML with ordinary Spark windows and aggregates.

Sub-packages:

* ``sources``   -- file listings, archive and gzip unpacking, text decoding
* ``functions`` -- column functions: entities, escaping, whitespace
* ``operators`` -- per-document XML helpers, spec-driven flattening, the node
  table and everything built on it
* ``sinks``     -- CSV, gzip and XML writers, tables updated by key
* ``plans``     -- end-to-end jobs (order conversion, message ingestion, profiles)
* ``streaming`` -- the same jobs run incrementally with Structured Streaming
"""

__version__ = "0.1.0"
