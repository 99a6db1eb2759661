"""cellar: Spark-native jobs for a traffic-camera event system.

The library turns raw inputs -- a partitioned message log of camera events,
key/value text files, a mutation log of a keyed and versioned cell store,
lookup requests, table definitions and landed byte files -- into reports,
stores and streams, all as DataFrame plans that Catalyst optimises.

Subpackages:

* ``functions``  column expressions (time text, durations, byte sizes, hashes,
  JSON fields, splitting rules).
* ``sources``    readers and writers (tables, text, landed files, streams,
  text folders per tag, console previews).
* ``operators``  DataFrame -> DataFrame building blocks (pair parsing and
  aggregation, camera-event validation, the versioned cell store, the table
  catalog, order-based numbering).
* ``plans``      whole jobs over a folder of input tables, each taking
  ``(spark, tables_dir)`` and returning a DataFrame.
* ``streaming``  Structured Streaming jobs: camera ingest, running counts,
  line echo and batch previews.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
