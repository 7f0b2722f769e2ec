"""waymark: Spark jobs for map extracts (OpenStreetMap elements) and bike-share trips.

The package is organised by role:

* ``waymark.sources``   – readers for element tables, raw OSM XML text and trip exports
* ``waymark.functions`` – Column-level helpers (tag predicates, tokenisers, name keys)
* ``waymark.operators`` – DataFrame -> DataFrame building blocks (current versions,
  tag and way-node tables, ranking, trip cleaning, XML element assembly, graph labels)
* ``waymark.plans``     – the analyses, each a function of ``(spark, folder)``
* ``waymark.streaming`` – Structured Streaming versions of the ingest and trip jobs
"""

__version__ = "0.1.0"
