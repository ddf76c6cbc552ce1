"""tripgraph: spending analytics over a taxi-trip and friendship-graph data set, on Spark.

The package answers two questions at any scale Spark can reach:

* batch: on a given day, whose friends spent the most? (trips -> daily spend ->
  one-hop friend spend -> leaderboards and serving tables)
* streaming: where is the high-value cohort being dropped off right now?
  (drop-off messages -> cohort filter -> per-cell counts per 10-second window
  -> live cells with an expiry)

Layout:

* ``functions``  column-expression builders (time parsing, money, geohash, JSON kinds)
* ``sources``    readers for the stored tables and the raw file formats
* ``operators``  DataFrame -> DataFrame steps (validation, joins, aggregates, rankings)
* ``sinks``      writers (CSV, JSON lines, JSON arrays, serving layouts)
* ``plans``      end-to-end jobs over a table folder, the public entry points
* ``streaming``  Structured Streaming jobs (live cells, de-duplication, replay)
"""

__version__ = "0.1.0"
