"""emberline: clean, warehouse and report on fire-incident records with Spark.

The package turns a raw, messy incident export (typed-in text values, repeated
incident numbers, several date formats, point text) into a deduplicated staging
table, a star schema, data-quality audits and summary reports.  Every step is a
``DataFrame -> DataFrame`` function built from Spark built-ins, so Catalyst
plans the whole job and it scales with the cluster.

Layout:

* ``functions``  column expressions (null tokens, timestamps, points, addresses,
  actions, measures, report formatting)
* ``sources``    readers and writers (feed tables, raw CSV text, publishing)
* ``operators``  reusable distributed operators (dedup, ranking, quantiles,
  profiling, constraint audits, merges, heavy hitters)
* ``plans``      the jobs and reports assembled from the above
* ``streaming``  continuous ingest and continuously maintained aggregates
"""

__version__ = "0.1.0"
