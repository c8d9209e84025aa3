"""fieldbook: incremental ingestion, typing, reshaping and reporting of mobile-form data on Spark.

Modules:

* ``functions`` - column expressions: Unicode trimming, value typing, JSON variants, event times.
* ``sources``   - table readers, list-page envelopes, fetched documents, run logs, exports.
* ``operators`` - DataFrame-to-DataFrame steps: filters, flattening, dedupe, keyed merges,
  pivots, intake and KPI reports, run-log parsing and profiling.
* ``plans``     - whole jobs composed from the operators (incremental loads, reports), each a
  function of ``(spark, folder)`` that reads the named tables from ``folder``.
* ``streaming`` - the same jobs as Structured Streaming queries with checkpoints.
"""

__version__ = "0.1.0"
