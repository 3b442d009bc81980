"""gustline: a PySpark engine that ingests weather forecasts and scores them.

Packages:

* ``functions``: column expressions (message parsing, time axes, days).
* ``sources``: table readers, history and live sinks, the forecast poller.
* ``operators``: DataFrame-to-DataFrame steps (unnesting, scoring, reports,
  audits, topic records, energy).
* ``plans``: jobs over a folder of tables, table builds and the incremental
  store, with DuckDB statements of the batch jobs' results.
* ``streaming``: Structured Streaming ingest and stateful streams.
"""
