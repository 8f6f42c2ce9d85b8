"""Zone analytics, request answering with result reuse, and cache-metric reporting on Spark.

Subpackages:

- ``functions``: column expressions (rounding rules, parsing, histogram buckets, box area).
- ``sources``: tables, CSV files bound by header name, metric logs, result-store snapshots.
- ``operators``: DataFrame-to-DataFrame operators (zones, requests, answers, expiry, metrics).
- ``plans``: end-to-end jobs that read a data folder and return or write results.
- ``streaming``: Structured Streaming forms of metric ingest, live statistics and serving.
"""

__version__ = "0.1.0"
