"""eventide: windowed and stateful analytics on Spark tables and streams.

The package is a set of composable functions of the form ``f(df, ...) -> DataFrame``
(usable with ``DataFrame.transform``) plus ready-made jobs in :mod:`eventide.plans`
that read the input tables, run one analysis and return its result.

Sub-packages:

* :mod:`eventide.sources` - declared table schemas, batch and bounded-stream readers,
  line streams and seeded corpus excerpts.
* :mod:`eventide.functions` - column expressions: Java-compatible trimming, tokenising,
  comma splitting, checked number parsing and time formatting.
* :mod:`eventide.operators` - parsers, time windows, watermarks and lateness, ordered
  (prefix) scans, keyed state in table form and partition layout changes.
* :mod:`eventide.streaming` - Structured Streaming forms of the jobs with checkpoints,
  idempotent sinks and end-of-input flushing.
* :mod:`eventide.plans` - the jobs, each a function ``(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
