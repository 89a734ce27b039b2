"""Ready-made jobs.  Each is a function ``(spark, data_dir) -> DataFrame`` that reads the
input tables below ``data_dir``, runs one analysis and returns its result.  Jobs that
must leave output behind (quarantines, output tables, streaming sinks) write below the
shared folder named by ``spark.checkpoint.dir`` (see :mod:`eventide.session`).

Expected-result SQL for DuckDB sits beside the jobs it describes, as ``*_SQL`` constants over
views named like the input tables; the tests compare each job with it.
"""
