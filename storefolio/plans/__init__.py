"""Pipeline jobs, grouped by domain.

Every job is a function ``job(spark, input_dir, ...)`` that reads tables from ``input_dir`` and returns a DataFrame.
Jobs that write tables also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``.sql`` files next to the jobs are DuckDB reference queries that the tests compare the job results against.
"""
