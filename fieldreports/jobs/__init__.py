"""Entry points: one function per report or check, each taking (spark, data_dir).

``data_dir`` holds the input tables as ``<name>.parquet``.  Jobs that write
take an optional ``out_dir`` (default: ``spark.fieldreports.outputDir`` or
the warehouse directory).  Where a job's result can be stated in SQL, its
module carries a DuckDB reference query as a ``<JOB>_SQL`` constant over
views named as the input tables; the tests compare each job with it.
"""
