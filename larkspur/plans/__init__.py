"""End-to-end jobs.  Each job function takes ``(spark, base_dir, ...)`` and returns a DataFrame;
``base_dir`` holds one Parquet file per input table (``ratings.parquet``, ``movies.parquet``...).

Where a job's result can be stated in SQL, the statement sits beside the job as a constant
named ``<JOB>_SQL``; it reads the same tables as views and the tests compare both.
"""
