"""larkspur: PySpark jobs that take raw tables and text to summaries, features and models.

The library is a set of plain functions over Spark DataFrames:

* ``larkspur.sources``   readers and writers (raw logs, delimited text, corpora, model files)
* ``larkspur.functions`` column expressions (year rule, tokenisers, log-line parsing)
* ``larkspur.operators`` reusable DataFrame operators (statistics, numbering, splits,
  features, classifiers, word vectors, metrics, de-duplication and merges)
* ``larkspur.plans``     the end-to-end jobs, one function per job, each taking
  ``(spark, base_dir)`` where ``base_dir`` holds one Parquet file per input table
* ``larkspur.streaming`` Structured Streaming versions of the ingest and summary jobs
"""

__version__ = "0.1.0"
