"""From raw documents to packed training sequences, in stages that each read what the one before kept.

A stage takes the session, the documents and the folder of the other tables, and returns
documents with the same columns; the last one returns the packed pieces.  Between stages the
documents are written and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larkspur.llm import stages
from larkspur.session import scratch_dir
from larkspur.sources.tables import read_table

STAGES = [
    ("keep good texts", stages.keep_good_texts),
    ("drop exact copies", stages.drop_exact_copies),
    ("drop near copies", stages.drop_near_copies),
    ("mask personal data", stages.mask_identifiers),
    ("pack sequences", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_dir(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
