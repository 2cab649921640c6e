"""The stages that turn raw documents into training sequences.

Each takes (session, documents, folder of the other tables).  All but the last return the
documents they keep, with the columns they came with; null texts count as empty ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.byte_pairs import default_ranks_path
from larkspur.llm.exact_copies import drop_copies
from larkspur.llm.near_copies import find_near_copies
from larkspur.llm.packing import pack_documents
from larkspur.llm.personal_data import mask_personal_data
from larkspur.llm.quality import fit_quality, labelled_sample, score_quality
from larkspur.sources.tables import read_table

SCORE = "quality score of the text"


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones scores 0.5 or more."""
    model = fit_quality(labelled_sample(docs, read_table(spark, base_dir, "labels"), "quality"))
    return score_quality(docs, model, score=SCORE).where(F.col(SCORE) >= 0.5).drop(SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of documents with equal texts the one with the largest id."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near-copies the document with the smallest id; documents without an id or without words stay."""
    dropped = (find_near_copies(docs).where("doc_id is not null and component_id < doc_id")
               .select(F.col("doc_id").alias("dropped_id")).distinct())
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def mask_identifiers(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind; ``n_chars`` is counted anew."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 1024 tokens."""
    return pack_documents(docs, default_ranks_path())
