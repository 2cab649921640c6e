"""Jobs over the standard tables: each applies one operation to a whole table and returns a compact result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.byte_pairs import decode_ids, default_ranks_path, encode_texts
from larkspur.llm.conversation_trie import branched, build_trie
from larkspur.llm.credentials import find_secrets
from larkspur.llm.exact_copies import find_copies
from larkspur.llm.near_copies import find_near_copies
from larkspur.llm.packing import pack_documents
from larkspur.llm.personal_data import find_personal_data
from larkspur.llm.phrases import find_collocations
from larkspur.llm.quality import fit_quality, labelled_sample, score_quality
from larkspur.llm.repeated_passages import remove_repeated_passages
from larkspur.llm.repeated_strings import remove_repeated_strings
from larkspur.llm.spans import as_text
from larkspur.llm.vector_search import search_top_k
from larkspur.sources.tables import read_table


def _of_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def _span_digest(found: DataFrame, kinds: list[str]) -> DataFrame:
    base = F.filter("spans", lambda s: s.kind.isin(kinds))
    return found.select("row.doc_id", *(_of_kind(k) for k in kinds), F.sha2(as_text(base), 256).alias("base_sha256"),
                        as_text(F.col("spans")).alias("spans"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: counts by format, a digest of their places, and all places."""
    found = find_personal_data(read_table(spark, base_dir, "documents"), ["doc_id"])
    return _span_digest(found, ["email", "ip", "card", "phone"])


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document: counts by format, a digest of their places, and all places."""
    return _span_digest(find_secrets(read_table(spark, base_dir, "documents"), ["doc_id"]), ["assign", "access", "hex"])


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to, to compare with other tokenizers."""
    ranks = default_ranks_path()
    encoded = encode_texts(read_table(spark, base_dir, "documents").select("doc_id", "text"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    packed = pack_documents(read_table(spark, base_dir, "documents"), default_ranks_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document the one that stays of all documents with its text."""
    return find_copies(read_table(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for each document, by a model that has seen none of the held-out third of the labels."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, base_dir, "labels").where(~held_out)
    model = fit_quality(labelled_sample(docs, labels, "quality"))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 embeddings with the largest inner product, for every 50th embedding.

    Components are turned into whole numbers (256 times their value, rounded down), so scores are exact.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = read_table(spark, base_dir, "embeddings").where(sound).select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    return search_top_k(vectors, F.col("id") % 50 == 0).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document remains without passages that earlier documents have."""
    cleaned = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many bytes of each document remain without strings that earlier documents have."""
    cleaned = remove_repeated_strings(read_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return find_collocations(read_table(spark, base_dir, "documents"))


def conversation_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trie of conversations that are branched off the first of every five."""
    return build_trie(*branched(read_table(spark, base_dir, "conversations")))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document the smallest id among the near-copies that links lead to."""
    return find_near_copies(read_table(spark, base_dir, "documents"))
