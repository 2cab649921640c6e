"""Jobs over a corpus of newsgroup posts (table ``posts``: path ``corpus/<class>/<n>``, text).

The class of a post is the directory holding its file.  Token arrays are native array
expressions evaluated per row; counting over tokens explodes them and aggregates with a
map-side partial step, so a frequent word is reduced before it is shuffled.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.text import STOP_WORDS, clean_and_split, is_blank, label_from_path, tokenize
from larkspur.operators.embeddings import embed_documents, similar_words, train_word2vec
from larkspur.operators.features import keyed_split_is_train, label_dictionary
from larkspur.session import scratch_dir
from larkspur.sources.tables import read_table

log = logging.getLogger("larkspur.posts")

SEARCH_WORD = "philosophers"
WORD2VEC_SEED = 42
SPLIT_SEED = 42


def read_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "posts")


def post_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class: posts, blank posts and total characters (code points)."""
    posts = read_posts(spark, base_dir)
    return posts.groupBy(label_from_path(F.col("path")).alias("class")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(is_blank(F.col("text"))).alias("n_blank"),
        F.sum(F.length("text")).cast("bigint").alias("n_chars"),
    )


def post_class_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct classes numbered 0..n-1 in code-point order."""
    classes = read_posts(spark, base_dir).select(label_from_path(F.col("path")).alias("class"))
    return label_dictionary(classes, "class", "class_id")


def post_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post's lower-case word tokens (no digits, no stop words, at least two characters)."""
    posts = read_posts(spark, base_dir)
    return (posts.select("path", tokenize(F.col("text")).alias("tokens"))
            .withColumn("n_tokens", F.size("tokens")))


def post_clean_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post's raw space-separated tokens after deleting control characters and '('."""
    posts = read_posts(spark, base_dir)
    return (posts.select("path", clean_and_split(F.col("text")).alias("tokens"))
            .withColumn("n_tokens", F.size("tokens")))


def corpus_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per word token: occurrences over the corpus and posts holding it."""
    # a post is one row, so its distinct tokens count it once and only partial sums are shuffled
    tokens = read_posts(spark, base_dir).select(tokenize(F.col("text")).alias("tokens"))
    each = F.concat(F.transform("tokens", lambda t: F.struct(t.alias("token"), F.lit(1).alias("n"), F.lit(0).alias("posts"))),
                    F.transform(F.array_distinct("tokens"), lambda t: F.struct(t.alias("token"), F.lit(0).alias("n"), F.lit(1).alias("posts"))))
    return tokens.select(F.inline(each)).groupBy("token").agg(F.sum("n").alias("n"), F.sum("posts").alias("n_posts"))


def post_word_occurrences(spark: SparkSession, base_dir: str, word: str = SEARCH_WORD) -> DataFrame:
    """Per class (all classes): occurrences of ``word`` among word tokens, and posts holding it."""
    posts = read_posts(spark, base_dir)
    w = word.lower()
    hits = F.size(F.filter(tokenize(F.col("text")), lambda t: t == F.lit(w)))
    per_post = posts.select(label_from_path(F.col("path")).alias("class"), hits.alias("hits"))
    return per_post.groupBy("class").agg(
        F.sum("hits").cast("bigint").alias("n_occurrences"), F.count_if(F.col("hits") > 0).alias("n_posts"))


def post_similar_words_tokenized(spark: SparkSession, base_dir: str, word: str = SEARCH_WORD,
                                 k: int = 5, size: int = 100, min_count: int = 5,
                                 num_partitions: int | None = None) -> DataFrame:
    """Nearest words to ``word`` in vectors learned from word tokens (size 100, minimum count 5)."""
    tokens = read_posts(spark, base_dir).select(tokenize(F.col("text")).alias("tokens"))
    model = train_word2vec(tokens, "tokens", size=size, min_count=min_count, seed=WORD2VEC_SEED,
                           num_partitions=num_partitions)
    return similar_words(model, word, k)


def post_similar_words_cleaned(spark: SparkSession, base_dir: str, word: str = SEARCH_WORD,
                               k: int = 5, size: int = 16, min_count: int = 0,
                               num_partitions: int | None = None) -> DataFrame:
    """Nearest words to ``word`` in small vectors learned from raw space-split tokens (case kept)."""
    tokens = read_posts(spark, base_dir).select(clean_and_split(F.col("text")).alias("tokens"))
    model = train_word2vec(tokens, "tokens", size=size, min_count=min_count, seed=WORD2VEC_SEED,
                           num_partitions=num_partitions)
    return similar_words(model, word, k)


def post_embeddings(spark: SparkSession, base_dir: str, size: int = 16,
                    num_partitions: int | None = None) -> DataFrame:
    """Each post's vector: the mean of its raw tokens' learned vectors (zeros without tokens)."""
    posts = read_posts(spark, base_dir).select("path", clean_and_split(F.col("text")).alias("tokens"))
    model = train_word2vec(posts, "tokens", size=size, min_count=0, seed=WORD2VEC_SEED,
                           num_partitions=num_partitions)
    return embed_documents(model, posts, "tokens").select("path", "vector")


def post_keywords(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most characteristic words of each post by TF-IDF; ties in code-point order."""
    posts = read_posts(spark, base_dir).select("path", tokenize(F.col("text")).alias("tokens"))
    total = posts.count()
    held = posts.select(F.explode(F.array_distinct("tokens")).alias("token")).groupBy("token").agg(F.count("*").alias("df"))
    words = posts.select("path", F.explode("tokens").alias("token")).groupBy("path", "token").agg(F.count("*").alias("tf"))
    scored = words.join(held, "token").withColumn(
        "score", F.round(F.col("tf") * F.ln(F.lit(total + 1.0) / (F.col("df") + 1)), 6))
    best = Window.partitionBy("path").orderBy(F.desc("score"), "token")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("path", "rank", "token", "tf", "df", "score"))


def predict_classes(posts: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """``path, class, predicted`` for the fifth of the posts that a hash of path and seed holds out.

    Multinomial naive Bayes with smoothing 1 on word tokens.  Token counts stay a distributed
    table; only one row for each class reaches the driver program.  Tokens not seen in training
    are ignored; ties go to the smaller class.
    """
    spark = posts.sparkSession
    rows = posts.select("path", label_from_path(F.col("path")).alias("class"), tokenize(F.col("text")).alias("tokens"))
    is_train = keyed_split_is_train(F.col("path"), seed=seed)
    train, test = rows.where(is_train & F.col("class").isNotNull()), rows.where(~is_train)
    words_path = scratch_dir(spark, "class-words")
    (train.select("class", F.explode("tokens").alias("token")).groupBy("token", "class").agg(F.count("*").alias("n"))
     .groupBy("token").agg(F.map_from_entries(F.collect_list(F.struct("class", "n"))).alias("counts")).write.parquet(words_path))
    words = spark.read.parquet(words_path)
    classes = sorted(train.groupBy("class").agg(F.count("*").alias("posts"), F.sum(F.size("tokens")).alias("tokens")).collect(),
                     key=lambda c: c["class"])
    vocabulary, total = words.count(), sum(c.posts for c in classes)
    chance = lambda c: F.ln((F.coalesce(F.try_element_at("counts", F.lit(c["class"])), F.lit(0)) + 1) / F.lit(float(c.tokens + vocabulary)))
    found = (test.select("path", F.explode("tokens").alias("token")).groupBy("path", "token").agg(F.count("*").alias("tf"))
             .join(words, "token").groupBy("path")
             .agg(F.array(*(F.sum(F.col("tf") * chance(c)) for c in classes)).alias("scores")))
    # rounded, so that equal chances are equal whatever the order of the sums
    ranked = F.array(*(F.struct(
        F.round(F.coalesce(F.col("scores")[i], F.lit(0.0)) + math.log((c.posts + 1) / (total + len(classes))), 9).alias("score"),
        F.lit(-i).alias("order"), F.lit(c["class"]).alias("class")) for i, c in enumerate(classes)))
    predicted = F.array_max(ranked)["class"] if classes else F.lit(None).cast("string")
    return test.join(found, "path", "left").select("path", "class", predicted.alias("predicted"))


def post_class_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of each held-out post as its words suggest; logs the share of right ones."""
    path = scratch_dir(spark, "post-classes")
    predict_classes(read_posts(spark, base_dir)).write.parquet(path)
    predicted = spark.read.parquet(path)
    log.info("test accuracy of post classes: %s", predicted.agg(F.avg((F.col("class") == F.col("predicted")).cast("double"))).first()[0])
    return predicted


_STOP_LIST = "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"
_TOKENS_SQL = ("list_filter(list_transform(string_split_regex(text, '[^A-Za-z0-9_]+'), lambda t: lower(t)), "
               "lambda t: length(t) >= 2 AND NOT regexp_matches(t, '[0-9]') AND NOT list_contains("
               + _STOP_LIST + ", t))")
_CLASS_SQL = "string_split(path, '/')[-2]"
_CLEAN_SQL = ("CASE WHEN rtrim(regexp_replace(text, '[\\x00-\\x1F(]', '', 'g'), ' ') = '' THEN []::VARCHAR[] "
              "ELSE string_split(rtrim(regexp_replace(text, '[\\x00-\\x1F(]', '', 'g'), ' '), ' ') END")

POST_CLASS_COUNTS_SQL = f"""
SELECT {_CLASS_SQL} AS class, count(*) AS n_posts,
       count(*) FILTER (WHERE regexp_full_match(text, '[ \\t\\n\\r\\f\\x0B]*')) AS n_blank,
       CAST(sum(length(text)) AS BIGINT) AS n_chars
FROM posts GROUP BY 1
"""

POST_CLASS_IDS_SQL = f"""
SELECT class, CAST(row_number() OVER (ORDER BY class) - 1 AS INTEGER) AS class_id
FROM (SELECT DISTINCT {_CLASS_SQL} AS class FROM posts)
"""

POST_TOKENS_SQL = f"""
SELECT path, {_TOKENS_SQL} AS tokens, CAST(len({_TOKENS_SQL}) AS INTEGER) AS n_tokens FROM posts
"""

POST_CLEAN_TOKENS_SQL = f"""
SELECT path, {_CLEAN_SQL} AS tokens, CAST(len({_CLEAN_SQL}) AS INTEGER) AS n_tokens FROM posts
"""

CORPUS_TOKEN_COUNTS_SQL = f"""
WITH t AS (SELECT path, unnest({_TOKENS_SQL}) AS token FROM posts)
SELECT token, count(*) AS n, count(DISTINCT path) AS n_posts FROM t GROUP BY token
"""

POST_WORD_OCCURRENCES_SQL = f"""
WITH p AS (SELECT {_CLASS_SQL} AS class, len(list_filter({_TOKENS_SQL}, lambda t: t = 'philosophers')) AS hits
           FROM posts)
SELECT class, CAST(sum(hits) AS BIGINT) AS n_occurrences, count(*) FILTER (WHERE hits > 0) AS n_posts
FROM p GROUP BY class
"""

POST_KEYWORDS_SQL = f"""
WITH t AS (SELECT path, unnest({_TOKENS_SQL}) AS token FROM posts),
words AS (SELECT path, token, count(*) AS tf FROM t GROUP BY path, token),
held AS (SELECT token, count(*) AS df FROM words GROUP BY token),
scored AS (SELECT path, token, tf, df, round(tf * ln(((SELECT count(*) FROM posts) + 1) / (df + 1)), 6) AS score
           FROM words JOIN held USING (token)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, token) AS r FROM scored)
SELECT path, CAST(r AS INTEGER) AS rank, token, tf, df, score FROM ranked WHERE r <= 10
"""
