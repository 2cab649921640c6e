import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from larkspur.operators.embeddings import embed_documents, similar_words, train_word2vec
from larkspur.plans import posts as PO
from tests.oracle import assert_same_rows

EXACT = [
    ("post_class_counts", PO.post_class_counts, PO.POST_CLASS_COUNTS_SQL),
    ("post_class_ids", PO.post_class_ids, PO.POST_CLASS_IDS_SQL),
    ("post_tokens", PO.post_tokens, PO.POST_TOKENS_SQL),
    ("post_clean_tokens", PO.post_clean_tokens, PO.POST_CLEAN_TOKENS_SQL),
    ("corpus_token_counts", PO.corpus_token_counts, PO.CORPUS_TOKEN_COUNTS_SQL),
    ("post_word_occurrences", PO.post_word_occurrences, PO.POST_WORD_OCCURRENCES_SQL),
    ("post_keywords", PO.post_keywords, PO.POST_KEYWORDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_post_jobs_match_sql(spark, data_root, folder, name, job, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(job(spark, base), sql, base)


def test_similar_words_jobs_shape(spark, sf001):
    for job in (PO.post_similar_words_cleaned, PO.post_similar_words_tokenized):
        out = job(spark, sf001)
        assert out.columns == ["rank", "word", "similarity"]
        rows = out.collect()
        assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]


def test_embeddings_job_identical_for_copies(spark, sf001):
    out = PO.post_embeddings(spark, sf001)
    assert out.columns == ["path", "vector"]
    posts = {r.path: r.text for r in PO.read_posts(spark, sf001).collect()}
    vecs = {r.path: tuple(r.vector) for r in out.collect()}
    assert len(vecs) == len(posts)
    by_text = {}
    for path, text in posts.items():
        by_text.setdefault(text, set()).add(vecs[path])
    assert all(len(v) == 1 for v in by_text.values())


def test_class_predictions_follow_naive_bayes(spark, sf001):
    got = {r.path: r.predicted for r in PO.post_class_predictions(spark, sf001).collect()}
    posts = {r.path: (r.path.split("/")[-2], r.tokens) for r in PO.post_tokens(spark, sf001).collect()}
    train = [x for path, x in posts.items() if path not in got]
    classes = sorted({c for c, _ in train})
    counts = {c: Counter(t for k, tokens in train if k == c for t in tokens) for c in classes}
    known = set().union(*counts.values())
    size = {c: sum(counts[c].values()) + len(known) for c in classes}
    prior = {c: math.log((sum(k == c for k, _ in train) + 1) / (len(train) + len(classes))) for c in classes}
    for path, predicted in got.items():
        tokens = [t for t in posts[path][1] if t in known]
        score = {c: round(prior[c] + sum(math.log((counts[c][t] + 1) / size[c]) for t in tokens), 8) for c in classes}
        assert predicted == max(classes, key=lambda c: score[c])
    assert 0.1 < len(got) / len(posts) < 0.3


def test_word_vectors_need_no_vocabulary_in_the_driver_program(spark):
    # made-up texts: every text has words of its own, and some words are in all
    texts = spark.range(400).select(F.expr("concat(array('the', 'a', 'of'), transform(sequence(1, 50), i -> concat('w', id, '_', i % 40)))").alias("tokens"))
    model = train_word2vec(texts, "tokens", size=8, num_partitions=3)
    assert isinstance(model.words, DataFrame) and model.words.count() == 400 * 40 + 3
    again = train_word2vec(texts.orderBy(F.rand(1)), "tokens", size=8, num_partitions=3)
    assert model.words.exceptAll(again.words).count() == 0
    often = train_word2vec(texts, "tokens", size=8, min_count=2)
    assert {(r.n) for r in often.words.where("word in ('the', 'a', 'of')").collect()} == {400}
    assert often.words.count() == 400 * 10 + 3
    # frequent words and others give the same mean by both ways of looking them up
    vectors = {r.word: r.vector.toArray() for r in model.getVectors().collect()}
    for row in embed_documents(model, texts, "tokens").limit(5).collect():
        assert np.allclose(row.vector, np.mean([vectors[t] for t in row.tokens], axis=0), atol=1e-9)


def test_words_of_one_topic_come_to_lie_together(spark):
    # made-up texts on two topics with ten words each
    rng = np.random.default_rng(1)
    rows = [([f"{topic}{i}" for i in rng.integers(0, 10, 30)],) for topic in "xy" * 1500]
    near = similar_words(train_word2vec(spark.createDataFrame(rows, "tokens array<string>"), "tokens"), "x1", 9).collect()
    assert {r.word[0] for r in near} == {"x"}
