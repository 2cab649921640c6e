"""Collocations against a plain re-statement."""

import random
import re
from collections import Counter

from larkspur.llm import phrases
from larkspur.llm.phrases import count_phrases, find_collocations


def counted(rows):
    found = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[lang, ()] += len(words)
            for size in (1, 2, 3):
                found.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    return found


def expected(rows, least, top):
    found, best = counted(rows), {}
    frequent = {k: n for k, n in found.items() if len(k[1]) > 1 and n >= least}
    for (lang, words), a in frequent.items():
        if len(words) == 2 and any(100 * n >= 50 * a for (other, w), n in frequent.items()
                                   if other == lang and len(w) == 3 and words in (w[:2], w[1:])):
            continue
        cuts = [(1000000 * a * a // (found[lang, words[:k]] * found[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        best.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), found[lang, words[:k]], found[lang, words[k:]]))
    return {(lang, rank, p.decode(), -a, l, r, found[lang, ()], -score) for lang, all_ in best.items()
            for rank, (score, a, p, l, r) in enumerate(sorted(all_)[:top], 1)}


def random_rows():
    random.seed(2)
    words = ["Ka", "lo", "MI", "é", "\U0001f600", "re", "x", "don't"]
    rows = [(random.choice(["en", "de", None, "und"]), "".join(
        random.choice(words[:random.randint(1, 8)]) + random.choice([" ", "  ", "\t", ", ", ".\n", " \r\n "]) for _ in range(random.randint(0, 80))))
        for _ in range(300)]
    return rows + [("en", None), ("fr", ""), (None, " \t\n"), ("en", "ka lo mi " * 3000), rows[0], rows[0]]


def test_collocations(spark):
    rows = random_rows()
    docs = spark.createDataFrame([(i % 50 or None, lang, text, "v") for i, (lang, text) in enumerate(rows)],
                                 "doc_id long, lang string, text string, words string").repartition(4)
    for least, top in ((10, 2000), (3, 7)):
        got = find_collocations(docs, least=least, top=top)
        assert {tuple(r) for r in got.collect()} == expected(rows, least, top)
    assert find_collocations(docs.where("false")).count() == 0


def test_phrases_with_one_fingerprint_are_told_apart(spark, monkeypatch):
    rows = random_rows()[:60]
    docs = spark.createDataFrame([(i, lang, text) for i, (lang, text) in enumerate(rows)], "doc_id long, lang string, text string").coalesce(1)
    worded = phrases._worded

    # made up: one phrase seems to have the text of another one as well
    def doubled(batches, spread=None):
        for found in worded(batches, spread):
            yield found if spread is not None or not len(found) else found._append(found.iloc[:1].assign(words="other words"))

    monkeypatch.setattr(phrases, "_worded", doubled)
    got = {(r.lang, r.words): r.n for r in count_phrases(docs, least=5).collect()}
    assert got == {(lang, " ".join(w)): n for (lang, w), n in counted(rows).items() if n >= 5}
