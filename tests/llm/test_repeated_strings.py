"""Removal of repeated strings against a plain re-statement."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from larkspur.llm import repeated_strings
from larkspur.llm.repeated_strings import boundaries, remove_repeated_strings, suffix_order


def expected(rows, length=50):
    """The result for each (doc_id, text), by looking up every string in a dictionary."""
    first = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, d in data:
        for at in range(len(d) - length + 1 if i is not None else 0):
            first[d[at:at + length]] = min(first.get(d[at:at + length], i), i)
    found = Counter()
    for i, d in data:
        gone = np.zeros(len(d) + 1, dtype=bool)
        for at in range(len(d) - length + 1 if i is not None else 0):
            if first[d[at:at + length]] < i:
                gone[at:at + length] = True
        kept = bytes(c for c, g in zip(d, gone) if not g)
        found[i, len(d), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), kept] += 1
    return found


def result(docs, **options):
    return Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(docs, **options).collect())


def test_odd_documents(docs, no_docs, rows):
    assert result(docs) == expected(rows)
    assert remove_repeated_strings(no_docs).count() == 0


@pytest.mark.parametrize("most", [100_000, 2])
def test_random_documents_with_shared_passages(spark, most):
    random.seed(11)
    letters = lambda n: "".join(random.choices("abé ", k=n))
    shared = [letters(n) for n in (49, 50, 51, 80, 300, 2000)] + ["ab" * 200, "é" * 90]
    rows = [(i, "".join(letters(random.randint(0, 60)) + random.choice(shared)[random.randint(0, 9):] for _ in range(random.randint(0, 6))))
            for i in random.sample(range(1000), 120)]
    rows += [(1000 + i, rows[i % 7][1]) for i in range(20)]
    assert result(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), most=most) == expected(rows)


def test_boundaries_by_backward_extension():
    random.seed(3)
    text = b"\0" + b"\0".join(bytes(random.choices(b"ab", k=random.randint(1, 90))) for _ in range(40)) + b"abab" * 60
    codes = np.frombuffer(text, dtype=np.uint8)
    order = suffix_order(codes)
    around = (text * 2)
    for length in (1, 2, 7, 50, 64):
        starts = [around[i:i + length] for i in order]
        assert starts == sorted(starts)
        assert boundaries(codes, order, length).tolist() == [True] + [a != b for a, b in zip(starts, starts[1:])]


def test_a_large_batch_is_cut_into_parts(monkeypatch):
    monkeypatch.setattr(repeated_strings, "PART", 10_000)
    random.seed(5)
    texts = ["".join(random.choices("abcdef ", k=1000)) for _ in range(60)]
    batch = pa.record_batch({"doc_id": pa.array(range(60)), "text": pa.array(texts)})
    packed = pd.concat([b.to_pandas() for b in repeated_strings._packed(iter([batch]))])
    parts = list(repeated_strings._anchor_rows(iter([packed])))
    assert [part["doc_id"].nunique() for part in parts] == [10] * 6
