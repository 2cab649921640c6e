"""The conversation trie against a plain re-statement; all turns are made up."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from larkspur.llm.conversation_trie import branched, build_trie, subtree_totals


def expected(rows):
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(turns)] for c, turns in talks.items()}
    members = defaultdict(list)
    ends = defaultdict(list)
    for c, own in sorted(talks.items()):
        h = zlib.crc32(str(c).encode()) % 9
        path = tuple(talks.get(c - c % 5, [])[:h] + own[h:])
        ends[path].append(c)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    return {(min(c), len(p), min(members[p[:-1]]) if p else None, len(c), children[p], leaves[p], saved[p],
             hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, c in members.items()}


@pytest.mark.parametrize("most", [100_000, 12])
def test_trie(spark, most):
    random.seed(4)
    rows = [(c, turn, random.choice(["user", "assistant", None]), random.choice(["a", "b", "é", None]))
            for c in random.sample(range(90), 60) for turn in range(random.randint(1, 12))]
    rows += [(200, t, "user", "on and on") for t in range(60)] + [(201, t, "user", "on and on") for t in range(45)]
    rows += [(300, None, "user", "first"), (300, -1, None, None), (301, 5, "user", "x")]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = build_trie(*branched(talks), most=most)
    assert {tuple(r) for r in got.collect()} == expected(rows)
    assert got.count() == len(expected(rows))


def test_no_conversations(spark):
    assert build_trie(*branched(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0


def test_subtree_totals_on_random_trees():
    random.seed(8)
    for n in (1, 2, 50, 400):
        parent = [-1] + [random.randint(max(0, i - 3), i - 1) for i in range(1, n)]
        want = values = np.array([[random.randint(0, 9), 1] for _ in parent])
        want = want.copy()
        for i in range(n - 1, 0, -1):
            want[parent[i]] += want[i]
        assert (subtree_totals(parent, want[:, 1].tolist(), values) == want).all()
