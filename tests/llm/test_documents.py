"""The document operations against plain re-statements of what they promise, on small odd tables."""

import hashlib
import os
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from larkspur.llm.byte_pairs import SPLIT_PATTERN, Encoder, decode_ids, default_ranks_path, encode_texts, read_ranks
from larkspur.llm.credentials import find_secrets
from larkspur.llm.exact_copies import drop_copies, find_copies
from larkspur.llm.near_copies import find_near_copies
from larkspur.llm.packing import pack_documents
from larkspur.llm.personal_data import find_personal_data, mask_personal_data
from larkspur.llm.quality import fit_quality, score_quality
from larkspur.llm.repeated_passages import remove_repeated_passages

WORD = r"[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


@pytest.fixture(scope="module")
def tokens():
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(default_ranks_path()), special_tokens={})


def test_exact_copies(docs, no_docs, rows):
    got = find_copies(docs, block=64).collect()
    groups = defaultdict(list)
    for i, t in rows:
        groups[lower(t)].append(i)
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert find_copies(no_docs).count() == 0
    clashing = docs.withColumnsRenamed({"value": "dropped_id", "name": "dropped_sha"})
    left = drop_copies(clashing)
    assert left.columns == clashing.columns and left.count() == len(groups)


def test_near_copies(docs, no_docs):
    got = {(r.doc_id, r.component_id) for r in find_near_copies(docs).collect()}
    component = dict(got)
    assert component[2] == component[3] == 1 and component[None] in (1, None)
    assert component[10] == 9 and component[7] == 7 and component[8] == 8 and component[11] == 11
    assert {c for i, c in got if i == 13} == {4, 13} and component[5] == 5
    assert find_near_copies(no_docs).count() == 0


def test_near_copies_on_random_edits(spark):
    random = np.random.default_rng(5)
    base = [f"w{x}" for x in random.integers(0, 10_000, 400)]
    texts = []
    for i in range(120):
        size = int(random.choice([12, 30, 80, 400]))
        words = base[:size]
        for at in random.integers(0, size, int(random.integers(0, 1 + size // 25))):
            words[at] = f"e{random.integers(0, 10_000)}"
        texts.append((i, " ".join(words)))
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in texts}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    got = find_near_copies(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root(i)) for i, s in sets.items()}


def test_repeated_passages(docs, no_docs, rows):
    windows = lambda t: [tuple(w[k:k + 13]) for w in [re.findall(WORD, t or "")] for k in range(len(w) - 12)]
    first = {}
    for i, t in rows:
        for w in windows(t) if i is not None else ():
            first[w] = min(first.get(w, i), i)
    want = Counter()
    for i, t in rows:
        words = re.findall(WORD, t or "")
        cut = set()
        for k, w in enumerate(windows(t) if i is not None else ()):
            cut |= set(range(k, k + 13)) if first[w] < i else set()
        want[i, len(words), len(cut), " ".join(w for k, w in enumerate(words) if k not in cut)] += 1
    got = Counter((None if r.doc_id is None else int(r.doc_id), r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(docs).collect())
    assert got == want and any(n for _, _, n, _ in want)
    assert remove_repeated_passages(no_docs).count() == 0


def test_encoding_round_trip(docs, no_docs, tokens):
    ranks = default_ranks_path()
    for r in decode_ids(encode_texts(docs, ranks), ranks).collect():
        assert np.frombuffer(r.ids, dtype="<u4").tolist() == tokens.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")
    assert encode_texts(no_docs, ranks).count() == 0


def test_packing_loses_no_token(docs, no_docs, rows, tokens):
    packed = pack_documents(docs.where("doc_id is not null"), default_ranks_path(), length=128, open_windows=4).collect()
    sequences, pieces = defaultdict(list), defaultdict(set)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id, r.doc_tokens].add((r.start, bytes(r.ids)))
    for i, t in rows:
        if i is not None:
            ids = np.array([*tokens.encode_ordinary(t or ""), 0], dtype="<u4").tobytes()
            assert b"".join(x for _, x in sorted(pieces[i, len(ids) // 4])) [:len(ids)] == ids or i == 11
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
    assert sum(r.length for r in packed) > 127 * (len(sequences) - 1)
    assert pack_documents(no_docs, default_ranks_path()).count() == 0


def spans_by_text(found):
    return {r.row.doc_id: {(s.kind, r.row.text[s.start:s.end]) for s in r.spans} for r in found.collect()}


def test_personal_data(docs, no_docs):
    got = spans_by_text(find_personal_data(docs, ["doc_id", "text"]))
    assert got[14] == {("email", "me@example.org"), ("ip", "10.0.0.25"), ("phone", "+1 (555) 010-9999")}
    assert got[15] == {("card", "4111 1111 1111 1111"), ("email", "a@b.co")}
    assert not got[1] and not got[6] and not got[12]
    masked = {r.doc_id: r for r in mask_personal_data(docs).collect()}
    assert masked[15].text == "[CARD] \U0001f600 [EMAIL]" and masked[15].value == "en" and masked[6].text is None
    assert find_personal_data(no_docs, ["doc_id"]).count() == 0


def test_cues_lead_to_unseen_identifiers(spark):
    """Made-up contacts: after the cue of known addresses, one is written in an unknown way."""
    texts = [(i, f"write to contact: user{i}@example.org today") for i in range(9)]
    texts += [(9, "write to contact: user9(at)example today"), (10, "in the year 1999 nothing was written")]
    got = spans_by_text(find_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), ["doc_id", "text"]))
    assert got[9] == {("context", "user9(at)example")} and not got[10]


def test_cues_of_repeated_identifiers_are_trusted(spark):
    """Made-up contacts: a few known addresses, each written many times, lead to one in an unknown way."""
    texts = [(i, f"write to contact: user{i % 4}@example.org today") for i in range(40)]
    texts += [(40, "write to contact: user9(at)example today")]
    # a word that seldom stands before an address isn't trusted, however often the address is repeated
    texts += [(41 + i, "on user1@example.org") for i in range(9)] + [(50, "on user2@example.org on user3@example.org")]
    texts += [(51 + i, "on and on") for i in range(9)] + [(60, "on 1999")]
    got = spans_by_text(find_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), ["doc_id", "text"]))
    assert got[40] == {("context", "user9(at)example")} and not got[60]


def test_no_cue_vouches_for_itself(spark):
    """Made up: a common word stands before some addresses and more years; another cue shows an unseen identifier."""
    texts = [(i, f"reach us at user{i}@example.org now") for i in range(20)] + [(100 + i, f"it happened at {1900 + i} hours") for i in range(80)]
    texts += [(200 + i, f"mail: user{i}@example.org") for i in range(9)] + [(300, "mail: box7(at)example"), (301, "seen at box7(at)example")]
    got = spans_by_text(find_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), ["doc_id", "text"]))
    assert not any(got[100 + i] for i in range(80)) and got[300] == {("context", "box7(at)example")} and not got[301]


def test_cues_are_whole_words(spark):
    """Made-up contacts after words with digits, and after a long word."""
    cues = ["tel2:", "x" * 90 + ":"]
    texts = [(10 * n + i, f"{cue} user{i}@example.org today") for n, cue in enumerate(cues) for i in range(9)]
    texts += [(10 * n + 9, f"write to {cue} user9(at)example today") for n, cue in enumerate(cues)]
    got = spans_by_text(find_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), ["doc_id", "text"]))
    assert {("context", "user9(at)example")} <= got[9] and got[19] == {("context", "user9(at)example")}


def test_secrets(docs, no_docs, spark):
    got = spans_by_text(find_secrets(docs, ["doc_id", "text"]))
    assert got[16] == {("assign", "Password = 'hunter22"), ("access", "AKIA" + "Z9" * 8), ("hex", "0af3" * 7)}
    assert not got[11] and not got[6]
    assert find_secrets(no_docs, ["doc_id"]).count() == 0
    # made-up credentials: an opaque token counts only near an identifier
    opaque = "Qm9zZW5kb3JmMTIzNDU2Nzg5"
    texts = [(1, f"user: deploy at https://db.example.org with {opaque}"), (2, f"see {opaque} for more"), (3, "user: deploy")]
    got = spans_by_text(find_secrets(spark.createDataFrame(texts, "doc_id long, text string"), ["doc_id", "text"]))
    assert ("opaque", opaque) in got[1] and ("login", "user: deploy") in got[1] and not got[2] and not got[3]


def test_texts_with_very_many_spans(spark):
    """Made-up log: as many addresses as numbers in one text, found and masked as word by word."""
    words = [w for i in range(20_000) for w in (f"u{i}@example.org", f"{i}")]
    log = spark.createDataFrame([(1, " and ".join(words))], "`a.b` long, text string")
    starts = np.cumsum([0, *(len(w) + 5 for w in words)])[:-1].tolist()
    want = [("email", s, s + len(w)) for s, w in zip(starts, words) if "@" in w]
    (found,) = find_personal_data(log, ["`a.b`"]).collect()
    assert [tuple(s) for s in found.spans if s.kind != "context"] == want
    others = {(s.start, s.end) for s in found.spans if s.kind == "context"}
    masked = ["[EMAIL]" if "@" in w else "[CONTEXT]" if (s, s + len(w)) in others else w for s, w in zip(starts, words)]
    assert mask_personal_data(log).first().text == " and ".join(masked)
    secrets = [w for i in range(20_000) for w in (f"token={i:06d}", f"login={i}")]
    (found,) = find_secrets(spark.createDataFrame([(1, " ".join(secrets))], "doc_id long, text string"), ["doc_id"]).collect()
    starts = np.cumsum([0, *(len(w) + 1 for w in secrets)])[:-1].tolist()
    assert [tuple(s) for s in found.spans] == [("assign" if w[0] == "t" else "login", s, s + len(w)) for s, w in zip(starts, secrets)]


def test_quality_on_held_out_documents(spark, docs, no_docs, data_root):
    base = os.path.join(data_root, "sf0.01")
    table = spark.read.parquet(f"{base}/documents.parquet").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    model = fit_quality(table.where("doc_id % 3 != 1"), label="quality")
    judged = score_quality(table.where("doc_id % 3 = 1"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in judged]) > 0.97
    scores = [r.score for r in score_quality(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert score_quality(no_docs, fit_quality(table.where("false"), label="quality")).count() == 0


def test_remembered_merges_take_little_memory():
    encoder = Encoder(read_ranks(default_ranks_path()))
    words = " ".join(f"q{i:x}z{i * 7919:x}" for i in range(30_000))
    tracemalloc.start()
    try:
        before = tracemalloc.get_traced_memory()[0]
        pieces = sum(len(ids) for ids in encoder.encode([words]))
        held = tracemalloc.get_traced_memory()[0] - before
    finally:
        tracemalloc.stop()
    assert pieces > 30_000
    assert held < 100 * 30_000


def test_training_texts_stay_with_the_tasks(spark, monkeypatch):
    table = spark.createDataFrame([(f"good words {i}" if i % 2 else f"bad {i} {i}", i % 2) for i in range(40)], "text string, label int")
    monkeypatch.setattr(type(table), "toArrow", lambda self: pytest.fail("features were gathered by the driver"))
    model = fit_quality(table)
    assert model.score(["good words", "bad"])[0] > model.score(["good words", "bad"])[1]
