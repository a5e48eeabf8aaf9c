"""Personal data: patterns against plain regular expressions, the tagger against full enumeration.

All addresses, names and numbers here are made up for the tests.
"""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quercus.llm import personal_data as P


@pytest.fixture(scope="module")
def tagger():
    return P.Tagger(P.read_examples())


def plain(text):
    """The patterns as they stand, without a thought for speed."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    spans = lambda kind, pattern, fits: [(kind, *m.span()) for m in re.finditer(pattern, text) if fits(m[0])]

    def card(s):
        total = 0
        for k, d in enumerate(map(int, reversed(digits(s)))):
            total += d if k % 2 == 0 else d * 2 // 10 + d * 2 % 10
        return 16 <= len(digits(s)) <= 19 and total % 10 == 0

    return [*spans("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
            *spans("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255),
            *spans("card", r"[0-9]([\x20-]?[0-9])+", card),
            *spans("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)]


def test_patterns_match_plain_expressions():
    rng = random.Random(2)
    parts = ["a", "b.c", "@", "@x.y", "%", "1", "25", "0300", ".", "..", "-", " ", "+", "+1", "(", ")", "4111 1111 1111 1111", "10.0.0.7", "\n", "é", "٣", "12345678", "me@host.example"]
    found = 0
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert P.pattern_spans(text) == plain(text), text
        found += len(plain(text))
    assert found > 3000


def test_patterns_take_time_in_line_with_length():
    for text in ("a" * 3_000_000, "1" * 3_000_000, "@a" * 500_000, "1." * 500_000, "+1" * 500_000, "a@" * 500_000, "+1" + " " * 1_000_000):
        assert len(P.pattern_spans(text)) < 2 * 10**5


def test_likeliest_labels_and_marginals_match_enumeration():
    rng = np.random.default_rng(4)
    emitted, moves = rng.normal(size=(5, 3, 3)), rng.normal(size=(3, 3))
    got, (each, steps) = P.viterbi(emitted, moves), P.marginals(emitted.transpose(1, 0, 2), moves)
    total = np.zeros_like(moves)
    for chain in range(3):
        paths = {p: sum(emitted[t, chain, k] for t, k in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:])) for p in itertools.product(range(3), repeat=5)}
        assert tuple(got[:, chain]) == max(paths, key=paths.get)
        whole = sum(map(np.exp, paths.values()))
        for p, score in paths.items():
            for t, k in enumerate(p):
                each[chain, t, k] -= np.exp(score) / whole
            for a, b in zip(p, p[1:]):
                total[a, b] += np.exp(score) / whole
    assert np.abs(each).max() < 1e-9 and np.abs(total - steps).max() < 1e-9


def test_tagger_finds_held_back_examples():
    examples, right, wrong, marked = P.read_examples(), 0, 0, 0
    for fold in range(3):
        tagger = P.Tagger([e for k, e in enumerate(examples) if k % 3 != fold])
        texts, spans = zip(*(P.unmark(e) for k, e in enumerate(examples) if k % 3 == fold))
        for text, want, got in zip(texts, spans, tagger.spans(list(texts))):
            got = {s[:3] for s in P.all_spans(text, got) if s[3]}
            right, wrong, marked = right + len(got & set(want)), wrong + len(got - set(want)), marked + len(want)
    assert right > marked / 3 and wrong < right / 2


def test_a_long_text_is_labelled_like_a_short_one(tagger):
    line = "Call me at (030) 555-0142 after six, or write to j.weber (at) post.example.net, thanks. "
    for words in (0, 190, 200, 210, 220, 230, 240, 450):
        ahead = "and so on " * (words // 3)
        got = next(tagger.spans([ahead + line]))
        assert [(ahead + line)[s:e] for _, s, e in got] == ["(030) 555-0142", "j.weber (at) post.example.net"], words


def test_odd_rows(spark):
    texts = [None, "", " ", "\n", "Dear Mr. Peter Lindqvist, write to peter@mail.example or +1 (212) 555-0143.", "x" * 100_000, "word " * 50_000 + "a@b.example"]
    docs = spark.createDataFrame([(None if i == 1 else 1 << 60, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = P.find_personal_data(docs.unionByName(docs)).collect()
    assert len(rows) == 2 * len(texts) and {r.doc_id for r in rows} == {None, 1 << 60}
    found = sorted({tuple(tuple(s) for s in r.spans) for r in rows if r.spans})
    assert found == [(("email", 35, 53, False), ("phone", 57, 74, False), ("name", 9, 24, True)), (("email", 250_000, 250_011, False),)]
    assert P.find_personal_data(docs.where(F.lit(False))).count() == 0


def test_query_writes_and_hashes_spans(spark, tmp_path):
    rows = [(1, "mail a@b.example, b@c.example and 10.0.0.7"), (2, "nothing")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in P.document_personal_data(spark, str(tmp_path)).collect()}
    spans = "email:5:16,email:18:29,ip:34:42"
    assert (got[1].n_email, got[1].n_ip, got[1].spans, got[1].base_sha256) == (2, 1, spans, hashlib.sha256(spans.encode()).hexdigest())
    assert (got[2].n_email, got[2].spans, got[2].base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
