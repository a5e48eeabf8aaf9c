"""Token alignment against a byte-by-byte version that uses the vocabularies' own libraries."""

import collections
import hashlib
import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quercus.llm import alignment as A
from quercus.llm import tokens as T


def plain(texts):
    """All results from owners of single bytes."""
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    rows, held = [], collections.Counter()
    letters = {c: i for i, c in enumerate(_byte_letters())}
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text or "")
        spelled_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        spelled_b = [bytes([int(p[1:-1], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("\u2581", " ").encode() for p in map(b.id_to_piece, ids_b)]
        if not text or not b"".join(spelled_a) == b"".join(spelled_b) == b" " + text.encode():
            rows.append(None)
            continue
        owners = [[k for k, s in enumerate(spelled) for _ in s] for spelled in (spelled_a, spelled_b)]
        links = sorted(set(zip(*owners)))
        cuts = [0, *(k for k in range(1, len(owners[0])) if all(o[k] != o[k - 1] for o in owners)), len(owners[0])]
        groups = ";".join("|".join(",".join(str(ids[t]) for t in sorted(set(o[s:e]))) for ids, o in ((ids_a, owners[0]), (ids_b, owners[1]))) for s, e in zip(cuts, cuts[1:]))
        pairs = [(ids_a[x], ids_b[y]) for x, y in links]
        held.update(set(pairs))
        rows.append((len(ids_a), len(ids_b), len(cuts) - 1, pairs, hashlib.sha256(groups.encode()).hexdigest()))
    best = collections.defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else
            (*r[:3], len(r[3]), sum(held[p] == best[p[0]] for p in r[3]), sum(held[p] for p in r[3]), r[4]) for r in rows]


def _byte_letters():
    """The letter that a byte-level vocabulary writes for each byte."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    letters = {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}
    assert set(letters.values()) == set(ByteLevel.alphabet())
    return [letters[b] for b in range(256)]


def texts():
    rng = random.Random(8)
    words = ["the", "Straße", "naïve", "tokenizer", "\u4f60\u597d", "🦜", "3.14159", "don't", "<s>", "<|endoftext|>", "a\nb", "x\u00a0y", "e\u0301", "<0x41>", "--", "\x00"]
    out = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)]
    return [*out, *out[:5], None, "", " ", "  ", " a", "a ", "a  b", "\n", "a \n b", "under\u2581score", "a \u00a0b", "long" * 3000, "x " * 3000, "\t\tif x:\n    return  y\n"]


@pytest.mark.parametrize("limits", [(1_000_000, 100_000), (50, 40)])
def test_alignment_matches_a_plain_version(spark, monkeypatch, limits):
    monkeypatch.setattr(A, "BROADCAST_PAIRS", limits[0])
    monkeypatch.setattr(T, "LONG_TEXT", limits[1])
    rows = texts()
    docs = spark.createDataFrame([((1 << 60) + i if i else None, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, row string")
    got = {r.doc_id: tuple(r)[1:] for r in A.align_tokens(docs.repartition(3)).collect()}
    want = plain(rows)
    assert len(got) == len(rows)
    for i, text in enumerate(rows):
        n_a, n_b, n_groups, n_links, n_best, count_sum, digest = want[i]
        assert got[(1 << 60) + i if i else None] == (n_a, n_b, n_groups, n_links, n_best, count_sum, digest), repr(text)[:80]


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(7, "same text"), (7, "same text")], "doc_id long, text string")
    assert A.align_tokens(docs.where(F.lit(False))).count() == 0
    got = A.align_tokens(docs).collect()
    assert len(got) == 2 and got[0] == got[1] and got[0].count_sum == 2 * got[0].n_links
