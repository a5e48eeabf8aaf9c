"""Personal data in texts: fixed patterns, and a tagger for what patterns miss.

Patterns find e-mail addresses, network addresses, payment cards and international phone numbers. A
linear-chain conditional random field adds spelled-out addresses, local phone numbers and names. It
sees the shape of each word and of its neighbours, and a few telling words. It is trained from a small
labelled table each time it is used and decodes batches of texts with the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quercus.llm.tables import table
from quercus.llm.words import even_portions

#: What is looked for. The patterns know the first four.
KINDS = ("email", "ip", "card", "phone", "name")

#: Words on either side that a word's label may depend on.
REACH = 3

#: Words decided in one chain, and those on either side of them that are only looked at.
CHAIN, MARGIN = 224, 16

#: Scores of the labels where a text has no word: nothing but the empty label.
OUTSIDE = np.array([0.0, *[-50.0] * len(KINDS)])

SPANS = "array<struct<kind:string,start:int,end:int,learned:boolean>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]+|\d+|[^\w\s]|_")
_MARKED = re.compile(r"\[(\w+)\|((?:[^][]|\[[^][]*\])*)\]")
_SPELLED = re.compile(r"(?i)(?:@|\b(?:at|arroba|arobase)\b).*(?:\.|\b(?:dot|punkt|punto|point)\b)", re.S)
_PUNCTUATION = "()[]{}<>.,:;!?'\"-/_@+=#&%$*|~\\"


def find_personal_data(docs: DataFrame, examples: Iterable[str] | None = None) -> DataFrame:
    """The spans of personal data in every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``examples`` are sentences in which
    personal data is marked as ``[kind|text]``; without them the tagger learns from those that come with
    the package. Returns per row ``doc_id`` and ``spans``, by kind and then place: ``kind``, ``start`` and
    ``end`` (characters, end exclusive) and ``learned``, false for what the patterns found. A span of the
    tagger that touches one of the patterns is left out, as are card numbers with a wrong
    check digit. A null or empty text has no spans; repeated rows and rows without an id are searched
    like any other; an empty table gives an empty result.
    """
    tagger = Tagger(read_examples() if examples is None else examples)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("learned", pa.bool_())]))
        for batch in even_portions(batches, "text"):
            texts = [t or "" for t in batch["text"].to_pylist()]
            found = [all_spans(text, added) for text, added in zip(texts, tagger.spans(texts))]
            rows = [[dict(zip(("kind", "start", "end", "learned"), s)) for s in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, f"doc_id long, spans {SPANS}")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole ``documents`` table.

    Per document: how many spans of each kind the patterns found (``n_email``, ``n_ip``, ``n_card``, ``n_phone``) and
    a hash of them, ``n_learned`` spans that the tagger added, and all ``spans``, written ``kind:start:end``.
    """
    def written(spans: str) -> F.Column:
        return F.array_join(F.expr(f"transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end))"), ",")

    fixed = "filter(spans, s -> not s.learned)"
    counts = [F.expr(f"size(filter(spans, s -> not s.learned and s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS[:4]]
    return find_personal_data(table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(written(fixed), 256).alias("base_sha256"), written("spans").alias("spans"),
        F.expr("size(filter(spans, s -> s.learned))").cast("long").alias("n_learned"))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """What the fixed patterns find, by kind and place, in time that grows with the length of the text."""
    found, end = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        head = text[max(end, text.rfind("@", end, m.start()) + 1) : m.start()]
        if local := len(head) - len(head.rstrip(_LOCAL)):
            end = m.end()
            found.append(("email", m.start() - local, end))
    found += [("ip", *m.span()) for m in _ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    for m in _DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(m[0].count, "0123456789")) <= 15]


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def all_spans(text: str, added: list[tuple[str, int, int]]) -> list[tuple[str, int, int, bool]]:
    """The patterns' spans and those of the tagger that stand apart from them, in order."""
    fixed = pattern_spans(text)
    apart = [s for s in added if _plausible(s[0], text[s[1] : s[2]]) and not any(s[1] < end and start < s[2] for _, start, end in fixed)]
    return sorted([(*s, False) for s in fixed] + [(*s, True) for s in apart], key=lambda s: (KINDS.index(s[0]), s[1]))


def _plausible(kind: str, text: str) -> bool:
    """Whether a span has what its kind needs: digits, a check digit, or a few different words."""
    digits, names = "".join(re.findall("[0-9]", text)), re.findall(r"\w\w+", text)
    return {"card": 13 <= len(digits) <= 19 and luhn(digits or "1"), "phone": 7 <= len(digits) <= 15, "name": 1 <= len(names) == len(set(names)) <= 5,
            "email": len(names) <= 12 and bool(_SPELLED.search(text)), "ip": len(digits) > 3}[kind]


def read_examples() -> list[str]:
    """The labelled sentences that come with the package."""
    text = (resources.files("quercus.llm") / "personal_data_examples.txt").read_text()
    return [line for line in text.splitlines() if not line.startswith("#")]


def unmark(example: str) -> tuple[str, list[tuple[str, int, int]]]:
    """A labelled sentence as plain text and its spans."""
    text, spans, at = "", [], 0
    for m in _MARKED.finditer(example):
        text += example[at : m.start()]
        spans.append((m[1], len(text), len(text) + len(m[2])))
        text, at = text + m[2], m.end()
    return text + example[at:], spans


def shape(word: str) -> str:
    """Digits by their number, letters by case and rough length, punctuation as it is."""
    if word[0].isdigit():
        return "0" * min(len(word), 20)
    if word[0].isalpha():
        case = "x" if word.islower() else "Xx" if word.istitle() else "XX" if word.isupper() else "xX"
        return f"{case}{min(len(word), 4)}"
    return word if word in _PUNCTUATION else "other"


class _Classes(dict):
    """The class of each word: its shape together with the telling word that it is, if any."""

    def __init__(self, shapes: dict[str, int], cues: dict[str, int]):
        self.shapes, self.cues = shapes, cues

    def __missing__(self, word: str) -> int:
        found = 1 + self.cues.get(word.lower(), 0) * len(self.shapes) + self.shapes[shape(word)]
        if len(self) < 200_000:
            self[word] = found
        return found


class Tagger:
    """A linear-chain conditional random field over word shapes. Class 0 stands for what lies outside a text."""

    def __init__(self, examples: Iterable[str], steps: int = 250, decay: float = 5e-3):
        pairs = [unmark(e) for e in examples]
        lines = Counter(w for text, _ in pairs for w in {w.lower() for w in _WORD.findall(text) if w.isalpha()})
        cues = {w: k for k, w in enumerate(sorted(w for w, n in lines.items() if n > 1), 1)}
        letters = [f"{case}{n}" for case in ("x", "Xx", "XX", "xX") for n in range(1, 5)]
        shapes = {s: k for k, s in enumerate(["other", *letters, *("0" * n for n in range(1, 21)), *_PUNCTUATION])}
        self.shapes, self.cues, self.tags = shapes, cues, ("", *KINDS)
        self._fit(pairs, steps, decay)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "classes"}

    def _words(self, text: str) -> np.ndarray:
        if "classes" not in self.__dict__:
            self.classes = _Classes(self.shapes, self.cues)
        return np.array([self.classes[w] for w in _WORD.findall(text)], np.int32)

    def _fit(self, pairs: list[tuple[str, list]], steps: int, decay: float) -> None:
        """Raise the likelihood of the labels by gradient steps with momentum and scaling by past gradients."""
        width = max(len(_WORD.findall(text)) for text, _ in pairs) + 2 * REACH
        words, labels = np.zeros((len(pairs), width), np.int32), np.zeros((len(pairs), width), np.int32)
        for k, (text, spans) in enumerate(pairs):
            found = self._words(text)
            words[k, REACH : REACH + len(found)] = found
            for n, m in enumerate(_WORD.finditer(text), REACH):
                labels[k, n] = next((self.tags.index(kind) for kind, start, end in spans if start <= m.start() < end), 0)

        near = np.stack([words[:, REACH + d : width - REACH + d] for d in range(-REACH, REACH + 1)])
        inside, truth = near[REACH] > 0, np.eye(len(self.tags))[labels[:, REACH : width - REACH]]
        cue, form = np.divmod(near[:, inside] - 1, len(self.shapes))
        size = len(self.shapes) + 1 + len(self.cues)
        seen = np.zeros((len(near), inside.sum(), size + 1))
        for d, (c, f) in enumerate(zip(cue, form)):
            at = np.arange(len(c))
            seen[d, at, np.where(c < 0, len(self.shapes), f)] = 1
            seen[d, at, np.where(c > 0, len(self.shapes) + c, size)] = 1
        seen = seen[:, :, :size].transpose(1, 0, 2).reshape(len(seen[0]), -1)

        weights = [np.zeros((seen.shape[1], len(self.tags))), np.zeros((len(self.tags),) * 2)]
        speed, scale = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        moves = np.einsum("bti,btj->ij", truth[:, :-1], truth[:, 1:])
        emitted = np.tile(OUTSIDE, (*inside.shape, 1))
        for step in range(1, steps + 1):
            emitted[inside] = seen @ weights[0]
            expected, expected_moves = marginals(emitted, weights[1])
            for w, v, s, slope in zip(weights, speed, scale, (seen.T @ (truth - expected)[inside], moves - expected_moves)):
                slope = slope / len(pairs) - decay * w
                v[:] = 0.9 * v + 0.1 * slope
                s[:] = 0.99 * s + 0.01 * slope**2
                w += 0.1 * (v / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

        forms, outside, cues = np.split(weights[0].reshape(len(near), size, -1), [len(self.shapes), len(self.shapes) + 1], axis=1)
        every = np.concatenate([np.zeros_like(outside), cues], axis=1)[:, :, None] + forms[:, None]
        self.scores = np.concatenate([outside, every.reshape(len(near), -1, len(self.tags))], axis=1).astype(np.float32)
        self.moves = weights[1].astype(np.float32)

    def spans(self, texts: list[str]) -> Iterator[list[tuple[str, int, int]]]:
        """The personal data in each text, in order of place."""
        words = [self._words(text) for text in texts]
        for text, labels in zip(texts, self.labels(words)):
            spans = []
            if labels.any():
                last = None
                for m, label in zip(_WORD.finditer(text), labels.tolist()):
                    if label and label == last:
                        spans[-1] = (*spans[-1][:2], m.end())
                    elif label:
                        spans.append((self.tags[label], *m.span()))
                    last = label
            yield spans

    def labels(self, words: list[np.ndarray]) -> Iterator[np.ndarray]:
        """The label of each word of each text.

        Texts are laid out in chains of one width. A chain starts before and ends after the words that it
        decides, so that no cut changes a label nearby.
        """
        chains = [-(-len(w) // CHAIN) for w in words]
        side = MARGIN + REACH
        laid = np.zeros((sum(chains), CHAIN + 2 * side), np.int32)
        at = 0
        for w, count in zip(words, chains):
            padded = np.zeros(count * CHAIN + 2 * side, np.int32)
            padded[side : side + len(w)] = w
            if count:
                laid[at : at + count] = np.lib.stride_tricks.sliding_window_view(padded, laid.shape[1])[::CHAIN]
            at += count
        width = laid.shape[1] - 2 * REACH
        emitted = np.zeros((width, len(laid), len(self.tags)), np.float32)
        for d in range(2 * REACH + 1):
            emitted += self.scores[d][laid[:, d : d + width].T]
        emitted[laid[:, REACH : REACH + width].T == 0] = OUTSIDE
        best = viterbi(emitted, self.moves)[MARGIN : MARGIN + CHAIN].T
        at = 0
        for w, count in zip(words, chains):
            yield best[at : at + count].reshape(-1)[: len(w)]
            at += count


def viterbi(emitted: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The likeliest labels of all chains at once; ``emitted`` is by word, chain and label."""
    length, chains, labels = emitted.shape
    came = np.zeros((length, chains, labels), np.int8)
    total = emitted[0]
    for t in range(1, length):
        best = total[:, :1] + moves[0]
        for k in range(1, labels):
            other = total[:, k : k + 1] + moves[k]
            came[t][other > best] = k
            np.maximum(best, other, out=best)
        total = best + emitted[t]
    path = np.zeros((length, chains), np.int8)
    path[-1] = total.argmax(axis=1)
    for t in range(length - 1, 0, -1):
        path[t - 1] = came[t][np.arange(chains), path[t]]
    return path


def marginals(emitted: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each label at each word of each chain, and the expected number of each move."""
    here, step = np.exp(emitted - emitted.max(axis=2, keepdims=True)), np.exp(moves)
    ahead, back = here.copy(), np.ones_like(here)
    for t in range(emitted.shape[1]):
        if t:
            ahead[:, t] *= ahead[:, t - 1] @ step
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(emitted.shape[1] - 2, -1, -1):
        back[:, t] = (here[:, t + 1] * back[:, t + 1]) @ step.T
        back[:, t] /= back[:, t].sum(axis=1, keepdims=True)
    each = ahead * back
    pairs = ahead[:, :-1, :, None] * step * (here * back)[:, 1:, None, :]
    return each / each.sum(axis=2, keepdims=True), (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
