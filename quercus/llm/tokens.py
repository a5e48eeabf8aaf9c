"""Token ids of whole texts under public vocabularies."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from tiktoken_ext.openai_public import r50k_pat_str

#: Characters from which a text is encoded in parts, where that changes no id.
LONG_TEXT = 100_000

_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{5000,}")
_WORD_END = re.compile("[^ \u2581](?= )")


def default_ranks() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def default_pieces() -> str:
    """The model of pieces in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class TextEncoder:
    """Encodes texts with a rank file: one base64 token and its rank a line.

    Names of special tokens in a text are ordinary text.
    """

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("corpus", pat_str=r50k_pat_str, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def spelling(self) -> pa.Array:
        """The bytes of every id."""
        return pa.array([self.encoding.decode_single_token_bytes(i) for i in range(self.encoding.n_vocab)], pa.large_binary())

    def encode_text(self, text: str) -> np.ndarray:
        """The ids of the text alone."""
        return np.concatenate([self.encoding.encode_to_numpy(p, disallowed_special=()) for p in _parts(text)])

    def encode(self, text: str | None, end: int) -> np.ndarray:
        """The ids of the text (null: none), followed by the id ``end``."""
        parts = [self.encoding.encode_to_numpy(p, disallowed_special=()) for p in _parts(text or "")]
        return np.concatenate([*parts, np.array([end], "<u4")], dtype="<u4")


class PieceEncoder:
    """Encodes texts with a model of pieces, which puts a space before each text."""

    def __init__(self, model_path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.spelling = pa.array([bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("\u2581", " ").encode()
                                  for i, p in enumerate(pieces)], pa.large_binary())
        self.splits = not any(re.search("[^\u2581]\u2581", p) for p in pieces)

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text. Long texts are encoded in parts, which keeps time and memory in line with their length."""
        if not self.splits or max(map(len, texts), default=0) <= LONG_TEXT:
            return self.model.encode(texts, num_threads=1)
        return [[i for part in _between_words(t) for i in self.model.encode(part, num_threads=1)] for t in texts]


def _between_words(text: str) -> Iterator[str]:
    """The text in parts that end before a space after another character.

    No piece reaches across such a place. The space is left out, since the encoder adds one.
    """
    at = 0
    while len(text) - at > LONG_TEXT:
        cut = _WORD_END.search(text, at + LONG_TEXT)
        if cut is None:
            break
        yield text[at : cut.end()]
        at = cut.end() + 1
    yield text[at:]


def _parts(text: str) -> Iterator[str]:
    """The text, cut around very long runs of white space, which exhaust the pattern's stack.

    The pre-tokenizer takes such a run but for its last character as one piece, so these cuts
    do not change any id.
    """
    at = 0
    for run in _LONG_SPACE.finditer(text):
        if run.end() < len(text):
            yield text[at : run.start()]
            yield text[run.start() : run.end() - 1]
            at = run.end() - 1
    yield text[at:]
