"""Tokenizer files applied word by word.

Byte-level and piece tokenizers never form a token that goes on past a
character into a blank behind it. So a text can be cut before every single
blank between two other characters, and each piece encoded on its own. A piece
that comes again costs a look-up, and pieces of any text fit in memory.
"""

from __future__ import annotations

import hashlib
import os
import re
from itertools import accumulate, chain, pairwise

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

BYTE_FILE = "byte_bpe_50k.json"
#: Ids are kept as little-endian 32-bit numbers.
ID = np.dtype("<u4")

_CUT = re.compile(r"(?<=\S)(?= \S)")
_WIDE_GAP = re.compile(r" \s")
_JOINED_CHARS = 10_000
_REMEMBERED_CHARS = 100


def pieces(text: str) -> list[str]:
    """The text cut before each single blank between two other characters; joined, they are the text again."""
    if "\0" not in text and not _WIDE_GAP.search(text):
        cut = text.replace(" ", "\0 ").split("\0")
        if list(map(str.rstrip, cut)) == cut:  # no other white space before a blank
            return cut if cut[0] else cut[1:] or cut
    return _CUT.split(text)


def joinable(piece: str) -> bool:
    """Whether a piece keeps its tokens when others that are joinable stand before and behind it."""
    bare = piece.strip()
    return bare != "" and piece == " " + bare


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every token, by id.

    Byte-level vocabularies write printable bytes as their own character and
    the others, in order, as the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    added = {k: t.content.encode() for k, t in tokenizer.get_added_tokens_decoder().items()}
    names = (tokenizer.id_to_token(k) for k in range(tokenizer.get_vocab_size()))
    return [added[k] if k in added else bytes(map(byte_of.__getitem__, name or "")) for k, name in enumerate(names)]


class ByteTokenizer:
    """A byte-level tokenizer file, read once on the driver and built once in each Python worker."""

    _built: dict = {}

    def __init__(self, spark: SparkSession, path: str | None = None, special: bool = True):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_FILE), "rb") as file:
            data = file.read()
        self._key = (hashlib.sha256(data).hexdigest(), special)
        self._special = special
        self.size = Tokenizer.from_buffer(data).get_vocab_size()
        self._file = spark.sparkContext.broadcast(data)

    def encoder(self) -> PieceEncoder:
        """``special``: strings of special tokens in a text stand for these tokens."""
        if self._key not in self._built:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
            tokenizer = Tokenizer.from_buffer(self._file.value)
            tokenizer.encode_special_tokens = not self._special
            self._built[self._key] = PieceEncoder(tokenizer)
        return self._built[self._key]


class PieceEncoder:
    """Encodes pieces, several in one call, and remembers up to ``remembered`` of those seen lately."""

    def __init__(self, tokenizer: Tokenizer, remembered: int = 1_000_000):
        self._tokenizer = tokenizer
        self.tokens = byte_level_tokens(tokenizer)
        self._lengths = np.array([len(t) for t in self.tokens], dtype=np.int64)
        self._remembered = remembered
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}  # what was known when the last bound was met

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=ID) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_pieces(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and where each piece's ids begin (with the end of the last)."""
        # as joinable() says, without a call for each piece
        together = [k for k, (piece, bare) in enumerate(zip(new, map(str.strip, new))) if bare and piece == " " + bare]
        alone = sorted(set(range(len(new))).difference(together))
        order = together + alone
        size = np.fromiter(map(len, map(str.encode, map(new.__getitem__, order))), dtype=np.int64, count=len(order))
        step = max(1, len(together) * _JOINED_CHARS // max(1, sum(map(len, map(new.__getitem__, together)))))
        texts = ["".join([new[k] for k in together[a : a + step]]) for a in range(0, len(together), step)]
        flat = np.concatenate([np.zeros(0, dtype=ID), *self._ids(texts), *self._ids([new[k] for k in alone])])
        first = np.searchsorted(np.cumsum(self._lengths[flat]), np.cumsum(size), side="right")
        starts = np.concatenate([[0], first])
        if alone:  # back into the order of the pieces
            place = np.empty(len(order), dtype=np.int64)
            place[order] = np.arange(len(order))
            count = np.diff(starts)[place]
            ends = np.cumsum(count)
            flat = flat[np.repeat(starts[:-1][place] - (ends - count), count) + np.arange(len(flat))]
            starts = np.concatenate([[0], ends])
        return flat, starts

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as packed ``ID`` numbers."""
        cut = [pieces(t) for t in texts]
        flat, known = list(chain.from_iterable(cut)), self._known
        found = list(map(known.get, flat))
        open_ = [k for k, ids in enumerate(found) if ids is None]
        if open_:
            missing = {flat[k] for k in open_}
            fresh = {piece: self._before[piece] for piece in missing & self._before.keys()}
            new = list(missing - fresh.keys())
            ids, starts = self.encode_pieces(new)
            packed, bounds = ids.tobytes(), (starts * ID.itemsize).tolist()
            fresh.update(zip(new, map(packed.__getitem__, map(slice, bounds, bounds[1:]))))
            for k in open_:
                found[k] = fresh[flat[k]]
            if len(known) + len(fresh) > self._remembered // 2:
                self._before, self._known = known, {}
            if max(map(len, fresh)) >= _REMEMBERED_CHARS:
                fresh = {piece: ids for piece, ids in fresh.items() if len(piece) < _REMEMBERED_CHARS}
            self._known.update(fresh)
        ends = list(accumulate(map(len, cut), initial=0))
        return [b"".join(found[a:b]) for a, b in pairwise(ends)]
