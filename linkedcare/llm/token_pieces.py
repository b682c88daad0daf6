"""Token ids of whole texts, found by splitting them at proven boundaries and encoding each piece.

A byte-level BPE tokenizer never joins characters across the place where white space follows a
non-space character, or where a sign follows a letter, and what it does after such a place depends only on
the text from there on. Such a place is therefore a proven boundary once the character behind it has been
seen. The text between two boundaries is a *piece*; pieces repeat a lot, so each task keeps the encodings of
those it has met. New ones are joined and encoded together, and their ids told apart by the bytes they stand for.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np

#: White space as tokenizers see it; Python's ``\s`` also holds four separators that they take for symbols.
SPACE, SOLID = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
#: A word of Latin letters ends before any other ASCII sign but an apostrophe or digit; else up to white space.
PIECE = re.compile(rf"{SPACE}*+[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u017f]++(?=[!-&(-/:-@\[-`{{-~]|{SPACE}|\Z)|{SPACE}*+{SOLID}+|{SPACE}+")
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
PIECES_KEPT = 900_000


def split_pieces(text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[str]:
    """The pieces of ``text``, from overlapping chunks spliced at boundaries that both sides hold.

    The last piece of a chunk may be cut off, and so may the first of the next one. If the overlap
    holds no boundary common to both chunks, it is widened until it does or the text ends.
    """
    if len(text) <= chunk:
        return PIECE.findall(text)
    out: list[str] = []
    start, size = 0, chunk
    while True:
        end = start + size
        pieces = PIECE.findall(text[start:end])
        if end >= len(text):
            return out + pieces
        back = overlap
        while True:
            ends, at = {}, start
            for k, piece in enumerate(pieces[:-1]):
                at += len(piece)
                if at > end - back:
                    ends[at] = k + 1
            right, at, common = max(start, end - back), max(start, end - back), None
            for piece in PIECE.findall(text[right:end + overlap])[:-1]:
                at += len(piece)
                if at in ends:
                    common = at
            if common is not None or right == start:
                break
            back *= 2
        if common is None:
            size *= 2
            continue
        out += pieces[:ends[common]]
        start, size = common, chunk


class PieceEncoder:
    """Encodes pieces with the tokenizer of a ``tokenizers`` JSON file, remembering what it has seen.

    Special strings inside a text become special tokens, as is the library's default; none are added.
    ``value`` makes what is remembered of a piece's ids, which it gets as little-endian 32-bit integers.
    """

    def __init__(self, path: str, value):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.value = value
        self.seen: dict = {}
        added = {i: len(t.content.encode()) for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        # A byte-level vocabulary writes each byte as one character.
        sizes = {i: len(t) for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items()} | added
        self.sizes = np.zeros(max(sizes, default=0) + 1, np.int64)
        self.sizes[list(sizes)] = list(sizes.values())

    def _each(self, pieces: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _joined(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that begin with a space and end without one, encoded as one text."""
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(pieces)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.cumsum([len(p.encode()) for p in pieces])
        made = np.cumsum(self.sizes[ids])
        last = np.searchsorted(made, ends)
        if not len(made) or made[-1] != ends[-1] or (made[last] != ends).any():
            return self._each(pieces)  # this tokenizer's ids don't stand for the bytes of the text
        raw, stops = ids.tobytes(), (4 * last + 4).tolist()
        return [raw[a:b] for a, b in zip([0, *stops], stops)]

    def encode(self, texts: list) -> list[list]:
        """For each text (null: empty) the remembered values of its pieces, in order."""
        split = [split_pieces(t) if t else [] for t in texts]
        if len(self.seen) > PIECES_KEPT:
            self.seen.clear()
        joined, single = [], []
        for p in set(chain.from_iterable(split)).difference(self.seen):
            (joined if p[0] == " " and not p[-1].isspace() else single).append(p)
        for encode, new in ((self._joined, joined), (self._each, single)):
            for k in range(0, len(new), 1024):
                part = new[k: k + 1024]
                self.seen.update(zip(part, map(self.value, encode(part))))
        get = self.seen.__getitem__
        return [list(map(get, pieces)) for pieces in split]


_ENCODERS: dict = {}


def encoder(path: str, value) -> PieceEncoder:
    """This worker's encoder for a file and kind of value; later tasks in the same worker reuse it."""
    key = (path, value)
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(path, value)
    return _ENCODERS[key]
