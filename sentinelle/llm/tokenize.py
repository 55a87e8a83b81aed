"""Token ids and positions of whole texts, with each distinct word encoded once.

The tokenizers supported here never join characters on both sides of white
space, so a text's ids are those of its pieces one after another.  A piece is a
word, with the white space before it where the tokenizer keeps white space; where
it also parts letters, digits and other signs, so do the pieces, and letters that it
reads in lower case are looked up so.  Workers remember the pieces they have met by
a 64-bit hash; the memory is bounded and its size has no effect on results.
"""

from __future__ import annotations

import json
import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import xxhash
from tokenizers import Tokenizer

from .words import LOWER, NON_SPACE, Texts, find_words, hash_spans

#: Pieces that a worker remembers before it starts anew, and the size of their table, as a power of 2.
REMEMBERED = 1_000_000
SLOT_BITS = 22
#: White space beyond ASCII, in UTF-8.
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
#: The split pattern of tokenizers that part letters, digits and other signs, but for endings after an apostrophe.
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: ASCII letters, digits and other signs; 0 for the apostrophe, white space and all that is not ASCII.
_KIND = np.array([0 if c < 33 or c > 126 or c == 39 else 1 if chr(c).isalpha() else 2 if chr(c).isdigit() else 3 for c in range(256)], np.uint8)
#: Bytes from which the hash of a piece has no structure: sums over powers collide for some patterns of 512 bytes and more.
LONG_PIECE = 64
MARK = "|"


class Tokens(NamedTuple):
    """Ids of some texts end to end, and each text's first token (and the end).

    ``starts`` and ``ends`` are the tokens' bytes in the texts' data, if asked for.
    """

    ids: np.ndarray
    first: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None


class Encoder:
    """Encodes texts with the tokenizer file at ``path``, special tokens not added."""

    def __init__(self, path: str, positions: bool = False, remembered: int = REMEMBERED):
        self.tokenizer = Tokenizer.from_file(path)
        self.keeps_space = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        normal, split = (json.dumps(json.loads(part.__getstate__())) if part else "" for part in (self.tokenizer.normalizer, self.tokenizer.pre_tokenizer))
        self.parts = not self.keeps_space and json.dumps(_PARTS) in split and all(t[0] in "<[" for t in added)
        self.lowers = self.parts and '"Lowercase"' in normal
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        #: The token that tells new pieces apart when many are encoded as one text, if there is one.
        self.mark = mark[0] if len(mark) == 1 and not self.keeps_space and not positions else None
        self.positions = positions
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        """Start with no pieces: a table of hashes with open addressing, and the ids of piece after piece."""
        self.known = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        self.numbers = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.table = np.zeros((3 if self.positions else 1, 1 << 20), dtype=np.uint32)
        self.begins = np.zeros(1 << 18, dtype=np.int64)
        self.pieces = self.used = 0

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each piece, or -1 for a new one."""
        found = np.full(len(hashes), -1, dtype=np.int32)
        todo, at = np.arange(len(hashes)), (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        while len(todo):
            there = self.known[at]
            same = there == hashes[todo]
            found[todo[same]] = self.numbers[at[same]]
            on = ~same & (there != 0)
            todo, at = todo[on], (at[on] + 1) % len(self.known)
        return found

    def _remember(self, hashes: np.ndarray) -> None:
        """Number new, distinct pieces in order."""
        todo, at = np.arange(len(hashes)), (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        while len(todo):
            free = self.known[at] == 0
            self.known[at[free]] = hashes[todo[free]]
            # Of several pieces for one free place, the last has it now.
            own = self.known[at] == hashes[todo]
            self.numbers[at[own]] = self.pieces + todo[own]
            todo, at = todo[~own], (at[~own] + 1) % len(self.known)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        marked = np.fromiter((self.mark is None or MARK in p for p in pieces), bool, len(pieces))
        for alone in (False, True):
            which = np.flatnonzero(marked == alone)
            self._remember(hashes[which])
            for low in range(0, len(which), 4096):
                self._keep([pieces[i] for i in which[low : low + 4096]], alone)

    def _keep(self, some: list[str], alone: bool) -> None:
        """Encode the next pieces in order of their numbers, many as one text unless ``alone``."""
        encode = self.tokenizer.encode_batch if self.positions else self.tokenizer.encode_batch_fast
        texts = some if alone else [f" {MARK} ".join(some[i : i + 256]) for i in range(0, len(some), 256)]
        found = encode(texts, add_special_tokens=False)
        if alone:
            counts = np.fromiter((len(x.ids) for x in found), np.int64, len(found))
            ids = np.fromiter(chain.from_iterable(x.ids for x in found), np.uint32, int(counts.sum()))
        else:
            ids = np.array([*chain.from_iterable((*x.ids, self.mark) for x in found)], np.uint32)
            ends = ids == self.mark
            counts = np.diff(np.flatnonzero(ends), prepend=-1) - 1
            ids = ids[~ends]
        end, n = self.used + len(ids), self.pieces
        if end > self.table.shape[1]:
            self.table = np.concatenate([self.table, np.zeros((len(self.table), end), np.uint32)], axis=1)
        if n + len(some) + 1 > len(self.begins):
            self.begins = np.concatenate([self.begins, np.zeros(n + len(some) + 1, np.int64)])
        self.table[0, self.used : end] = ids
        if self.positions:
            offsets = chain.from_iterable(chain.from_iterable(_byte_offsets(s, x.offsets) for s, x in zip(some, found)))
            self.table[1:, self.used : end] = np.fromiter(offsets, np.uint32, 2 * len(ids)).reshape(-1, 2).T
        self.begins[n + 1 : n + len(some) + 1] = self.used + np.cumsum(counts)
        self.pieces, self.used = n + len(some), end

    def _pieces(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The bytes to encode, first and end byte of each piece, and each text's first piece."""
        words = find_words(texts, NON_SPACE)
        if self.parts:
            return self._parts(texts, *words[:2])
        if not self.keeps_space:
            return texts.data, *words
        cuts = words.ends
        if _WIDE_SPACE.search(texts.data):
            # White space of other kinds can belong to a run that goes on in ASCII: such texts stay whole.
            whole = np.array([bool(_WIDE_SPACE.search(texts.text(i))) for i in range(len(texts.offsets) - 1)])
            cuts = cuts[~np.repeat(whole, np.diff(words.first))]
        cuts = np.union1d(cuts, texts.offsets)
        return texts.data, cuts[:-1], cuts[1:], np.searchsorted(cuts[:-1], texts.offsets)

    def _parts(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words cut between letters, digits and other signs."""
        data = texts.data
        kind = _KIND[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0) | (kind[1:] == 2) & (kind[:-1] == 2)
        # A letter and the accent after it may be one character in one case only.
        lower = np.where(self.lowers & (np.append(data[1:], 0)[: len(data)] < 0x80), LOWER[data], data)
        signs = np.flatnonzero((data == 0x3C) | (data == 0x5B))
        # What looks like one of the tokenizer's own tokens stays as it is.
        for word in np.unique(np.searchsorted(starts, signs, side="right") - 1) if len(signs) else ():
            span = slice(starts[word], ends[word])
            cut[span] = False
            lower[span] = data[span]
        begins, finishes = cut.copy(), cut
        begins[starts] = finishes[ends] = True
        starts = np.flatnonzero(begins)
        return lower, starts, np.flatnonzero(finishes), np.searchsorted(starts, texts.offsets)

    def encode(self, texts: Texts) -> Tokens:
        data, starts, ends, first = self._pieces(texts)
        if self.pieces > self.remembered or self.pieces + len(starts) > len(self.known) // 4 * 3:
            self._forget()
        hashes = hash_spans(data, starts, ends)
        for i in np.flatnonzero(ends - starts >= LONG_PIECE):
            hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]])
        hashes = np.maximum(hashes, 1)
        numbers = self._find(hashes)
        if len(new := np.flatnonzero(numbers < 0)):
            distinct, at = np.unique(hashes[new], return_index=True)
            known = data.tobytes()
            self._learn(distinct, [known[a:b].decode() for a, b in zip(starts[new[at]].tolist(), ends[new[at]].tolist())])
            numbers[new] = self._find(hashes[new])
        begins = self.begins[numbers]
        counts = self.begins[numbers + 1] - begins
        after = np.zeros(len(counts) + 1, np.int64)
        np.cumsum(counts, out=after[1:])
        at = np.repeat(begins - after[:-1], counts) + np.arange(after[-1])
        if not self.positions:
            return Tokens(self.table[0, at], after[first])
        base = np.repeat(starts, counts)
        return Tokens(self.table[0, at], after[first], base + self.table[1, at], base + self.table[2, at])


def _byte_offsets(piece: str, offsets: list[tuple[int, int]]) -> list[tuple[int, int]]:
    if piece.isascii():
        return offsets
    at = [0]
    for c in piece:
        at.append(at[-1] + len(c.encode()))
    return [(at[a], at[b]) for a, b in offsets]


_encoders: dict[tuple, Encoder] = {}


def encoder(path: str, positions: bool = False) -> Encoder:
    """This process's encoder for a tokenizer file, kept from one task to the next."""
    key = (path, positions)
    if key not in _encoders:
        _encoders[key] = Encoder(path, positions)
    return _encoders[key]
