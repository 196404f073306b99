"""Byte-pair token ids and counts of whole text columns.

A byte-pair tokenizer first splits a text into pre-tokens (words with their
blank, numbers, punctuation) and then merges bytes within each. Splitting
runs here over all texts of a chunk at once, from the Unicode class of every
character; the tokenizer itself only merges each distinct pre-token once.
Texts that hold one of the tokenizer's special strings, or that its
normalizer could change in ways the fast path doesn't follow, go through the
tokenizer whole.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from functools import cache
from struct import pack
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer

from tarifflow.llm.arrays import Chunk, span_hashes

OTHER, LETTER, NUMBER, SPACE = range(4)
#: White space as Unicode's property of that name has it.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: What an apostrophe takes with it, so that "it's" splits into "it" and "'s".
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Pre-tokens remembered by a task; it forgets them all when there are more.
REMEMBERED = 1 << 19


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Class and lower-case code point of every character."""
    characters = [chr(point) for point in range(sys.maxunicode + 1)]
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.fromiter((kinds.get(unicodedata.category(c)[0], OTHER) for c in characters), np.uint8)
    classes[WHITE_SPACE] = SPACE
    return classes, np.fromiter((ord(c.lower()[0]) for c in characters), np.uint32)


@cache
def byte_letters() -> dict[int, int]:
    """Code point that stands for each byte in the vocabulary: the byte's own
    where it is printable, else the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: 256 + k for k, b in enumerate(rest)}


def _split(points: np.ndarray, begins: np.ndarray, with_blank: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each pre-token.

    Letters, numbers and other characters form runs. ``with_blank``: a run
    takes the blank before it, and further white space is a pre-token too;
    else white space is dropped and each digit stands alone.
    """
    classes = _tables()[0][points]
    size = len(points)
    first = np.zeros(size + 1, bool)
    first[1:size] = classes[1:] != classes[:-1]
    row = np.zeros(size + 1, bool)
    row[begins] = True
    first |= row
    solid = classes != SPACE
    if with_blank:
        after_space = np.flatnonzero(first[1:size] & ~row[1:size] & solid[1:] & ~solid[:-1]) + 1
        first[after_space - 1] = True
        first[after_space[points[after_space - 1] == 32]] = False
    else:
        first[:size] |= classes == NUMBER
    for mark in np.flatnonzero((points == 39) & first[:size]):
        follows = points[mark + 1:mark + 3]
        for ending in CONTRACTIONS:
            end = mark + 1 + len(ending)
            if end <= size and not row[mark + 1:end].any() and all(p == ord(c) for p, c in zip(follows, ending)):
                first[mark + 1:end] = False
                first[end] = True
                break
    starts = np.flatnonzero(first[:size])
    ends = np.append(starts[1:], size)
    return (starts, ends) if with_blank else (starts[solid[starts]], ends[solid[starts]])


class Pretokens(NamedTuple):
    """The pre-tokens of a chunk: the hashes of the distinct ones, which of them
    stands where, where each row begins, and the characters and spans of the distinct ones."""

    hashes: np.ndarray
    which: np.ndarray
    rows: np.ndarray
    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def texts(self, some: np.ndarray) -> list[str]:
        """The texts of some of the distinct pre-tokens."""
        starts, lengths = self.starts[some], self.ends[some] - self.starts[some]
        ends = np.cumsum(lengths)
        text = self.points[np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())].tobytes().decode("utf-32-le")
        return [text[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]


class PretokenEncoder:
    """Token ids of texts for a byte-level BPE tokenizer, given as its JSON."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        settings = json.loads(definition)
        kind = json.dumps(settings.get("pre_tokenizer"))
        if settings["model"]["type"] != "BPE" or '"ByteLevel"' not in kind or '"add_prefix_space": true' in kind:
            raise ValueError("a byte-level BPE tokenizer without prefix space is needed")
        self.lowers = bool(settings.get("normalizer"))
        self.specials = [t["content"] for t in settings["added_tokens"]]
        self.ids: dict[int, bytes] = {}

    def merge(self, pretokens: list[str]) -> list[list[int]]:
        """Ids of each pre-token."""
        letters, tokenize = byte_letters(), self.tokenizer.model.tokenize
        return [[t.id for t in tokenize(p.encode().decode("latin-1").translate(letters))] for p in pretokens]

    def whole_rows(self, chunk: Chunk) -> dict[int, list[int]]:
        """Ids of the rows that only the tokenizer itself reads rightly."""
        raw = chunk.data.tobytes()
        text = raw.decode("utf-8", "replace")

        def special(text: str) -> bool:
            odd = self.lowers and not text.isascii() and ("İ" in text or not unicodedata.is_normalized("NFC", text))
            return odd or any(s in text for s in self.specials)

        if not special(text):
            return {}
        rows = [(k, raw[a:b].decode("utf-8", "replace")) for k, (a, b) in enumerate(zip(chunk.offsets[:-1], chunk.offsets[1:]))]
        return {k: self.tokenizer.encode(t, add_special_tokens=False).ids for k, t in rows if special(t)}

    def pretokens(self, chunk: Chunk) -> Pretokens:
        """What the chunk's texts split into."""
        points, begins = chunk.characters()
        if self.lowers:
            points = _tables()[1][points]
        starts, ends = _split(points, begins, not self.lowers)
        hashes, at, which = np.unique(span_hashes(points.astype(np.uint64) + np.uint64(1), starts, ends), return_index=True, return_inverse=True)
        return Pretokens(hashes, which, np.searchsorted(starts, begins), points, starts[at], ends[at])

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows one after the other, and where each row begins."""
        found = self.pretokens(chunk)
        which, keys = found.which, found.hashes.tolist()
        if len(self.ids) > REMEMBERED:
            self.ids.clear()
        new = [k for k, h in enumerate(keys) if h not in self.ids]
        if new:
            self.ids.update(zip([keys[k] for k in new], (pack(f"<{len(ids)}I", *ids) for ids in self.merge(found.texts(np.array(new))))))
        pieces = [self.ids[h] for h in keys]
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        flat, begins = np.frombuffer(b"".join(pieces), np.uint32), np.cumsum(lengths) - lengths
        before = np.concatenate(([0], np.cumsum(lengths[which])))
        return flat[np.repeat(begins[which] - before[:-1], lengths[which]) + np.arange(before[-1])], before[found.rows]


def definition_of(path: str) -> str:
    """The JSON of a tokenizer file, for sending to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()
