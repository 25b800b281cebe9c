"""Words of many texts at once, as 64-bit hashes, for work inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

BLOCK_BYTES = 1 << 20
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTES = np.arange(256)
CAPITAL = (BYTES >= 65) & (BYTES <= 90)
# One random number for each byte; A-Z and a-z share theirs.
VALUE = mix(np.where(CAPITAL, BYTES + 32, BYTES).astype(np.uint64) + np.uint64(1))
# Words between ASCII white space.
SPACED = ~((BYTES == 32) | (BYTES >= 9) & (BYTES <= 13))
# Words of ASCII letters and digits and of all other characters beyond ASCII.
PLAIN = CAPITAL | (BYTES >= 48) & (BYTES <= 57) | (BYTES >= 97) & (BYTES <= 122) | (BYTES > 127)

# For bytes.translate(): A-Z lower-cased, all that parts PLAIN words a space.
TO_PLAIN = np.where(PLAIN, np.where(CAPITAL, BYTES + 32, BYTES), 32).astype(np.uint8).tobytes()

# Characters of scripts that put no spaces between words, as ranges of code points.
UNSPACED = ((0xE01, 0xE5B), (0xE81, 0xEDF), (0x1000, 0x1049), (0x1780, 0x17D3), (0x3005, 0x3007), (0x3041, 0x30FA),
            (0x30FC, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9D), (0x20000, 0x3FFFE))
# Marks beyond ASCII that part words, and those that end sentences.
MARKS = "\u060c\u061b\u3000\u3001\u3008\u3009\u300a\u300b\u300c\u300d\u300e\u300f\u3010\u3011\u30fb\uff08\uff09\uff0c\uff1a\uff1b\uff62\uff63\uff64"
FULL_STOPS = "\u0589\u061f\u06d4\u0964\u0965\u104a\u104b\u1362\u1367\u17d4\u17d5\u3002\uff01\uff0e\uff1f\uff61"


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """By code point: 1 for characters that are words, 2 for marks, 3 for full stops, 0 for others."""
    kinds = np.zeros(0x40000, np.uint8)
    for low, high in UNSPACED:
        kinds[low:high + 1] = 1
    kinds[[ord(c) for c in MARKS]] = 2
    kinds[[ord(c) for c in FULL_STOPS]] = 3
    return kinds


@lru_cache(maxsize=8)
def powers(factor: int, size: int) -> np.ndarray:
    out = np.full(size, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def plain_words(text: str | None) -> bytes:
    """The PLAIN words of a text, only A-Z lower-cased, with one space between them; none for null."""
    return b" ".join(text.encode().translate(TO_PLAIN).split()) if text else b""


class Block:
    """The words of some neighbouring texts, found in one pass over their bytes.

    first: index of the block's first text; bounds: the words of its k-th text
    are those from bounds[k] to bounds[k + 1]; starts, ends: where each word lies
    in `data`; hashes: equal for words that differ in A-Z and a-z only. With
    `scripts`, each character of a script without spaces is a word, marks of
    other scripts part words, and `stops` has the ends of their full stops.
    """

    def __init__(self, first: int, texts: list[bytes], letters: np.ndarray, scripts: bool = False):
        self.first, self.data = first, b" ".join(texts)
        raw = np.frombuffer(self.data + b" ", np.uint8)
        inside = letters[raw]
        self.stops = np.empty(0, np.int64)
        # All characters in question have a first byte from 0xD6 on.
        characters = self._part_scripts(raw, inside) if scripts and (raw >= 0xD6).any() else None
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        edges = np.concatenate([[0], edges]) if inside[0] else edges
        self.starts, self.ends = edges[::2], edges[1::2]
        if characters is not None:
            inner = characters[inside[characters] & inside[characters - 1] & (characters > 0)]
            self.starts, self.ends = np.union1d(self.starts, inner), np.union1d(self.ends, inner)
        self.offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.bounds = np.searchsorted(self.starts, self.offsets)
        size = 1 << max(20, len(raw).bit_length())
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUE[raw] * powers(STEP, size)[:len(raw)])])
        self._back = powers(BACK, size)
        self.hashes = self.prefix_hashes()

    def _part_scripts(self, raw: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Take marks out of `inside` and return where characters that are words start and end."""
        points = np.frombuffer(self.data.decode().encode("utf-32-le"), np.uint32)
        at = np.append(np.flatnonzero((raw[:-1] & 0xC0) != 0x80), len(raw) - 1)
        kinds = character_kinds()[np.minimum(points, 0x3FFFF)]
        inside[:-1] &= np.repeat(kinds < 2, np.diff(at))
        self.stops = at[np.flatnonzero(kinds == 3) + 1]
        words = np.flatnonzero(kinds == 1)
        return np.union1d(at[words], at[words + 1])

    def prefix_hashes(self, length: int | None = None) -> np.ndarray:
        """Hash of each word's first `length` bytes; of whole words by default."""
        ends = self.ends if length is None else np.minimum(self.starts + length, self.ends)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._back[self.starts])

    def texts(self) -> Iterator[tuple[int, slice]]:
        """The index of each text and the slice of its words."""
        for k, (start, end) in enumerate(zip(self.bounds[:-1], self.bounds[1:])):
            yield self.first + k, slice(start, end)


def blocks(texts: Iterable[str | None], letters: np.ndarray, scripts: bool = False) -> Iterator[Block]:
    """All texts in order, some at a time; a null text has no words."""
    first, held, size = 0, [], 0
    for text in texts:
        data = text.encode() if text else b""
        if held and size + len(data) > BLOCK_BYTES:
            yield Block(first, held, letters, scripts)
            first, held, size = first + len(held), [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield Block(first, held, letters, scripts)


def word_hashes(phrase: str, letters: np.ndarray = PLAIN) -> np.ndarray:
    """The hashes of one short text's words."""
    return Block(0, [phrase.encode()], letters).hashes


# An odd factor for each position in a run of words.
FACTOR = mix(np.arange(256, 512, dtype=np.uint64)) | np.uint64(1)


def run_hashes(hashes: np.ndarray, width: int, used: tuple[int, ...] | None = None) -> np.ndarray:
    """Hash of each run of `width` neighbours, at most 256, in order; only of the positions `used`, if given."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in used or range(width):
        out += hashes[k:k + n] * FACTOR[k]
    return mix(out)


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct runs of `width` words; fewer words count as one run, none as no run."""
    return np.unique(run_hashes(hashes, min(width, len(hashes)))) if len(hashes) else hashes


def as_signed(hashes: np.ndarray) -> np.ndarray:
    """The same bits as Spark's bigint."""
    return hashes.view(np.int64)
