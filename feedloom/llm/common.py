"""Helpers that the operators of this package share: word and letter streams in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# UTF-8 bytes that are worked on at once; only a single longer word makes a larger block.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_rng = np.random.default_rng(20240607)
_BYTE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def bucket_of(column: str, buckets: int) -> Column:
    """Remainder of the CRC-32 of a column's text form; null for null."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % buckets


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pieces(raw: bytes, limit: int) -> Iterator[bytes]:
    """Cut a long text at spaces, so that no word is split."""
    start = 0
    while len(raw) - start > limit:
        cut = raw.rfind(b" ", start, start + limit)
        cut = cut if cut >= 0 else raw.find(b" ", start + limit)
        if cut < 0:
            break
        yield raw[start:cut]
        start = cut + 1
    yield raw[start:]


def blocks(texts: Iterable[str | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Whole texts as blocks of bytes: (row of each piece, its first byte, bytes).

    Each piece stands between single spaces. A text longer than a block comes as several
    pieces, in order. Null and empty texts give no piece.
    """
    rows, starts, parts, size = [], [], [b" "], 1
    for row, text in enumerate(texts):
        if not text:
            continue
        for piece in _pieces(text.encode("utf-8", "replace"), limit):
            if size + len(piece) > limit and rows:
                yield np.array(rows), np.array(starts), np.frombuffer(b"".join(parts), np.uint8)
                rows, starts, parts, size = [], [], [b" "], 1
            rows.append(row)
            starts.append(size)
            parts += (piece, b" ")
            size += len(piece) + 1
    if rows:
        yield np.array(rows), np.array(starts), np.frombuffer(b"".join(parts), np.uint8)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def words_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block: (first byte, end, 64-bit hash of the word with A-Z lower-cased)."""
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not len(edges):
        return edges, edges, np.zeros(0, np.uint64)
    power, inverse = _power_tables(max(len(data), BLOCK_BYTES + 2))
    sums = np.add.reduceat(_BYTE[data] * power[: len(data)], edges)[::2]
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, mix(sums * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """(row, hashes of the whole text's words in order) for every text that has words."""
    held, parts = -1, []
    for rows, starts, data in blocks(texts):
        first, _, hashes = words_of(data)
        cuts = np.searchsorted(first, starts)
        for row, a, b in zip(rows.tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(hashes)], strict=True):
            if row != held and parts:
                yield held, np.concatenate(parts) if len(parts) > 1 else parts[0]
                parts = []
            held = row
            if b > a:
                parts.append(hashes[a:b])
    if parts:
        yield held, np.concatenate(parts) if len(parts) > 1 else parts[0]


_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def letter_blocks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Like ``blocks`` for lower-cased texts in which single spaces stand for all that is no letter.

    The start of a piece is the space before its first letter.
    """
    for rows, starts, data in blocks(t.lower() if t else t for t in texts):
        data = _LETTERS[data]
        keep = np.ones(len(data), bool)
        keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
        place = np.cumsum(keep) - 1
        yield rows, place[starts - 1], data[keep]


def letter_grams(data: np.ndarray, lengths: range, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bucket, valid) of the byte n-grams that start at each byte of a letter stream, by length.

    An n-gram is valid within one word; the spaces around the word count as its ends.
    """
    code = data.astype(np.uint32)
    space = data == 32
    crosses = np.zeros(len(data), bool)
    for n in range(2, lengths.stop):
        if len(data) < n:
            return
        code = code[:-1] * np.uint32(0x01000193) + data[n - 1:]
        crosses = crosses[:-1] | space[n - 2: len(data) - 1] if n > 2 else crosses[:-1]
        if n in lengths:
            mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            yield (mixed >> np.uint32(32 - bits)).astype(np.int64), ~crosses
