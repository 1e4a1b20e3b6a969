"""Texts and words as NumPy arrays, taken from Arrow batches without a Python loop over rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at once. Arrays of eight bytes per text byte stay near 16 MB each; a
#: longer single text makes a block of its own.
BLOCK_BYTES = 1 << 21

_PRIME = 0x9E3779B97F4A7C15 | 1
_POWERS: dict[str, np.ndarray] = {}


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", lower: bool = False,
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple]:
    """Yields (rows, bytes, offsets): the UTF-8 bytes of some rows' texts, end to end.

    Text ``i`` is ``bytes[offsets[i]:offsets[i + 1]]``. Null texts count as empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "")
        texts = (pc.utf8_lower(texts) if lower else texts).cast(pa.large_string())
        if not len(texts):
            continue
        _, places, data = texts.buffers()
        places = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            end = int(np.searchsorted(places, places[at] + block_bytes, "right")) - 1
            end = min(max(end, at + 1), len(texts))
            yield (batch.slice(at, end - at), data[places[at]:places[end]],
                   places[at:end + 1] - places[at])
            at = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(name: str, base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64, kept for the next call."""
    if name not in _POWERS or len(_POWERS[name]) < count:
        steps = np.full(max(count, BLOCK_BYTES + 1), base & (2**64 - 1), np.uint64)
        steps[0] = 1
        _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS[name][:count]


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_PRIME))


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``, equal for equal values at any place."""
    before = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers("up", _PRIME, len(values)), out=before[1:])
    inverse = powers("down", pow(_PRIME, -1, 2**64), len(values) + 1)
    return mix((before[ends] - before[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, equal for equal bytes at any place."""
    return stretch_hashes(_BYTE_CODES[data], starts, ends)


_SPACE = np.zeros(256, bool)
_SPACE[:33] = True
_MARK = _SPACE.copy()
_MARK[[b for b in range(33, 128) if not chr(b).isalnum()]] = True


def words(data: np.ndarray, offsets: np.ndarray, marks: bool = False) -> tuple:
    """The words of a block as (starts, ends, hashes, firsts).

    Words are runs of bytes other than white space, or with ``marks`` other than white space
    and ASCII punctuation. ``firsts[i]`` is the place of text ``i``'s first word, with the
    number of all words at the end.
    """
    letter = ~(_MARK if marks else _SPACE)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], letter[:-1])) if len(data) else letter
    starts = np.flatnonzero(letter & (~before | edge[:-1]))
    after = np.concatenate((letter[1:], [False])) if len(data) else letter
    ends = np.flatnonzero(letter & (~after | edge[1:])) + 1
    return starts, ends, range_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive values; empty when there are fewer."""
    if len(hashes) < width:
        return hashes[:0]
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        total += hashes[k:len(hashes) - width + 1 + k] * np.uint64(pow(_PRIME, 2 * k + 1, 2**64))
    return mix(total)


def shingles(hashes: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``width`` words within one text, and the place of each text's first run.

    A text of fewer words has one run, of all its words; a text without words has none.
    """
    count = np.diff(firsts)
    number = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    out = np.zeros(int(number.sum()), np.uint64)
    places = np.concatenate(([0], np.cumsum(number)))
    for size in range(1, width):
        short = np.flatnonzero(count == size)
        if len(short):
            out[places[short]] = runs(hashes, size)[firsts[short]]
    full = np.flatnonzero(count >= width)
    if len(full):
        number = number[full]
        nth = np.arange(int(number.sum())) - np.repeat(np.cumsum(number) - number, number)
        out[np.repeat(places[full], number) + nth] = runs(hashes, width)[np.repeat(firsts[full], number) + nth]
    return out, places


def label_repeats(names: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Names made unique within their text: the second occurrence differs from the first."""
    owner = np.repeat(np.arange(len(firsts) - 1, dtype=np.uint64), np.diff(firsts))
    keys = names ^ mix(owner + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    opens = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    at = np.arange(len(keys))
    nth = at - np.maximum.accumulate(np.where(opens, at, 0))
    again = nth > 0
    out = names.copy()
    out[order[again]] = mix(names[order[again]] + nth[again].astype(np.uint64))
    return out
