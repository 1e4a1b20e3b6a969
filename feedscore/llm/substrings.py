"""Removal of long byte strings that an earlier document holds.

Every window of ``length`` bytes belongs to the bucket of its minimizer, the string of least
hash inside it, so equal windows of any two documents meet in one bucket. Neighbouring windows
with one minimizer travel together as a segment, and equal segments of one block of documents
as one. A first pass sends only the names of minimizers and returns to each document those that
another one has too; the bytes of all other segments stay where they are. Each bucket builds suffix arrays of its segments; suffixes that agree in ``length``
bytes stand together there, and all but those of the smallest document are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscore.llm.blocks import mix, range_hashes, text_blocks
from feedscore.llm.lyndon import equal_heads, suffix_array
from feedscore.session import ship_package

#: Bytes of a repeated string, and of the strings among which minimizers are chosen.
LENGTH, GRAM = 50, 14
#: Bytes of text per bucket; buckets grow in number, not in size.
BUCKET_BYTES = 12 << 20
#: The same for the pass that sends names only.
NAMES_BUCKET_BYTES = 32 << 20
#: Text packed at once, and text worked on at once: arrays of the latter fit a CPU's cache.
PACKAGE_BYTES, CACHED_BYTES = 4 << 20, 1 << 17
#: Segment bytes compared at once, and text of one suffix array, unless one minimizer has more.
PART_BYTES, SORTED_BYTES = 1 << 20, 1 << 14
#: Within a bucket 24 bits tell minimizers apart well enough to skip most that are unique.
_NAME_MASK = (1 << 24) - 1
#: Windows and minimizer of each segment; document, place and segment of each occurrence.
_SEGMENTS = (np.int32, np.uint32, np.int64, np.int32, np.int32)
#: Minimizer and document.
_NAMES = (np.uint32, np.int64)


def _small_blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about CACHED_BYTES together; a longer text is a range of its own."""
    at = 0
    while at < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[at] + CACHED_BYTES, "right")) - 1
        yield at, (end := min(max(end, at + 1), len(offsets) - 1))
        at = end


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of many ranges, end to end."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple:
    """(text, start, windows, minimizer) of every run of windows that share a minimizer."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.astype(np.uint64)
    at = np.arange(len(data) - GRAM + 1)
    low, width = range_hashes(data, at, at + GRAM), 1
    while width < length - GRAM + 1:
        step = min(width, length - GRAM + 1 - width)
        low, width = np.minimum(low[:len(low) - step], low[step:]), width + step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[:len(low)] == text[length - 1:]
    opens = inside.copy()
    opens[1:] &= (low[1:] != low[:-1]) | ~inside[:-1]
    start = np.flatnonzero(opens)
    ends = np.flatnonzero(inside & ~np.append(inside[1:] & ~opens[1:], False)) + 1
    return text[start], start, ends - start, low[start]


def _package_segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple:
    """``segments`` of many texts, worked out in blocks that fit a CPU's cache."""
    parts = []
    for at, end in _small_blocks(offsets):
        block = data[offsets[at]:offsets[end]]
        text, start, windows, names = segments(block, offsets[at:end + 1] - offsets[at], length)
        parts.append((text + at, start + offsets[at], windows, mix(names)))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _pack(fields: list[np.ndarray], kinds: tuple, data: bytes = b"") -> bytes:
    """Some fields of the given kinds, and bytes that go with them, as one compressed value.

    Fields are stored as differences, lowest bytes of all first, which compresses best.
    """
    parts = [np.array([*map(len, fields), len(data)], np.int64).tobytes()]
    for values, kind in zip(fields, kinds):
        steps = np.diff(values.astype(kind), prepend=kind(0))
        parts.append(steps.view(np.uint8).reshape(len(steps), -1).T.tobytes())
    raw = b"".join([*parts, data])
    return np.int64(len(raw)).tobytes() + pa.Codec("zstd", 3).compress(raw, asbytes=True)


def _unpack(value: bytes, kinds: tuple) -> tuple[list[np.ndarray], np.ndarray]:
    raw = pa.Codec("zstd").decompress(value[8:], int(np.frombuffer(value[:8], np.int64)[0]), asbytes=True)
    *counts, size = np.frombuffer(raw, np.int64, len(kinds) + 1).tolist()
    at, fields = 8 * (len(kinds) + 1), []
    for kind, count in zip(kinds, counts):
        width = np.dtype(kind).itemsize
        steps = np.frombuffer(raw, np.uint8, count * width, at).reshape(width, count).T
        fields.append(np.cumsum(np.ascontiguousarray(steps).view(kind).ravel(), dtype=kind))
        at += count * width
    return fields, np.frombuffer(raw, np.uint8, size, at)


def _parts(names: np.ndarray, sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slices of about ``limit`` bytes that never part equal neighbouring names."""
    ends = np.flatnonzero(np.append(names[1:] != names[:-1], True)) + 1
    total = np.cumsum(sizes)
    at = 0
    while at < len(names):
        full = np.searchsorted(total[ends - 1], total[at] - sizes[at] + limit, "right") - 1
        end = int(ends[max(full, np.searchsorted(ends, at, "right"))])
        yield slice(at, end)
        at = end


def _related(text: np.ndarray, sizes: np.ndarray, names: np.ndarray, length: int) -> np.ndarray:
    """Which of some different strings may share a window with another.

    A shared window holds the minimizer and, before or after it, half of the other bytes.
    """
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    places = np.arange(len(text) - GRAM + 1)
    grams = mix(range_hashes(text, places, places + GRAM)) & np.uint64(_NAME_MASK)
    at = np.flatnonzero(grams == names[owner[:len(grams)]])
    half = (length - GRAM + 1) // 2
    related = np.zeros(len(sizes), bool)
    for first, last in ((at - half, at + GRAM), (at, at + GRAM + half)):
        inside = (first >= (ends - sizes)[owner[at]]) & (last <= ends[owner[at]])
        if not inside.any():
            continue
        seeds, owners = range_hashes(text, first[inside], last[inside]), owner[at[inside]]
        order = np.argsort(seeds, kind="stable")
        seeds, owners = seeds[order], owners[order]
        opens = np.flatnonzero(np.append(True, seeds[1:] != seeds[:-1]))
        several = np.minimum.reduceat(owners, opens) != np.maximum.reduceat(owners, opens)
        related[owners[np.repeat(several, np.diff(np.append(opens, len(owners))))]] = True
    return np.flatnonzero(related)


def _first_documents(text: np.ndarray, windows: np.ndarray, names: np.ndarray, ids: np.ndarray,
                     length: int) -> np.ndarray:
    """The smallest document that holds each window of some strings, given each string's smallest."""
    sizes = windows + length - 1
    begins = np.cumsum(sizes) - sizes
    _, one, kind = np.unique(range_hashes(text, begins, begins + sizes), return_index=True, return_inverse=True)
    first = ids[one]
    np.minimum.at(first, kind, ids)
    one_windows = windows[one]
    places = np.cumsum(one_windows) - one_windows
    low = np.repeat(first, one_windows)
    related = _related(text[_ranges(begins[one], sizes[one])], sizes[one], names[one], length)
    related = related[np.argsort(names[one[related]], kind="stable")]
    for part in _parts(names[one[related]], sizes[one[related]], SORTED_BYTES):
        own = related[part]
        string = text[_ranges(begins[one[own]], sizes[one[own]])]
        count, size = one_windows[own], sizes[one[own]]
        # Where in ``low`` the window that starts at each byte has its place, if one does.
        slot = np.full(len(string), -1)
        slot[_ranges(np.cumsum(size) - size, count)] = _ranges(places[own], count)
        order = suffix_array(string.tobytes())
        order = order[slot[order] >= 0]
        opens = np.flatnonzero(~equal_heads(string, order, length))
        order = slot[order]
        low[order] = np.repeat(np.minimum.reduceat(low[order], opens), np.diff(np.append(opens, len(order))))
    return low[_ranges(places[kind], windows)]


def _held_by_several(names: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places, by name, of the names that more than one document has, given each place's range of ids."""
    order = np.argsort(names, kind="stable")
    opens = np.flatnonzero(np.append(True, names[order[1:]] != names[order[:-1]]))
    several = np.minimum.reduceat(first[order], opens) != np.maximum.reduceat(last[order], opens)
    return order[np.repeat(several, np.diff(np.append(opens, len(order))))]


def _repeats(fields: list[np.ndarray], data: np.ndarray, length: int) -> tuple:
    """(doc_id, first, end) of the byte ranges that a smaller document of the bucket holds."""
    windows, names, ids, at, string = fields
    windows = windows.astype(np.int64)
    sizes = windows + length - 1
    begins = np.cumsum(sizes) - sizes
    first, last = np.full(len(windows), np.iinfo(np.int64).max), np.full(len(windows), np.iinfo(np.int64).min)
    np.minimum.at(first, string, ids)
    np.maximum.at(last, string, ids)
    # Segments whose minimizer no other document has cannot repeat.
    kept = _held_by_several(names, first, last)
    if not len(kept):
        return ids[:0], at[:0], at[:0]
    low = np.concatenate([
        _first_documents(data[_ranges(begins[own], sizes[own])], windows[own], names[own].astype(np.uint64),
                         first[own], length)
        for own in (kept[part] for part in _parts(names[kept], sizes[kept], PART_BYTES))])
    places = np.full(len(windows), -1)
    places[kept] = np.cumsum(windows[kept]) - windows[kept]
    least = np.full(len(windows), np.iinfo(np.int64).max)
    least[kept] = np.minimum.reduceat(low, places[kept])
    later = np.flatnonzero(ids > least[string])
    if not len(later):
        return ids[:0], at[:0], at[:0]
    ids, at, string = ids[later], at[later].astype(np.int64), string[later]
    count = windows[string]
    again = low[_ranges(places[string], count)] < np.repeat(ids, count)
    owner, place = np.repeat(np.arange(len(ids)), count)[again], _ranges(at, count)[again]
    new = np.append(True, (np.diff(place) != 1) | (np.diff(owner) != 0))
    opens, ends = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True))
    return ids[owner[opens]], place[opens], place[ends] + length


def _shared_minimizers(docs: DataFrame, buckets: int, length: int) -> DataFrame:
    """``doc_id`` and ``shared``, the 32-bit names of its minimizers that another document has too.

    Documents that share none are absent.
    """
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, block_bytes=PACKAGE_BYTES):
            text, _, _, names = _package_segments(data, offsets, length)
            bucket = (names >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            used, cuts = np.unique(bucket[order], return_index=True)
            names, ids = names[order].astype(np.uint32), rows.column("doc_id").to_numpy()[text[order]]
            out = [_pack([names[a:b], ids[a:b]], _NAMES) for a, b in zip(cuts, [*cuts[1:], len(order)])]
            yield pa.record_batch({"bucket": pa.array(used.astype(np.int64)), "names": pa.array(out, pa.binary())})

    def share(table: pa.Table) -> pa.Table:
        packed = [_unpack(value, _NAMES)[0] for value in table.column("names").to_pylist()]
        names, ids = (np.concatenate(x) for x in zip(*packed))
        kept = _held_by_several(names, ids, ids)
        return pa.table({"doc_id": ids[kept], "shared": names[kept].view(np.int32)})

    found = (docs.mapInArrow(name, "bucket long, names binary").groupBy("bucket")
             .applyInArrow(share, "doc_id long, shared int"))
    return found.groupBy("doc_id").agg(F.collect_list("shared").alias("shared"))


def drop_repeated_substrings(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, the UTF-8 bytes of ``text`` and what is left of them as ``kept``.

    A byte goes if a string of ``length`` bytes that covers it also starts in a document of
    smaller id; all strings are judged on the input. Also returns n_bytes, n_removed and
    n_spans, the number of maximal removed runs. Null texts count as empty; a null id is
    smaller than all others. Rows of one id never make each other repeats.
    """
    ship_package(spark)
    least = -(1 << 63)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(least)).alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    buckets = size // BUCKET_BYTES + 1

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch.filter(batch.column("shared").is_valid()) for batch in batches)
        for rows, data, offsets in text_blocks(batches, block_bytes=PACKAGE_BYTES):
            text, start, windows, names = _package_segments(data, offsets, length)
            sent = np.isin(names.astype(np.uint32), rows.column("shared").flatten().to_numpy().view(np.uint32))
            text, start, windows, names = text[sent], start[sent], windows[sent], names[sent]
            if not len(text):
                continue
            ids = rows.column("doc_id").to_numpy()[text]
            whole = range_hashes(data, start, start + windows + length - 1)
            _, one, string = np.unique(whole, return_index=True, return_inverse=True)
            bucket = (names >> np.uint64(32)) % np.uint64(buckets)
            # Strings by bucket and first occurrence, occurrences by bucket and place.
            by_bucket = np.lexsort((one, bucket[one]))
            one, rank = one[by_bucket], np.empty(len(one), np.int64)
            rank[by_bucket] = np.arange(len(one))
            string, order = rank[string], np.argsort(bucket, kind="stable")
            used, cuts = np.unique(bucket[one], return_index=True)
            ends, places = [*cuts[1:].tolist(), len(one)], np.searchsorted(bucket[order], used).tolist()
            out = []
            for a, b, c, d in zip(cuts.tolist(), ends, places, [*places[1:], len(order)]):
                own, seen = one[a:b], order[c:d]
                fields = [windows[own], names[own] & np.uint64(_NAME_MASK), ids[seen],
                          start[seen] - offsets[text[seen]], string[seen] - a]
                out.append(_pack(fields, _SEGMENTS, data[_ranges(start[own], windows[own] + length - 1)].tobytes()))
            yield pa.record_batch({"bucket": pa.array(used.astype(np.int64)),
                                   "segments": pa.array(out, pa.binary())})

    def find(table: pa.Table) -> pa.Table:
        packed, strings = [_unpack(value, _SEGMENTS) for value in table.column("segments").to_pylist()], 0
        for own, _ in packed:
            own[-1] += strings
            strings += len(own[0])
        fields = [np.concatenate(x) for x in zip(*(p[0] for p in packed))]
        ids, first, end = _repeats(fields, np.concatenate([p[1] for p in packed]), length)
        return pa.table({"doc_id": ids, "first": first.astype(np.int64), "end": end.astype(np.int64)})

    shared = _shared_minimizers(docs, size // NAMES_BUCKET_BYTES + 1, length)
    found = (docs.join(shared, "doc_id", "left").mapInArrow(spread, "bucket long, segments binary").groupBy("bucket")
             .applyInArrow(find, "doc_id long, first long, end long"))
    spans = found.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("spans"))
    spans = spans.select("doc_id", F.col("spans.first").alias("firsts"), F.col("spans.end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, out = batch.slice(at, 256), []
                for id_, text, firsts, ends in zip(*(part.column(c).to_pylist()
                                                     for c in ("doc_id", "text", "firsts", "ends"))):
                    raw = text.encode()
                    kept, done, removed, runs = [], 0, 0, 0
                    for first, end in zip(firsts or (), ends or ()):
                        if first > done or not runs:
                            kept.append(raw[done:first])
                            runs += 1
                            removed += end - first
                        else:
                            removed += max(end - done, 0)
                        done = max(done, end)
                    kept = b"".join([*kept, raw[done:]])
                    out.append((None if id_ == least else id_, len(raw), removed, runs, kept))
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(
                    zip(*out), [*[pa.int64()] * 4, pa.binary()])], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
