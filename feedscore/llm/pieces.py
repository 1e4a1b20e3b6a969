"""SentencePiece encoding and decoding with a suffix array over each batch's words.

The distinct words of a batch are laid end to end and their suffixes sorted. Binary search
finds the range of suffixes that begin with each vocabulary piece, so every occurrence of
every piece is known at once: an edge from its first to its last byte. Edges are sorted by
position and relaxed: each word takes its best-scored edge that joins two neighbouring
symbols, again and again, until none is left. That is byte-pair encoding as the model defines
it, so the ids equal those of the SentencePiece library.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscore.llm.blocks import text_blocks
from feedscore.llm.suffixes import heads, sort_suffixes
from feedscore.session import ship_package

SPACE = "▁"
#: Text taken at once, and encoded words a Python worker remembers.
BATCH_BYTES, REMEMBERED_WORDS = 4 << 20, 200_000
#: Longer unbroken words are joined one by one instead of all words at once.
LONG_WORD = 200
#: Bytes of a piece at most, so that a start and a length fit one number.
_SPAN = 64
_PIECE_BITS = 22
_NEVER = np.int64(1) << 40
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_END = 0xFF  # never occurs in UTF-8


class PieceModel:
    """Vocabulary and scores of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        every = range(model.vocab_size())
        self.byte_ids = np.zeros(256, np.int32)
        usual = []
        self.surface = [b""] * len(every)
        for i in every:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.surface[i] = bytes([int(piece[1:-1], 16)])
            elif model.is_unknown(i):
                self.surface[i] = " ⁇ ".encode()
            elif not model.is_control(i) and not model.is_unused(i):
                usual.append(i)
                self.surface[i] = piece.replace(SPACE, " ").encode()
        pieces = [model.id_to_piece(i).encode() for i in usual]
        if max(map(len, pieces)) >= _SPAN:
            raise ValueError(f"pieces of {_SPAN} bytes or more are not supported")
        self.ids = np.array(usual, np.int32)
        self.sizes = np.array([len(p) for p in pieces])
        #: 0 for the best score; equal scores have equal ranks.
        self.ranks = np.unique([-model.get_score(i) for i in usual], return_inverse=True)[1]
        self.rank_of = dict(zip(pieces, self.ranks.tolist()))
        self.id_of = dict(zip(pieces, usual))
        #: Per eight bytes of the pieces: least and greatest number that begins with them.
        depth = -(-int(self.sizes.max()) // 8) * 8
        self.low = np.array([np.frombuffer(p.ljust(depth, b"\0"), ">u8") for p in pieces]).astype(np.uint64)
        self.high = np.array([np.frombuffer(p.ljust(depth, b"\xff"), ">u8") for p in pieces]).astype(np.uint64)
        self.depth = depth
        self.known: dict[str, bytes] = {}

    def edges(self, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of all pieces, sorted: start * 64 + length, and the piece's number."""
        order, _ = sort_suffixes(text, np.arange(size), self.depth)
        first, last = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), size)
        for part in range(self.depth // 8):
            more = np.flatnonzero((self.sizes > 8 * part) & (first < last))
            keys = heads(text, np.minimum(order + 8 * part, len(text) - 8)) if part == 0 else None
            if part == 0:
                first[more] = np.searchsorted(keys, self.low[more, 0], "left")
                last[more] = np.searchsorted(keys, self.high[more, 0], "right")
                continue
            for bounds, goal, right in ((first, self.low, False), (last, self.high, True)):
                low, high = first[more].copy(), last[more].copy()
                while (open_ := low < high).any():
                    middle = np.where(open_, (low + high) // 2, 0)
                    key = heads(text, np.minimum(order[middle] + 8 * part, len(text) - 8))
                    below = (key <= goal[more, part]) if right else (key < goal[more, part])
                    low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
                found = low if right else low.copy()
                if right:
                    last[more] = found
                else:
                    start = found
            first[more] = start
        count = np.maximum(last - first, 0)
        piece = np.repeat(np.arange(len(self.ids)), count)
        nth = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        keys = order[np.repeat(first, count) + nth] * _SPAN + self.sizes[piece]
        # One number holds place, length and piece, so a plain sort orders the edges.
        keys = np.sort(keys << _PIECE_BITS | piece)
        return keys >> _PIECE_BITS, keys & (1 << _PIECE_BITS) - 1

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of every word, as little 32-bit integers."""
        raw = [w.encode() for w in words]
        sizes = np.array([len(r) for r in raw])
        text = np.frombuffer(b"\xff".join(raw) + bytes([_END]) * (self.depth + 8), np.uint8)
        size = int(sizes.sum()) + len(raw)
        keys, pieces = self.edges(text, size)

        def find(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            """The number of the piece that spans each range, or -1."""
            wanted = start * _SPAN + np.minimum(end - start, _SPAN - 1)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return np.where((keys[at] == wanted) & (end - start < _SPAN), pieces[at], -1) if len(keys) \
                else np.full(len(start), -1)

        def rank(start: np.ndarray, end: np.ndarray, joined: np.ndarray) -> np.ndarray:
            piece = find(start, end)
            return np.where(joined & (piece >= 0), self.ranks[piece], _NEVER)

        # Symbols begin as single characters.
        start = np.flatnonzero(((text[:size] & 0xC0) != 0x80) & (text[:size] != _END))
        breaks = np.flatnonzero(text[:size] == _END)
        word = np.searchsorted(breaks, start)
        end = np.minimum(np.append(start[1:], size - 1), breaks[word])
        done = []
        while len(start):
            joined = np.append(word[1:] == word[:-1], False)
            if not done:
                ranks = rank(start, np.append(end[1:], 0), joined)
                done.append((start[:0], end[:0]))
            firsts = np.flatnonzero(np.append(True, ~joined[:-1]))
            best = np.minimum.reduceat(ranks, firsts)
            counts = np.diff(np.append(firsts, len(start)))
            goal = np.repeat(best, counts)
            over = goal == _NEVER
            done.append((start[over], end[over]))
            hit = np.flatnonzero((ranks == goal) & ~over)
            hit = hit[np.append(True, word[hit][1:] != word[hit][:-1])] if len(hit) else hit
            end = end.copy()
            end[hit] = end[hit + 1]
            keep = ~over
            keep[hit + 1] = False
            moved = np.cumsum(keep) - 1
            start, end, word, ranks = start[keep], end[keep], word[keep], ranks[keep]
            hit = moved[hit]
            touched = np.zeros(len(start), bool)
            touched[hit] = touched[np.maximum(hit - 1, 0)] = True
            changed = np.flatnonzero(touched)
            after = np.minimum(changed + 1, len(start) - 1)
            ranks[changed] = rank(start[changed], end[after], (word[changed] == word[after]) & (after > changed))
        start, end = (np.concatenate(x) for x in zip(*done)) if done else (start, start)
        by_place = np.argsort(start)
        start, end = start[by_place], end[by_place]
        piece = find(start, end)
        # Characters without a piece fall back to their bytes.
        count = np.where(piece < 0, end - start, 1)
        nth = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        piece, start = np.repeat(piece, count), np.repeat(start, count) + nth
        ids = np.where(piece < 0, self.byte_ids[text[start]], self.ids[piece]).astype("<i4").tobytes()
        cuts = 4 * np.searchsorted(start, np.concatenate(([0], breaks, [size])))[:len(raw) + 1]
        return [ids[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]

    def encode_long_word(self, word: str) -> bytes:
        """The same result for one word, with a queue of joins: fit for very long words."""
        parts: list = [c.encode() for c in word]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(parts):
                joined = parts[at] + parts[after[at]]
                if joined in self.rank_of:
                    heapq.heappush(queue, (self.rank_of[joined], at, joined))

        for at in range(len(parts)):
            offer(at)
        while queue:
            _, at, joined = heapq.heappop(queue)
            if parts[at] is None or after[at] >= len(parts) or parts[at] + parts[after[at]] != joined:
                continue
            gone = after[at]
            parts[at], parts[gone], after[at] = joined, None, after[gone]
            if after[at] < len(parts):
                before[after[at]] = at
            offer(before[at])
            offer(at)
        ids = []
        for part in filter(None, parts):
            ids += [self.id_of[part]] if part in self.id_of else self.byte_ids[list(part)].tolist()
        return np.array(ids, "<i4").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text; an empty text has none."""
        split = [_UNIT.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list({w for units in split for w in units} - self.known.keys())
        short = [w for w in new if len(w) <= LONG_WORD]
        self.known.update(zip(short, self.encode_words(short)) if short else ())
        self.known.update((w, self.encode_long_word(w)) for w in new if len(w) > LONG_WORD)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, units)), "<i4") for units in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts before a text."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode(errors="replace")
        return text.removeprefix(" ")


def piece_model_file() -> str:
    """The default vocabulary: ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids, n_ids and decoded text of every row of ``docs`` (doc_id, text).

    Null texts count as empty and have no ids. ``decoded`` equals the text, but that the
    model's space mark U+2581 comes back as a space. The model is read where the job starts
    and sent to the tasks once.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(PieceModel(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows, _, _ in text_blocks(batches, block_bytes=BATCH_BYTES):
            ids = model.encode([t or "" for t in rows.column("text").to_pylist()])
            count = np.array([len(x) for x in ids], np.int32)
            places = np.concatenate(([0], np.cumsum(count))).astype(np.int32)
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"),
                "ids": pa.ListArray.from_arrays(places, np.concatenate(ids).astype(np.int32)),
                "n_ids": count,
                "decoded": pa.array([model.decode(x) for x in ids], pa.string())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, n_ids int, decoded string")
