"""Packing of documents into training sequences of a fixed length, with little padding.

Each task reads its documents once, in order, and holds a fixed number of open
windows. A document's full-length parts become sequences at once. What is left
goes to the open window that it fits most tightly. If it fits none and all
windows are open, the fullest one is topped up from the document's start and
emitted, so a window that leaves early carries no padding. At the end of a task
its open windows are joined into full ones; the single rest of every task is
merged with the others in rounds of a few tasks each, until one is left.

A document is encoded word by word with a cache of words seen before. That
gives the ids of the whole text, because the tokenizer never joins characters
across white space.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.llm.storage import stored
from leafline.llm.text import WHITE_SPACE, byte_table, find_words, range_hashes, text_slices

LENGTH = 2048
OPEN_WINDOWS = 16
#: Tasks whose rests one later task merges.
MERGED_TASKS = 64

_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, open boolean"
_TYPES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_())])

#: Marks that end a word and are encoded on their own there. ``>`` can end a special token, so it is not one of them.
_ENDINGS = np.zeros(256, bool)
_ENDINGS[[ord(c) for c in ".,;:!?*#$%&|)]}\"'-"]] = True
_PLAIN = byte_table((48, 57), (65, 90), (97, 122))


class WordEncoder:
    """Ids of texts under a tokenizer that splits at white space, through a bounded cache of words."""

    SLOTS = 1 << 20
    MOST_OTHERS = 400_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(self.SLOTS, np.uint64)
        self._starts, self._sizes = np.zeros(self.SLOTS, np.int64), np.zeros(self.SLOTS, np.int64)
        self._others: dict[int, tuple[int, int]] = {}
        self._ids, self._used = np.zeros(1 << 20, np.uint32), 0

    def trim(self) -> None:
        """Give up what grew during a task: rare words and their ids. The worker process may serve other jobs next."""
        if self._others:
            self._clear()
        pa.default_memory_pool().release_unused()

    def _learn(self, texts: list[str], hashes: np.ndarray) -> None:
        # A few at a time: an encoding holds far more than its ids.
        encoded = (e for i in range(0, len(texts), 2048) for e in self._tokenizer.encode_batch(texts[i : i + 2048], add_special_tokens=False))
        for key, found in zip(hashes, encoded):
            ids = found.ids
            while self._used + len(ids) > len(self._ids):
                self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
            place = self._used, len(ids)
            self._ids[self._used : self._used + len(ids)] = ids
            self._used += len(ids)
            slot = int(key) & (self.SLOTS - 1)
            if self._keys[slot]:
                self._others[int(key)] = place
            else:
                self._keys[slot], self._starts[slot], self._sizes[slot] = key, *place

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts, and where each text's ids begin and end."""
        if len(self._others) > self.MOST_OTHERS:
            self._clear()
        starts, ends, _ = find_words(data, offsets, WHITE_SPACE)
        other = np.maximum.accumulate(np.where(_ENDINGS[data], -1, np.arange(len(data))))
        cut = other[ends - 1] + 1
        cut = cut[(cut > starts) & (cut < ends) & _PLAIN[data[np.maximum(cut - 1, 0)]]]
        starts, ends = np.sort(np.append(starts, cut)), np.sort(np.append(ends, cut))
        hashes = range_hashes(data, starts, ends) | np.uint64(1)
        slots = (hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
        missing = np.flatnonzero(self._keys[slots] != hashes)
        if len(missing):
            keys, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new = [i for i, key in enumerate(keys.tolist()) if key not in self._others]
            words = missing[first[new]]
            self._learn([data[s:e].tobytes().decode() for s, e in zip(starts[words], ends[words])], keys[new])
        at, sizes = self._starts[slots], self._sizes[slots]
        if len(missing):
            missing = missing[self._keys[slots[missing]] != hashes[missing]]
            if len(missing):
                at[missing], sizes[missing] = np.array([self._others[key] for key in hashes[missing].tolist()]).T
        before = np.append(0, np.cumsum(sizes))
        ids = self._ids[np.repeat(at - before[:-1], sizes) + np.arange(before[-1])]
        return ids, before[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    """One cache for all tasks of a worker process."""
    return WordEncoder(path)


class _Windows:
    """The open windows of a task. Finished pieces collect in ``rows``."""

    def __init__(self, sequence: int, length: int):
        self.sequence, self.length = sequence, length
        self.open: list[list] = []
        self.fill: list[int] = []
        self.rows: list[tuple] = []

    def _emit(self, pieces: list, whole: bool = True) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids), ids.tobytes(), total, self.sequence, offset, not whole))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc: int | None, start: int, ids: np.ndarray, total: int) -> None:
        while len(ids) >= self.length:
            self._emit([(doc, start, ids[: self.length], total)])
            start, ids = start + self.length, ids[self.length :]
        while len(ids):
            fits = [(fill, i) for i, fill in enumerate(self.fill) if fill + len(ids) <= self.length]
            if fits:
                fill, i = max(fits)
                taken = len(ids)
            elif len(self.open) < OPEN_WINDOWS:
                self.open.append([])
                self.fill.append(0)
                i, taken = len(self.open) - 1, len(ids)
            else:
                fill, i = max((fill, i) for i, fill in enumerate(self.fill))
                taken = self.length - fill
            self.open[i].append((doc, start, ids[:taken], total))
            self.fill[i] += taken
            start, ids = start + taken, ids[taken:]
            if self.fill[i] == self.length:
                self._emit(self.open.pop(i))
                self.fill.pop(i)

    def finish(self) -> None:
        """Join the open windows into full ones; at most one sequence stays short."""
        pieces = [piece for window in self.open for piece in window]
        self.open, self.fill, own, fill = [], [], [], 0
        for doc, start, ids, total in pieces:
            while len(ids):
                taken = min(len(ids), self.length - fill)
                own.append((doc, start, ids[:taken], total))
                fill, start, ids = fill + taken, start + taken, ids[taken:]
                if fill == self.length:
                    self._emit(own)
                    own, fill = [], 0
        if own:
            self._emit(own, whole=False)

    def batches(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*self.rows), _TYPES)], schema=_TYPES)
            self.rows = []


def _pack(path: str, end_id: int, length: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows = _encoder(path), _Windows(TaskContext.get().partitionId() << 32, length)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            docs = batch["doc_id"].to_pylist()
            for row, _, data, offsets in text_slices(batch["text"]):
                ids, bounds = encoder.encode(data, offsets)
                for i in range(len(bounds) - 1):
                    own = np.concatenate([ids[bounds[i] : bounds[i + 1]], end])
                    windows.add(docs[row + i], 0, own, len(own))
                yield from windows.batches()
        windows.finish()
        yield from windows.batches()
        encoder.trim()

    return pack


def _merge(level: int, length: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows((level << 56) + (TaskContext.get().partitionId() << 32), length)
        for batch in batches:
            for row in batch.to_pylist():
                windows.add(row["doc_id"], row["start"], np.frombuffer(row["ids"], np.uint32), row["doc_tokens"])
            yield from windows.batches()
        windows.finish()
        yield from windows.batches()

    return merge


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = LENGTH) -> DataFrame:
    """One row for each piece of a document: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    A document is its token ids (no special tokens added) and ``end_id``; a
    null or empty text is ``end_id`` alone. ``ids`` are unsigned 32-bit
    integers, low byte first. Every id lies in exactly one piece. Only one
    sequence of the whole result is shorter than ``length``. The tokenizer file
    must be readable at the same path on every worker. Rows are packed as they
    come, so repeated documents are packed repeatedly; no rows give no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    packed = stored(texts.mapInArrow(_pack(tokenizer_path, end_id, length), _PIECES), "packed")
    done, rest = packed.where("not open"), packed.where("open")
    level, tasks = 1, rest.select("sequence_id").distinct().count()
    while tasks > 1:
        tasks = -(-tasks // MERGED_TASKS)
        merged = rest.repartition(tasks, "sequence_id").sortWithinPartitions("sequence_id", "offset")
        merged = stored(merged.mapInArrow(_merge(level, length), _PIECES), "packed")
        done, rest, level = done.union(merged.where("not open")), merged.where("open"), level + 1
    return done.union(rest).drop("open")
