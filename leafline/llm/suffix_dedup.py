"""Removal of long passages that occur more than once, found by suffix sorting.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts
somewhere else in the corpus. The result is exact, and the work is spread by
content, so that no task ever sees more than the places that may match:

1. In every window of ``LENGTH`` bytes one stretch of half that length is chosen by
   its hash alone, the anchor. Equal windows have equal anchors, so anchors that
   occur once rule out all windows around them.
2. Around a repeated anchor the whole context that its windows can reach is hashed.
   Equal contexts are counted and kept once; all their windows are repeated.
3. Contexts that share an anchor but differ somewhere are compared in parts. A part
   covers windows that start within ``PART`` bytes of each other, so all of them hold
   one common core; parts with the same core meet in one task, as short strings
   around a symbol that stands for the core. Their suffixes are sorted by linear
   grouping, and neighbours in that order that agree over a whole window are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from leafline.llm.storage import stored
from leafline.llm.suffix_order import suffix_order
from leafline.llm.text import as_long, byte_sequence, mix, text_slices

LENGTH = 200
ANCHOR = LENGTH // 2
#: A window starts 0 to REACH bytes before its anchor.
REACH = LENGTH - ANCHOR
PART = 25
#: Symbols that are sorted at once, unless one core has more.
SORTED_AT_ONCE = 100_000

_NONE = np.uint64(2**64 - 1)
_KEPT = StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
                    StructField("n_spans", LongType()), StructField("kept", BinaryType())])


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, filler: np.uint64) -> np.ndarray:
    """The least or greatest of every ``width`` consecutive values, from running ones within blocks."""
    blocks = np.append(values, np.full(-len(values) % width, filler)).reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    back = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the anchors of all windows start, their hashes and their texts."""
    count = len(data) - ANCHOR + 1
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    starts = np.arange(count)
    hashes = byte_sequence(data).stretch(starts, starts + ANCHOR)
    # Windows stay within a text: one that runs over an end finds no anchor there.
    crossing = np.zeros(count, bool)
    for end in offsets[1:-1]:
        crossing[max(0, end - ANCHOR + 1) : end] = True
    hashes = np.where(crossing, _NONE, np.minimum(hashes, _NONE - np.uint64(1)))
    least = _sliding(hashes, REACH + 1, np.minimum, _NONE)
    edge = np.zeros(REACH, np.uint64)
    chosen = (hashes == _sliding(np.concatenate([edge, least, edge]), REACH + 1, np.maximum, np.uint64(0))) & ~crossing
    places = np.flatnonzero(chosen)
    return places, hashes[places], np.searchsorted(offsets, places, side="right") - 1


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for row, _, data, offsets in text_slices(batch["text"]):
            places, hashes, rows = _anchors(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [as_long(hashes), pa.array(ids[row + rows]), pa.array((places - offsets[rows]).astype(np.int32))], ["anchor", "doc_id", "place"])


def _listed(batch: pa.RecordBatch, row: int, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a slice once for each of their ``places``, and the places in the slice's bytes."""
    lists = batch["places"].slice(row, len(offsets) - 1)
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return rows, offsets[rows] + lists.flatten().to_numpy()


def _find_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for row, _, data, offsets in text_slices(batch["text"]):
            rows, at = _listed(batch, row, offsets)
            start, end = np.maximum(at - REACH, offsets[rows]), np.minimum(at + LENGTH, offsets[rows + 1])
            text = byte_sequence(data)
            # Where a text begins or ends is part of a context.
            context = mix(text.stretch(start, end) + ((at - start) * 1000 + end - at).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [as_long(text.stretch(at, at + ANCHOR)), as_long(context), pa.array(ids[row + rows]), pa.array((at - offsets[rows]).astype(np.int32)),
                 pa.array((at - start).astype(np.int32)), pa.array((end - at).astype(np.int32))],
                ["anchor", "context", "doc_id", "place", "before", "after"],
            )


def _find_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each context's parts that hold a window: the hash of the core, and up to ``PART`` bytes before and after it."""
    for batch in batches:
        contexts = batch["contexts"]
        for row, _, data, offsets in text_slices(batch["text"]):
            rows, at = _listed(batch, row, offsets)
            context = contexts.slice(row, len(offsets) - 1).flatten()
            text, raw = byte_sequence(data), data.tobytes()
            for low in range(0, REACH, PART):
                start, end = at - low, at + LENGTH - low - PART
                whole = np.flatnonzero((start >= offsets[rows]) & (end <= offsets[rows + 1]))
                start, end, owner = start[whole], end[whole], rows[whole]
                left, right = np.maximum(start - PART, offsets[owner]), np.minimum(end + PART, offsets[owner + 1])
                yield pa.RecordBatch.from_arrays(
                    [as_long(mix(text.stretch(start, end) + np.uint64(low + 1))), context.take(pa.array(whole)), pa.array(np.full(len(whole), low, np.int32)),
                     pa.array([raw[a:b] for a, b in zip(left, start)], pa.binary()), pa.array([raw[a:b] for a, b in zip(end, right)], pa.binary())],
                    ["core", "context", "low", "left", "right"],
                )


def _distinct_parts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first row of each distinct part, which one every row equals, and how many rows each has."""
    seen: dict[tuple, int] = {}
    which = np.array([seen.setdefault(part, len(seen)) for part in zip(*(rows[c].to_pylist() for c in ("core", "left", "right")))])
    first = np.zeros(len(seen), np.int64)
    first[which[::-1]] = np.arange(len(which))[::-1]
    return first, which, np.bincount(which)


def _repeated_windows(rows: pa.Table) -> pa.RecordBatch:
    """For parts sorted by core, how far before the anchor their repeated windows start: runs from ``near`` to ``far``."""
    first, which, times = _distinct_parts(rows)
    context, low = rows["context"].combine_chunks(), rows["low"].to_numpy()
    rows = rows.take(pa.array(first))
    cores = rows["core"].to_numpy()
    core = np.cumsum(np.append(False, cores[1:] != cores[:-1]))
    left, right = rows["left"].to_pylist(), rows["right"].to_pylist()
    before, after = np.array([len(x) for x in left]), np.array([len(x) for x in right])
    # Window starts, counted back from the core, for which the part reaches far enough on both sides.
    most, least = before, PART - after
    repeated = [np.arange(size) for size in np.where((times > 1) & (most >= least), most - least + 1, 0)]
    owner = np.repeat(np.arange(len(first)), [len(r) for r in repeated])
    back = np.concatenate(repeated).astype(np.int64) + least[owner]

    # Parts that occur once may share windows with others of their core; a core with one distinct part needs no sorting.
    sorted_rows = np.flatnonzero((np.bincount(core) > 1)[core])
    if len(sorted_rows):
        more_owner, more_back = _shared_windows([left[i] for i in sorted_rows], [right[i] for i in sorted_rows], core[sorted_rows])
        more_owner = sorted_rows[more_owner]
        once = times[more_owner] == 1
        owner, back = np.append(owner, more_owner[once]), np.append(back, more_back[once])
    order = np.lexsort((back, owner))
    owner, back = owner[order], back[order]
    begins = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (back[1:] != back[:-1] + 1))) if len(owner) else owner
    near, far, owner = back[begins], back[np.append(begins[1:], len(back)) - 1] if len(begins) else back, owner[begins]

    # Every row gets the runs of the distinct part that it equals.
    runs = np.bincount(owner, minlength=len(first))
    start = np.cumsum(runs) - runs
    row = np.repeat(np.arange(len(which)), runs[which])
    run = np.arange(len(row)) - np.repeat(np.cumsum(runs[which]) - runs[which], runs[which]) + start[which[row]]
    return pa.RecordBatch.from_arrays(
        [context.take(pa.array(row)), pa.array((low[row] + near[run]).astype(np.int32)), pa.array((low[row] + far[run]).astype(np.int32))],
        ["context", "near", "far"])


def _shared_windows(left: list[bytes], right: list[bytes], core: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which parts have windows that another part of the same core has too, and how far before the core these start."""
    before, after = np.array([len(x) for x in left]), np.array([len(x) for x in right])
    # Symbol 0 ends a string, bytes are 1 to 256, and each core has a symbol of its own above.
    sizes = before + after + 2
    ends = np.cumsum(sizes)
    middle = ends - after - 2
    symbols = np.zeros(ends[-1] + PART + 1, np.int64)
    inside = np.ones(ends[-1], bool)
    inside[middle] = inside[ends - 1] = False
    symbols[: ends[-1]][inside] = np.frombuffer(b"".join(x for pair in zip(left, right) for x in pair), np.uint8).astype(np.int64) + 1
    symbols[middle] = 257 + core
    order = suffix_order(symbols[: ends[-1]])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    # A window is PART bytes and the core's symbol. It holds the core and ends before the string does.
    whole = (order <= middle[owner[order]]) & (order + PART >= middle[owner[order]]) & (order + PART + 1 < ends[owner[order]])
    order = order[whole]
    windows = symbols[order[:, None] + np.arange(PART + 1)]
    same = (windows[1:] == windows[:-1]).all(axis=1)
    found = order[np.append(same, False) | np.append(False, same)]
    return owner[found], middle[owner[found]] - found


def _sort_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of whole cores at a time, about ``SORTED_AT_ONCE`` symbols."""
    held, most = None, SORTED_AT_ONCE // (2 * PART)
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        cores = held["core"].to_numpy()
        ends = np.flatnonzero(cores[1:] != cores[:-1]) + 1
        start = 0
        while len(ends) and ends[-1] - start >= most:
            end = int(ends[np.searchsorted(ends, start + most)])
            yield _repeated_windows(held.slice(start, end - start).combine_chunks())
            start = end
        held = held.slice(start)
    if held is not None and held.num_rows:
        yield _repeated_windows(held.combine_chunks())


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``start`` and ``end`` in bytes (they may overlap), for documents with repeated strings."""
    texts = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    anchors = stored(texts.mapInArrow(_find_anchors, "anchor long, doc_id long, place int"), "anchors")
    repeated = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    places = anchors.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    contexts = stored(texts.join(places, "doc_id").select("doc_id", "text", "places").mapInArrow(
        _find_contexts, "anchor long, context long, doc_id long, place int, before int, after int"), "contexts")

    distinct = contexts.groupBy("anchor", "context").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "place")).alias("first"))
    distinct = stored(distinct, "distinct-contexts")
    mixed = distinct.groupBy("anchor").agg(F.min("context").alias("a"), F.max("context").alias("b")).where("a <> b").select("anchor")
    compared = distinct.join(mixed, "anchor").groupBy("first.doc_id").agg(F.collect_list(F.struct("first.place", "context")).alias("found"))
    compared = compared.select("doc_id", F.col("found.place").alias("places"), F.col("found.context").alias("contexts"))
    parts = stored(texts.join(compared, "doc_id").select("text", "places", "contexts").mapInArrow(
        _find_parts, "core long, context long, low int, left binary, right binary"), "context-parts")
    shared = parts.groupBy("core").count().where("count > 1").select("core")
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    meeting = parts.join(shared, "core").repartition(tasks, "core").sortWithinPartitions("core")
    partly = meeting.mapInArrow(_sort_parts, "context long, near int, far int")
    partly = partly.groupBy("context").agg(F.collect_set(F.struct("near", "far")).alias("runs"))

    wholly = distinct.where("times > 1").select("context", F.lit(None).cast("array<struct<near:int,far:int>>").alias("runs"))
    both = wholly.union(stored(partly, "repeated-windows").join(wholly.select("context"), "context", "left_anti"))
    found = contexts.where(f"before + after >= {LENGTH}").join(both, "context")
    whole = F.array(F.struct((F.col("place") - F.col("before")).alias("start"), (F.col("place") + F.col("after")).alias("end")))
    windows = F.expr(f"transform(runs, r -> named_struct('start', place - r.far, 'end', place - r.near + {LENGTH}))")
    spans = found.select("doc_id", F.when(F.col("runs").isNull(), whole).otherwise(windows).alias("spans"))
    return spans.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


@F.arrow_udf(_KEPT)
def _cut(text: pa.Array, spans: pa.Array) -> pa.Array:
    sizes, removed, runs, kept = [], [], [], []
    for row, end, data, offsets in text_slices(text):
        for i in range(end - row):
            own, cut = data[offsets[i] : offsets[i + 1]], spans[row + i]
            gone = np.zeros(len(own) + 1, np.int64)
            if cut.is_valid and len(own):
                np.add.at(gone, cut.values.field("start").to_numpy(), 1)
                np.add.at(gone, cut.values.field("end").to_numpy(), -1)
            gone = np.cumsum(gone) > 0
            sizes.append(len(own))
            removed.append(np.count_nonzero(gone))
            runs.append(np.count_nonzero(gone[:-1] & ~gone[1:]))
            kept.append(own[~gone[:-1]].tobytes())
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())], _KEPT.names)


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes.

    Texts are UTF-8 bytes; matches lie within one text each, and may overlap.
    All copies of a passage go, the first as well. A cut can split a character,
    so ``kept`` is binary. A null or empty text has no bytes. Rows without
    ``doc_id`` are not compared and stay whole; ids must be unique. Columns of
    these names are replaced; all others pass through.
    """
    cut = documents.join(repeated_spans(documents).withColumnRenamed("spans", "_spans"), "doc_id", "left")
    cut = cut.withColumn("_cut", _cut.asNondeterministic()("text", "_spans"))
    return cut.withColumns({name: F.col(f"_cut.{name}") for name in _KEPT.names}).drop("_cut", "_spans")
