"""Benchmark passages in training documents, found through a positional inverted index.

Every benchmark item is cut into windows of consecutive words. The training
side is an index: for a term, the documents it stands in and its positions
there. A window is looked up by its rarest terms: the position lists, each moved
back by its term's place in the window, are intersected, and what is left are
the places where the window may start. Those are then confirmed word for word.
Where the rarest terms stand close together without forming the phrase, the
item is reported as a proximity match.

How rare a term is, is counted over all documents. Only terms that serve some
window as one of its rarest are indexed, so the index stays small beside the
corpus. Test terms reach the tasks in blocks of items with at most
``BLOCK_WORDS`` words; a larger benchmark takes more passes, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from leafline.llm.storage import stored
from leafline.llm.text import LOWER, PUNCTUATION, Sequence, as_long, find_words, lower_words, range_hashes, text_slices

WINDOW = 13
#: Terms of a window whose lists are intersected.
RAREST = 3
#: Rarest terms that stand at most so many words from where the phrase has them make a proximity match.
NEARBY = 32
BLOCK_WORDS = 2_000_000

_WINDOWS = "item_id string, hash long, size int, terms array<long>"
_FOUND = StructType([
    StructField("n_words", LongType()), StructField("n_hit", LongType()),
    StructField("items", ArrayType(StringType())), StructField("near_items", ArrayType(StringType())),
])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["item_id"].to_pylist()
        for row, values, bounds in lower_words(batch["text"], PUNCTUATION):
            sequence = Sequence(values)
            for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                if end > start:
                    starts = np.arange(start, max(end - WINDOW, start) + 1)
                    ends = np.minimum(starts + WINDOW, end)
                    terms = [values[a:b].view(np.int64) for a, b in zip(starts, ends)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[row + i]] * len(starts), pa.string()), as_long(sequence.stretch(starts, ends)),
                         pa.array((ends - starts).astype(np.int32)), pa.array(terms, pa.list_(pa.int64()))],
                        ["item_id", "hash", "size", "terms"],
                    )


def _only(terms: np.ndarray, positions: bool):
    """Of each document, the given (sorted) terms: their positions, or how often a batch has them."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms), np.int64)
        for batch in batches:
            for row, values, bounds in lower_words(batch["text"], PUNCTUATION):
                place = np.minimum(np.searchsorted(terms, values), len(terms) - 1)
                at = np.flatnonzero(terms[place] == values)
                if not positions:
                    counts += np.bincount(place[at], minlength=len(terms))
                elif len(at):
                    owner = np.searchsorted(bounds, at, side="right") - 1
                    order = np.lexsort((at, place[at], owner))
                    at, owner = at[order], owner[order]
                    own = place[at]
                    new = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (owner[1:] != owner[:-1])))
                    lists = pa.ListArray.from_arrays(
                        pa.array(np.append(new, len(at)).astype(np.int32)), pa.array((at - bounds[owner]).astype(np.int32)))
                    ids = batch["doc_id"].take(pa.array(row + owner[new]))
                    yield pa.RecordBatch.from_arrays([as_long(terms[own[new]]), ids, lists], ["term", "doc_id", "positions"])
        if not positions:
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([as_long(terms[some]), pa.array(counts[some])], ["term", "times"])

    return post


@F.arrow_udf(BooleanType())
def _near(first: pa.Array, second: pa.Array, third: pa.Array) -> pa.Array:
    """Whether a place in ``first`` has one of each other list at most ``NEARBY`` words away; a null list asks for nothing."""
    apart = 1 << 33  # more than any two places of one document

    def places(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        return rows, rows * apart + lists.flatten().to_numpy(zero_copy_only=False)

    rows, own = places(first)
    near = np.ones(len(own), bool)
    for lists in (second, third):
        other = np.concatenate([[-apart], places(lists)[1], [(len(lists) + 1) * apart]])
        after = np.searchsorted(other, own)
        distance = np.minimum(other[after] - own, own - other[after - 1])
        near &= (distance <= NEARBY) | lists.is_null().to_numpy(zero_copy_only=False)[rows]
    return pa.array(np.bincount(rows[near], minlength=len(first)) > 0)


def _block_candidates(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Places where the windows of one block of items may start: ``doc_id``, ``start``, ``exact``, ``hash``, ``size``, ``items``."""
    pick = lambda rows: np.sort(np.array([row[0] for row in rows.distinct().collect()], np.int64).view(np.uint64))
    words = pick(windows.select(F.explode("terms")))
    if not len(words):
        return None
    counts = documents.select("text").mapInArrow(_only(words, False), "term long, times long")
    counts = counts.groupBy("term").agg(F.sum("times").alias("times"))

    terms = windows.select("hash", F.posexplode("terms").alias("place", "term"))
    # A term that the corpus lacks rules its window out, so it is left to the inner join to drop it.
    ranked = terms.join(counts, "term", "left").groupBy("hash").agg(
        F.slice(F.array_sort(F.collect_list(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "term", "place"))), 1, RAREST).alias("rarest")
    ).where("rarest[0].times > 0")
    windows = stored(windows.join(ranked, "hash").select("hash", "size", "items", "rarest"), "test-windows")
    indexed = pick(windows.select(F.explode("rarest.term")))
    if not len(indexed):
        return None
    index = stored(documents.mapInArrow(_only(indexed, True), "term long, doc_id long, positions array<int>"), "term-postings")

    def starts(i: int) -> DataFrame:
        return index.select(F.col("term").alias(f"term{i}"), "doc_id", F.col("positions").alias(f"list{i}"))

    found = windows.select("*", *[F.expr(f"get(rarest, {i}).term").alias(f"term{i}") for i in range(RAREST)])
    found = found.join(starts(0), "term0")
    for i in range(1, RAREST):  # a window of one or two words has fewer terms
        found = found.join(starts(i), ["doc_id", f"term{i}"], "left").where(f"term{i} is null or list{i} is not null")
    moved = [f"transform(list{i}, p -> p - rarest[{i}].place)" for i in range(RAREST)]
    exact = reduce(lambda a, i: f"if(term{i} is null, {a}, array_intersect({a}, {moved[i]}))", range(1, RAREST), moved[0])
    return found.select(
        "doc_id", "hash", "size", "items",
        F.expr(f"filter(array_distinct({exact}), p -> p >= 0)").alias("starts"),
        _near.asNondeterministic()(*map(F.expr, moved)).alias("near"),
    ).where("near or size(starts) > 0")


@F.arrow_udf(_FOUND)
def _confirm(text: pa.Array, candidates: pa.Array) -> pa.Array:
    """Words, words inside confirmed windows, items with confirmed windows, and items that are only near."""
    words, hits = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
    items, near = [[] for _ in range(len(text))], [[] for _ in range(len(text))]
    some = candidates.is_valid().to_numpy(zero_copy_only=False)
    for row, end, data, offsets in text_slices(text):
        data = LOWER[data]
        starts, ends, bounds = find_words(data, offsets, PUNCTUATION)
        words[row:end] = np.diff(bounds)
        for i in np.flatnonzero(some[row:end]):
            own = slice(bounds[i], bounds[i + 1])
            part = data[offsets[i] : offsets[i + 1]]
            sequence, size = Sequence(range_hashes(part, starts[own] - offsets[i], ends[own] - offsets[i])), bounds[i + 1] - bounds[i]
            inside, found, close = np.zeros(size + 1, np.int64), set(), set()
            for window in candidates[row + i].as_py():
                at = np.array(window["starts"], np.int64)
                at = at[at + window["size"] <= size]
                at = at[sequence.stretch(at, at + window["size"]).view(np.int64) == window["hash"]]
                np.add.at(inside, at, 1)
                np.add.at(inside, at + window["size"], -1)
                (found if len(at) else close).update(window["items"])
            hits[row + i] = np.count_nonzero(np.cumsum(inside)[:-1])
            items[row + i], near[row + i] = sorted(found), sorted(close - found)
    lists = pa.list_(pa.string())
    return pa.StructArray.from_arrays([pa.array(words), pa.array(hits), pa.array(items, lists), pa.array(near, lists)],
                                      ["n_words", "n_hit", "items", "near_items"])


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit`` (words inside a benchmark window), ``items`` and ``near_items``.

    Words are runs of letters and digits, lower-cased for A-Z. A window is
    ``WINDOW`` consecutive words of an item; an item of fewer words, but not
    none, is one window. ``items`` has the sorted ids (as text) of items with a
    window in the document, ``near_items`` those of items whose rarest terms
    stand close together there without the phrase. A null or empty text has no
    words and no matches. Repeated items are all reported. Columns that already
    have one of these names are replaced; all others pass through.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    windows = stored(items.mapInArrow(_windows, _WINDOWS), "item-windows")
    total = windows.agg(F.sum("size")).first()[0] or 0
    blocks = int(total // BLOCK_WORDS) + 1
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    distinct = windows.groupBy("hash").agg(F.first("size").alias("size"), F.first("terms").alias("terms"), F.collect_set("item_id").alias("items"))
    found = [_block_candidates(texts, distinct.where(f"pmod(hash, {blocks}) = {block}")) for block in range(blocks)]
    found = [rows for rows in found if rows is not None]
    if found:
        candidates = reduce(DataFrame.union, found).groupBy("doc_id").agg(
            F.collect_list(F.struct("starts", "hash", "size", "items")).alias("_candidates"))
        joined = documents.join(candidates, "doc_id", "left")
    else:
        joined = documents.withColumn("_candidates", F.lit(None).cast("array<struct<starts:array<int>,hash:bigint,size:int,items:array<string>>>"))
    joined = joined.withColumn("_found", _confirm.asNondeterministic()("text", "_candidates"))
    return joined.withColumns({name: F.col(f"_found.{name}") for name in _FOUND.names}).drop("_found", "_candidates")


def is_contaminated(share: int = 20) -> F.Column:
    """Whether at least one word in ``share`` lies inside a benchmark window."""
    return F.expr(f"n_hit > 0 and {share} * n_hit >= n_words")
