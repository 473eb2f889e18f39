"""Removal of lines that repeat an earlier line, word for word or up to one changed word.

Lines are compared by their words, lower-cased; in scripts that put no spaces
between words, each character counts as one. A line goes when the same words
stand in an earlier line, however few they are; blank lines always stay. A line
also goes when an earlier line differs from it by one word inserted, deleted or
replaced and the longer of the two has ``MIN_WORDS_NEAR`` words or more. Earlier
means a smaller document id, or a smaller line number in the same document.

Near copies are found by a deletion-neighbourhood join: a line emits the hash
of itself with each single word left out, equal hashes meet, and the edit
distance is then checked on the words. Two steps keep this small:

* equal lines are collapsed to their first occurrence before anything else;
* two lines within one edit share their first or their second half, so only
  lines that share a half with a different line emit their variants.

In a group of lines with equal keys every line is compared with the earliest
only, through an aggregate and a join, so a line that a third of all documents
carry costs no pairs and no single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from leafline.llm.joins import members, with_mark
from leafline.llm.storage import stored
from leafline.llm.text import LOWER, WHITE_SPACE, Sequence, as_long, byte_table, find_words, mix, range_hashes, text_slices

MIN_WORDS_NEAR = 10
#: First bytes of characters in scripts without spaces: Thai and Lao, Khmer and Burmese, Chinese, Japanese and Korean.
UNSPACED = byte_table((0xE0, 0xE1), (0xE3, 0xED))

_LINES = "doc_id long, line int, hash long, halves array<long>"
_VARIANTS = "hash long, doc_id long, line int, words array<long>, replaced array<long>, dropped array<long>"


def _units(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words with every character of an unspaced script cut off as a word of its own."""
    single = np.flatnonzero(UNSPACED[data])
    if not len(single):
        return starts, ends
    cuts = np.concatenate([starts, ends, single, single + 3])
    cuts = np.unique(cuts)
    # Between two cuts lies a part of a word, or a gap between words.
    word = np.searchsorted(starts, cuts[:-1], side="right") - 1
    inside = cuts[:-1] < ends[word]
    return cuts[:-1][inside], cuts[1:][inside]


def _line_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word values of a slice, then for each line: its row, its number in the row, and where its words begin and end."""
    breaks = np.flatnonzero(data == 10)
    texts = np.arange(len(offsets) - 1)
    owner = np.searchsorted(offsets, breaks, side="right") - 1
    rows = np.concatenate([texts, owner])
    order = np.argsort(rows, kind="stable")
    rows, begins = rows[order], np.concatenate([offsets[:-1], breaks + 1])[order]
    numbers = np.arange(len(rows)) - np.searchsorted(rows, texts)[rows]
    data = LOWER[data]
    starts, ends, _ = find_words(data, offsets, WHITE_SPACE)
    starts, ends = _units(data, starts, ends)
    from_word = np.searchsorted(starts, begins)
    to_word = np.append(from_word[1:], len(starts))
    return range_hashes(data, starts, ends), rows, numbers, from_word, to_word


def _ragged(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), as_long(values))


def _find_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for row, _, data, offsets in text_slices(batch["text"]):
            values, rows, numbers, start, end = _line_words(data, offsets)
            filled = end > start
            rows, numbers, start, end = rows[filled], numbers[filled], start[filled], end[filled]
            words, size = Sequence(values), end - start
            halves = []
            for taken in (size, size - 1):
                middle = taken // 2
                halves.append(mix(words.stretch(start, start + middle) + taken.astype(np.uint64)))
                halves.append(mix(words.stretch(end - (taken - middle), end) - taken.astype(np.uint64)))
            near = size >= MIN_WORDS_NEAR - 1
            keys = np.stack(halves, axis=1)[near].ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row + rows]), pa.array(numbers.astype(np.int32)), as_long(words.stretch(start, end)), _ragged(keys, near * 4)],
                ["doc_id", "line", "hash", "halves"],
            )


def _find_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the wanted lines of each document: their words, and their hashes with each word replaced or dropped."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        wanted = batch["lines"]
        for row, end_row, data, offsets in text_slices(batch["text"]):
            values, rows, numbers, start, end = _line_words(data, offsets)
            first = np.searchsorted(rows, np.arange(end_row - row))
            picked = np.concatenate([first[i] + np.array(wanted[row + i].as_py(), int) for i in range(end_row - row)])
            rows, numbers, start, end = rows[picked], numbers[picked], start[picked], end[picked]
            words, size = Sequence(values), end - start
            line = np.repeat(np.arange(len(size)), size)
            place = np.arange(len(line)) - np.repeat(np.cumsum(size) - size, size)
            at = start[line] + place
            dropped = words.without(start[line], end[line], at)
            # A shorter line can only be what is left of a long enough one.
            varied = size >= MIN_WORDS_NEAR
            of_varied, sizes = varied[line], size * varied
            yield pa.RecordBatch.from_arrays(
                [as_long(words.stretch(start, end)), pa.array(ids[row + rows]), pa.array(numbers.astype(np.int32)),
                 _ragged(values[at], size), _ragged(mix(dropped + place.astype(np.uint64) + np.uint64(1))[of_varied], sizes), _ragged(dropped[of_varied], sizes)],
                ["hash", "doc_id", "line", "words", "replaced", "dropped"],
            )


@F.arrow_udf(BooleanType())
def _within_one_edit(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two word arrays differ by at most one word: what their common start and end leave over is one word or none."""
    found = []
    for x, y in zip(a, b):
        x, y = (v.values.to_numpy(zero_copy_only=False) for v in (x, y))
        short = min(len(x), len(y))
        apart = x[:short] != y[:short]
        start = int(apart.argmax()) if apart.any() else short
        apart = (x[len(x) - short :] != y[len(y) - short :])[::-1]
        end = int(apart.argmax()) if apart.any() else short
        found.append(max(len(x), len(y)) - start - end <= 1)
    return pa.array(found, pa.bool_())


def _near_lines(documents: DataFrame, lines: DataFrame, first: DataFrame) -> DataFrame:
    """Hashes of lines that lie within one edit of an earlier, different line."""
    halves = lines.select("hash", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a <> b").select("half")
    # Few halves are shared, so most lines are left out before they are shuffled.
    candidates = members(halves, stored(shared, "shared-halves"), "half").select("hash").distinct()
    places = first.join(candidates, "hash").groupBy("first.doc_id").agg(F.collect_set("first.line").alias("lines"))
    places = stored(places, "line-places")
    variants = stored(members(documents, places).select("doc_id", "text", "lines").mapInArrow(_find_variants, _VARIANTS), "line-variants")

    own = F.struct("doc_id", "line", "hash").alias("own")
    replaced = variants.select(own, F.explode("replaced").alias("key"))
    earliest = replaced.groupBy("key").agg(F.min("own").alias("early"), F.max("own").alias("late")).where("early <> late").select("key", "early")
    by_replacing = replaced.join(earliest, "key").where("early < own").select(F.col("own").alias("late"), "early")
    dropped = variants.select(own, F.explode("dropped").alias("key"))
    shorter = variants.select(F.col("hash").alias("key"), F.struct("doc_id", "line", "hash").alias("other"))
    by_dropping = dropped.join(shorter, "key").select(F.greatest("own", "other").alias("late"), F.least("own", "other").alias("early"))

    # One partner is enough: all that share a key are one edit apart, so the earliest serves.
    pairs = by_replacing.union(by_dropping).groupBy("late.hash").agg(F.min("early").alias("early"))
    pairs = pairs.select("hash", F.col("early.hash").alias("early"))
    words = variants.select("hash", "words")
    return (
        pairs.join(words, "hash")
        .join(words.select(F.col("hash").alias("early"), F.col("words").alias("early_words")), "early")
        .where(_within_one_edit("words", "early_words"))
        .select("hash")
        .distinct()
    )


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``lines``, the numbers (from 0) of the lines that repeat an earlier one; documents without any are left out."""
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    lines = stored(documents.mapInArrow(_find_lines, _LINES), "lines")
    first = lines.groupBy("hash").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("times"))
    near = _near_lines(documents, lines, first).withColumn("near", F.lit(True))
    repeated = stored(first.join(near, "hash", "left").where("times > 1 or near").select("hash", "first", "near"), "repeated-hashes")
    return (
        members(lines.select("doc_id", "line", "hash"), repeated, "hash")
        .where("near or struct(doc_id, line) <> first")
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("lines"))
    )


@F.arrow_udf(StringType())
def _without_lines(text: pa.Array, lines: pa.Array) -> pa.Array:
    kept = []
    for whole, gone in zip(text, lines):
        if gone.is_valid and whole.is_valid:
            gone = set(gone.as_py())
            kept.append("\n".join(line for i, line in enumerate(whole.as_py().split("\n")) if i not in gone))
        else:
            kept.append(whole.as_py())
    return pa.array(kept, pa.string())


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and ``lines_removed``, their number.

    Every row stays, also one whose lines are all gone (its text is then
    empty). Null and empty texts are unchanged. Rows without ``doc_id`` are
    neither compared nor changed; rows that share a ``doc_id`` count as one
    document given twice. Other columns pass through; one named
    ``lines_removed`` is replaced.
    """
    gone = stored(repeated_lines(documents).withColumnRenamed("lines", "_gone_lines"), "repeated-lines")
    removed = F.coalesce(F.size("_gone_lines"), F.lit(0))
    rows = with_mark(documents.drop("lines_removed"), gone)
    unchanged = rows.where("not marked").drop("marked").withColumn("lines_removed", F.lit(0))
    cleaned = rows.where("marked").drop("marked").join(gone, "doc_id", "left").withColumn("text", _without_lines("text", "_gone_lines"))
    return unchanged.unionByName(cleaned.withColumn("lines_removed", removed).drop("_gone_lines"))
