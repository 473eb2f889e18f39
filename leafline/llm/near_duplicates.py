"""Near-duplicate documents by shingle sets: a MinHash forest, then an exact join.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; groups are the connected components of the links.

* Documents with equal sets are collapsed to the one with the smallest id, so
  any number of copies costs a count.
* A MinHash forest then links each document with a close one: every tree is a
  sorted order of signatures, in which each document is compared with the next
  few by a sketch of one bit for each hash. This gathers large groups at about
  one comparison for each member. It may miss links.
* An exact join finds all links between the groups so far. The shingles of every
  set are put in one order, rare ones first. Two similar sets share a shingle so
  early in it that the rest can still reach the threshold, so only documents that
  meet there are compared. Shingles of a common template come last, and
  documents that have only those in common never meet.
* Each set also has parity bits: every shingle flips one. Two sets differ in at
  least as many shingles as in bits, so this dismisses no pair that is similar.
  For large sets, whose bits say little, counts of shingles by hash bucket do
  the same. What is left is confirmed on the whole sets.

The forest is sorted by range with the document id as the last key, so a crowded
region is spread over tasks; rows at the seams between tasks are compared in a
small step of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafline.llm.components import connected_components
from leafline.llm.joins import members, without
from leafline.llm.storage import stored
from leafline.llm.text import WHITE_SPACE, Sequence, as_long, lower_words

TREES = 16
DEPTH = 6
#: Neighbours with a shorter common prefix are not candidates.
LEAST_DEPTH = 2
#: How many of the next documents in a sorted order each document is compared with.
REACH = 8
#: Of the sketch bits of two documents with similarity 0.8, nine in ten agree (standard deviation 3%).
LEAST_AGREEMENT = 0.74
#: Parity bits of a set, a multiple of 64.
PARITY_BITS = 1024
#: Buckets of a set have at least this many shingles on average, and less than twice as many.
IN_BUCKET = 8
#: About how many documents tell which shingles are common, and how many of those are sent to every task.
COUNTED = 1 << 14
MOST_COMMON = 1 << 19

_HASHES = TREES * DEPTH
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, _HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = np.random.default_rng(13).integers(0, 1 << 63, _HASHES, dtype=np.uint64)

_SIGNATURES = "doc_id long, size long, sum long, xor long, trees array<binary>, sketch binary, parity array<long>, rarest array<long>"
_PAIRS = "a long, b long, agreement int, tree int, key binary, doc_id long, sketch binary"


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first_row, hashes, bounds)`` by slice: the distinct shingles of each text, sorted.

    A shingle is ``words`` consecutive lower-cased words; a text of fewer words, but not none, is one shingle.
    """
    for row, values, bounds in lower_words(column, WHITE_SPACE):
        sequence, sets = Sequence(values), []
        for start, end in zip(bounds[:-1], bounds[1:]):
            starts = np.arange(start, max(end - words, start) + 1) if end > start else np.zeros(0, int)
            sets.append(np.unique(sequence.stretch(starts, np.minimum(starts + words, end))))
        sizes = np.array([len(own) for own in sets])
        yield row, np.concatenate(sets), np.append(0, np.cumsum(sizes))


def _parity(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The parity bits of consecutive sets, none of them empty, as lists of 64-bit integers."""
    bits = np.repeat(np.arange(len(sizes)), sizes) * PARITY_BITS + (values >> np.uint64(20)).astype(np.int64) % PARITY_BITS
    bits.sort()
    word = bits >> 6
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
    words = np.zeros(len(sizes) * PARITY_BITS // 64, np.uint64)
    words[word[first]] = np.bitwise_xor.reduceat(np.uint64(1) << (bits & 63).astype(np.uint64), first)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * (PARITY_BITS // 64)), as_long(words))


def _common_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several documents have, sorted, and how many of a sample have them.

    They only set the order in which shingles are looked at: any order finds the same links, this one with few comparisons.
    """

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, values, _ in shingle_sets(batch["text"], words):
                yield pa.RecordBatch.from_arrays([as_long(values)], ["shingle"])

    parts = texts.count() // COUNTED + 1
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0).select("text")
    counts = sample.mapInArrow(shingle, "shingle long").groupBy("shingle").count().where("count > 1")
    found = counts.orderBy(F.desc("count"), "shingle").limit(MOST_COMMON).toArrow()
    shingles, times = found["shingle"].to_numpy().view(np.uint64), found["count"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], times[order]


def _rarest(values: np.ndarray, bounds: np.ndarray, common: tuple[np.ndarray, np.ndarray], percent: int) -> pa.Array:
    """Of each sorted set the first shingles, rare ones first: as many as may come before one that it shares with a similar set."""
    sizes = np.diff(bounds)
    shingles, times = common
    weight = np.zeros(len(values), np.int64)
    if len(shingles):
        place = np.minimum(np.searchsorted(shingles, values), len(shingles) - 1)
        weight = np.where(shingles[place] == values, times[place], 0)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(owner << 32 | weight, kind="stable")
    taken = np.minimum(sizes * (100 - percent) // 100 + 1, sizes)
    first = np.arange(len(values)) - bounds[owner] < taken[owner]
    # Six bytes are enough to meet; the few that meet by chance are dismissed later.
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(taken)).astype(np.int32)), as_long(values[order[first]] >> np.uint64(16)))


def _signatures(words: int, percent: int, common: tuple[np.ndarray, np.ndarray]):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for row, values, bounds in shingle_sets(batch["text"], words):
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                if not len(full):
                    continue
                starts = bounds[:-1][full]
                rarest = _rarest(values, np.append(starts, bounds[-1]), common, percent)
                lows = np.empty((len(full), _HASHES), np.uint64)
                for i in range(_HASHES):
                    lows[:, i] = np.minimum.reduceat(values * _FACTORS[i] + _SHIFTS[i], starts)
                keys = (lows >> np.uint64(48)).astype(">u2").reshape(len(full), TREES, DEPTH)
                # The low bits of a minimum are as good as random, and equal where the minima are equal.
                bits = np.packbits((lows >> np.uint64(7) & np.uint64(1)).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row + full]), pa.array(sizes[full].astype(np.int64)),
                     as_long(np.add.reduceat(values, starts)), as_long(np.bitwise_xor.reduceat(values, starts)),
                     pa.array([[key.tobytes() for key in trees] for trees in keys], pa.list_(pa.binary())),
                     pa.array([b.tobytes() for b in bits], pa.binary()), _parity(values, sizes[full]), rarest],
                    ["doc_id", "size", "sum", "xor", "trees", "sketch", "parity", "rarest"],
                )

    return sign


def _fixed(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), width)


def _neighbours(seams: bool):
    """Candidate pairs among rows sorted by tree and signature: each row with the most similar of those shortly before it.

    With ``seams`` the rows at both ends of the task are returned too.
    """
    reach = 2 * REACH if seams else REACH

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, ahead = None, REACH
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            new = rows.num_rows
            if seams and ahead and new:
                yield _seam_rows(rows.slice(0, ahead))
                ahead = max(0, ahead - new)
            rows = pa.concat_tables([last, rows]).combine_chunks() if last is not None else rows.combine_chunks()
            old, n = rows.num_rows - new, rows.num_rows
            if not n:
                continue
            tree, ids = rows["tree"].to_numpy(), rows["doc_id"].to_numpy()
            best, partner = np.zeros(n, np.int32), np.zeros(n, np.int64)
            keys = _fixed(rows["key"], 2 * DEPTH)[:, : 2 * LEAST_DEPTH]
            sketches = _fixed(rows["sketch"], _HASHES // 8)
            for step in range(1, min(reach, n - 1) + 1):
                i = np.arange(max(0, old - step), n - step)
                i = i[(tree[i] == tree[i + step]) & (keys[i] == keys[i + step]).all(axis=1)]
                agreement = _HASHES - np.bitwise_count(sketches[i] ^ sketches[i + step]).sum(axis=1, dtype=np.int32)
                i, agreement = i[agreement >= LEAST_AGREEMENT * _HASHES], agreement[agreement >= LEAST_AGREEMENT * _HASHES]
                better = agreement > best[i + step]
                best[i[better] + step], partner[i[better] + step] = agreement[better], ids[i[better]]
            if best.any():
                yield _pairs(partner[best > 0], ids[best > 0], best[best > 0])
            last = rows.slice(max(0, n - reach))
        if seams and last is not None:
            yield _seam_rows(last.slice(max(0, last.num_rows - REACH)))

    return compare


_PAIR_TYPES = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("agreement", pa.int32()), ("tree", pa.int32()),
                         ("key", pa.binary()), ("doc_id", pa.int64()), ("sketch", pa.binary())])


def _pairs(a: np.ndarray, b: np.ndarray, agreement: np.ndarray) -> pa.RecordBatch:
    return _as_pairs(pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b), "agreement": agreement.astype(np.int32)}))


def _as_pairs(rows: pa.Table) -> pa.RecordBatch:
    """A batch with every column of the candidates table; those that ``rows`` lacks are null."""
    columns = [rows[f.name].combine_chunks().cast(f.type) if f.name in rows.column_names else pa.nulls(rows.num_rows, f.type)
               for f in _PAIR_TYPES]
    columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
    return pa.RecordBatch.from_arrays(columns, schema=_PAIR_TYPES)


def _seam_rows(rows: pa.Table) -> pa.RecordBatch:
    return _as_pairs(rows.select(["tree", "key", "doc_id", "sketch"]))


def _close_pairs(distinct: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of documents that stand close in some sorted order and have similar sketches."""
    order, columns = ["tree", "key", "doc_id"], ["tree", "key", "doc_id", "sketch"]
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = distinct.select("doc_id", "sketch", F.posexplode("trees").alias("tree", "key")).select(*columns)
    found = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(_neighbours(True), _PAIRS)
    found = stored(found, "neighbours")
    # A few rows for each task, so one task can compare all seams.
    seams = found.where("key is not null").select(*columns).repartition(1).sortWithinPartitions(*order)
    pairs = found.where("key is null").union(seams.mapInArrow(_neighbours(False), _PAIRS))
    return pairs.groupBy("a", "b").agg(F.max("agreement").alias("agreement"))


def _meeting_pairs(distinct: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a < b`` of documents of different groups, with every pair among them that is similar enough.

    Of two sets that share no shingle before places ``i`` and ``j``, at most the shorter rest is common.
    """
    rows = distinct.select("doc_id", "group", "size", F.posexplode("rarest").alias("place", "shingle"))
    rows = rows.select("shingle", "doc_id", "group", "size", (F.col("size") - F.col("place")).alias("rest"))
    # The smaller set of a pair meets the larger one earlier than the larger one may meet it.
    rows = rows.withColumn("early", F.expr(f"{100 + percent} * rest >= {2 * percent} * size"))
    # A window gives each row what all rows of its shingle have in one shuffle, and spills where there are many.
    same = Window.partitionBy("shingle")
    rows = rows.withColumns({"least": F.min("group").over(same), "most": F.max("group").over(same), "met": F.max("early").over(same)})
    rows = stored(rows.where("least <> most and met").drop("most", "met"), "shared-shingles")

    def met(smaller: str, larger: str) -> DataFrame:
        return rows.where(smaller).alias("x").join(rows.where(larger).alias("y"), F.expr(f"""
            x.shingle = y.shingle and x.group <> y.group and struct(x.size, x.doc_id) < struct(y.size, y.doc_id)
            and {100 + percent} * least(x.rest, y.rest) >= {percent} * (x.size + y.size)""")).select(
            F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))

    # One group of each shingle is never joined with itself, so the members of a large group don't meet each other.
    return met("early and group <> least", "true").union(met("early and group = least", "group <> least")).distinct()


def bucket_counts(values: np.ndarray) -> np.ndarray:
    """How many shingles of a set fall into each of a power of two of hash buckets; halving the buckets adds up neighbours."""
    bits = max(0, (len(values) // IN_BUCKET).bit_length() - 1)
    return np.bincount((values >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(values), int), minlength=1 << bits).astype(np.uint16)


def least_difference(a: np.ndarray, b: np.ndarray) -> int:
    """A lower bound of the number of shingles that only one of two sets has, by their bucket counts."""
    a, b = (counts.reshape(min(len(a), len(b)), -1).sum(axis=1, dtype=np.int64) for counts in (a, b))
    return int(np.abs(a - b).sum())


def _sets(words: int):
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, values, bounds in shingle_sets(batch["text"], words):
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), as_long(values))
                counts = [bucket_counts(values[start:end]).tobytes() for start, end in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(lists)), lists, pa.array(counts, pa.binary())], ["doc_id", "shingles", "counts"])

    return shingle


def _similar_counts(percent: int):
    """Drop the pairs whose bucket counts differ by more than similar sets may."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [np.frombuffer(counts.as_buffer(), np.uint16) for name in ("a_counts", "b_counts") for counts in batch[name]]
            pairs = zip(columns[: len(batch)], columns[len(batch) :], batch["sizes"].to_pylist())
            kept = [(100 + percent) * least_difference(a, b) <= (100 - percent) * sizes for a, b, sizes in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return compare


def _members(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``rows`` whose ``doc_id`` is in one of the pairs; most others are dropped before the shuffle."""
    return members(rows, pairs.select(F.col("a").alias("doc_id")).distinct().union(pairs.select("b").distinct()).distinct())


def _linked(pairs: DataFrame, distinct: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    pairs = stored(pairs.select("a", "b"), "near-pairs")
    parities = _members(pairs, distinct.select("doc_id", "size", "parity"))
    of = lambda side: parities.select(F.col("doc_id").alias(side), F.col("size").alias(f"{side}_size"), F.col("parity").alias(f"{side}_parity"))
    differing = F.expr("aggregate(zip_with(a_parity, b_parity, (x, y) -> bit_count(x ^ y)), 0, (n, bits) -> n + bits)")
    pairs = pairs.join(of("a"), "a").join(of("b"), "b").withColumn("differing", F.greatest(differing, F.abs(F.expr("a_size - b_size"))))
    pairs = stored(pairs.where(f"{100 + percent} * differing <= {100 - percent} * (a_size + b_size)").select("a", "b"), "near-pairs")

    sets = stored(_members(pairs, texts).select("doc_id", "text").mapInArrow(_sets(words), "doc_id long, shingles array<long>, counts binary"), "near-sets")
    of = lambda side: sets.select(F.col("doc_id").alias(side), F.size("shingles").alias(f"{side}_size"), F.col("counts").alias(f"{side}_counts"))
    counted = pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "a_counts", "b_counts", F.expr("a_size + b_size").alias("sizes"))
    pairs = stored(counted.mapInArrow(_similar_counts(percent), "a long, b long"), "near-pairs")

    of = lambda side: sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"{side}_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    links = (
        pairs.join(of("a"), "a").join(of("b"), "b")
        .select("a", "b", common.alias("common"), (F.size("a_set") + F.size("b_set")).alias("sizes"))
        .where(f"100 * common >= {percent} * (sizes - common)")
        .select("a", "b")
    )
    return stored(links, "near-links")


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of the document's group, for every document.

    Documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``percent`` / 100. Texts that are null,
    empty or without words have no shingles and are linked with nothing. Ids
    must be unique; a repeated id gives a row for each time it occurs, and a
    null id a row that is its own group with a null ``component_id``.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ids = texts.select("doc_id")
    texts = texts.where("doc_id is not null")
    signed = stored(texts.mapInArrow(_signatures(words, percent, _common_shingles(texts, words)), _SIGNATURES), "signatures")
    same = ["size", "sum", "xor"]
    distinct = stored(signed.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1"), "copies")
    again = stored(signed.select("doc_id", *same).join(distinct, same).where("doc_id <> first").select("doc_id"), "later-copies")
    first = without(signed, again).drop("sum", "xor")
    closest = _close_pairs(first).groupBy("b").agg(F.max(F.struct("agreement", (-F.col("a")).alias("a"))).alias("best"))
    links = _linked(closest.select((-F.col("best.a")).alias("a"), "b"), first, texts, words, percent)
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    apart = first.join(groups, "doc_id", "left").withColumn("group", F.coalesce("component", "doc_id"))
    groups = connected_components(links.union(_linked(_meeting_pairs(apart, percent), first, texts, words, percent)))

    rows = signed.select("doc_id", *same).join(distinct.drop("copies"), same, "left").withColumn("first", F.coalesce("first", "doc_id"))
    grouped = rows.join(groups, F.col("first") == F.col("node"), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")
    )
    # Documents without shingles were not signed.
    grouped = grouped.dropDuplicates(["doc_id"])
    return ids.join(grouped, "doc_id", "left").select(
        "doc_id", F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with only the smallest id of each near-duplicate group. Columns are unchanged."""
    gone = near_duplicate_groups(documents, words, percent).where("component_id <> doc_id").select("doc_id")
    return documents.join(gone, "doc_id", "left_anti").select(*documents.columns)
