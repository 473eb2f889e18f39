"""Joins that shuffle few rows: with groups of very different sizes, and with a small part of all documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than one in this many rows is large, so there are fewer large groups than this.
MOST_LARGE = 1000
#: Bits of the map that finds the rows of a set of documents; it is sent to every task, at most 6 MB.
MAP_BITS = 1 << 24


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` with the columns of their group, for the rows that have one.

    ``groups`` has unique ``keys``, none of them null, and in column ``size``
    how many of the rows each group holds. The few large groups are sent to
    every task, so their rows stay where they are; only rows of small groups
    are shuffled by key. Both tables are read twice and should be stored.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.broadcast(groups.where(F.col(size) * MOST_LARGE > total))
    small = groups.where(F.col(size) * MOST_LARGE <= total)
    return rows.join(large, keys).unionByName(rows.join(large, keys, "left_anti").join(small, keys))


def with_mark(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``rows`` with a column ``marked``: true for each ``key`` in ``ids`` and for few others, by a bit map of fixed size."""
    slot = F.pmod(F.xxhash64(key), F.lit(MAP_BITS))
    marks = ids.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("mask"))
    marked = rows.withColumn("slot", slot).join(F.broadcast(marks), F.expr("slot div 64 = word"), "left")
    return marked.withColumn("marked", F.expr("coalesce(getbit(mask, cast(slot % 64 as int)), 0) = 1")).drop("slot", "word", "mask")


def members(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``rows`` with the columns of ``ids``, for each ``key`` in ``ids``; most others are dropped before the shuffle."""
    # The ids may grow with the corpus, so they are never sent to every task.
    return with_mark(rows, ids, key).where("marked").drop("marked").join(ids.hint("merge"), key)


def without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``doc_id`` is not in ``ids``; most of them are not shuffled."""
    marked = with_mark(rows, ids)
    return marked.where("not marked").union(marked.where("marked").join(ids.hint("merge"), "doc_id", "left_anti")).drop("marked")
