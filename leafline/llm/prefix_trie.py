"""The prefix tree of a table of conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns, from the empty one on; its members
are the conversations that begin with it. Conversations are sorted by their
turns, so the members of a node stand side by side: exactly where the common
prefixes of neighbours (LCPs) are at least as long as the node is deep.

A table of minima over 1, 2, 4, ... LCPs answers how far that holds. From any
prefix of any row it leads to the first and to the last member in a few halving
steps, on its own and without a walk through the tree. In sorted order the nodes
below a node stand side by side too, so all sums over them are differences of
running totals.

Equal conversations are one row with a count. The order is cut into ranges, one
for each task. A node that runs over a cut has a part in each range; what the
tasks are told about their neighbours is how many turns they share across the
cut, so every turn and leaf is counted once and the parts can simply be added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.llm.joins import join_groups
from leafline.llm.storage import stored
from leafline.session import checkpoint_root

#: About how many turns of distinct conversations one task holds.
TURNS = 1_000_000
#: Bytes of the digest that stands for a turn.
DIGEST = 16

_NODES = """conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,
    end_id long, path binary, parent_path binary"""


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``turns`` (digests of its turns in a row) and ``sizes`` (the bytes of their texts) for each conversation.

    Turns have ``conv_id``, ``turn``, ``role`` and ``text`` and are ordered by
    ``turn``, null first; of equal numbers the order is fixed but arbitrary. A
    null role or text is empty. Ids in ``conversations`` without turns are
    conversations too. Rows without ``conv_id`` are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    # Nulls are not collected, so a conversation may have no turns.
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.expr("unhex(array_join(transform(turns, t -> hex(t.digest)), ''))").alias("turns"), F.col("turns.size").alias("sizes"))


def _digests(turns: bytes) -> np.ndarray:
    return np.frombuffer(turns, np.uint64).reshape(-1, DIGEST // 8)


def _shared_turns(a: bytes, b: bytes) -> int:
    most = min(len(a), len(b)) // DIGEST
    differ = np.flatnonzero((_digests(a)[:most] != _digests(b)[:most]).any(axis=1))
    return int(differ[0]) if len(differ) else most


def _cuts(ordered: DataFrame) -> dict[bytes, tuple[int, int]]:
    """By the first row of each range: the turns it shares with the row before it, and the range's last row with the row after."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if len(batch):
                first, last = batch["turns"][0] if first is None else first, batch["turns"][len(batch) - 1]
        if first is not None:
            yield pa.RecordBatch.from_arrays([pa.array([row.as_py()], pa.binary()) for row in (first, last)], ["low", "high"])

    # Two rows for each task.
    ranges = sorted((bytes(r.low), bytes(r.high)) for r in ordered.select("turns").mapInArrow(ends, "low binary, high binary").collect())
    shared = [-1, *[_shared_turns(a[1], b[0]) for a, b in zip(ranges, ranges[1:])], -1]
    return {hashlib.md5(first).digest(): (shared[i], shared[i + 1]) for i, (first, _) in enumerate(ranges)}


class Minima:
    """The minimum of any stretch of an array, from tables of the minima over 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.tables = [values]
        while 2 << (len(self.tables) - 1) <= len(values):
            step, last = 1 << (len(self.tables) - 1), self.tables[-1]
            self.tables.append(np.minimum(last[:-step], last[step:]))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Minima over ``starts:ends``, none of them empty."""
        level = np.frexp(ends - starts)[1] - 1
        result = np.empty(len(starts), self.tables[0].dtype)
        for i, table in enumerate(self.tables):
            at = np.flatnonzero(level == i)
            result[at] = np.minimum(table[starts[at]], table[ends[at] - (1 << i)])
        return result

    def right(self, places: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The end of the longest stretch after each place, that place not included, whose values are at least ``least``."""
        ends = places + 1
        for i, table in reversed(list(enumerate(self.tables))):
            fits = np.flatnonzero(ends + (1 << i) <= len(self.tables[0]))
            fits = fits[table[ends[fits]] >= least[fits]]
            ends[fits] += 1 << i
        return ends

    def left(self, places: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The place before the longest stretch up to each place, that place included, whose values are at least ``least``."""
        starts = places.copy()
        for i, table in reversed(list(enumerate(self.tables))):
            fits = np.flatnonzero(starts - (1 << i) >= 0)
            fits = fits[table[starts[fits] - (1 << i) + 1] >= least[fits]]
            starts[fits] -= 1 << i
        return starts


def _neighbours_share(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each row but the first, how many first turns it shares with the row before."""
    shared = np.minimum(lengths[:-1], lengths[1:])
    pair = np.repeat(np.arange(len(shared)), shared)
    at = np.arange(len(pair)) - np.repeat(np.cumsum(shared) - shared, shared)
    differ = np.flatnonzero((turns[starts[pair] + at] != turns[starts[pair + 1] + at]).any(axis=1))
    pairs, first = np.unique(pair[differ], return_index=True)
    shared[pairs] = at[differ[first]]
    return shared


def _nodes(cuts: dict[bytes, tuple[int, int]]):
    """The nodes of one sorted range. Those that run over its ends have a ``path``, and so have the parents of others."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if len(batch)]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        n, ids, copies = len(rows), rows["conv_id"].to_numpy(), rows["copies"].to_numpy()
        keys = rows["turns"].to_pylist()
        before, after = cuts[hashlib.md5(keys[0]).digest()]
        turns = _digests(b"".join(keys))
        lengths = np.array([len(key) // DIGEST for key in keys])
        starts = np.cumsum(lengths) - lengths
        sizes = np.append(rows["sizes"].combine_chunks().flatten().to_numpy(), 0)

        # The root is counted as new in the first row, though it may have begun in an earlier range.
        shared = np.append(-1, _neighbours_share(turns, starts, lengths))
        lows = Minima(shared)
        first_node = np.append(0, np.cumsum(lengths - shared))
        row = np.repeat(np.arange(n), lengths - shared)
        depth = np.arange(len(row)) - first_node[row] + shared[row] + 1
        end = lows.right(row, depth)
        parent_row = lows.left(row, depth - 1)
        parent = first_node[parent_row] + depth - 2 - shared[parent_row]
        parent[0] = 0

        begins_here = (row > 0) | (depth > before)
        runs_over = ~begins_here | ((end == n) & (depth <= after))
        total = lambda values: np.append(0, np.cumsum(values))
        members = total(copies)[end] - total(copies)[row]
        is_leaf = np.append(shared[1:], after) < lengths
        children = np.bincount(parent[1:][begins_here[1:]], minlength=len(row))
        size = np.where(depth > 0, sizes[starts[row] + depth - 1], 0)
        saved = total(members * size - begins_here * size)
        least = Minima(ids).between(row, end)

        paths = np.full(len(row), None, object)
        for i in np.flatnonzero(runs_over):
            paths[i] = hashlib.md5(keys[row[i]][: depth[i] * DIGEST]).digest()
        top = depth == 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(least), pa.array(depth), pa.array(least[parent], mask=top | runs_over[parent]), pa.array(members), pa.array(children),
             pa.array(total(is_leaf)[end] - total(is_leaf)[row]), pa.array(saved[first_node[end]] - saved[:-1]),
             pa.array(ids[row], mask=depth < lengths[row]), pa.array(paths, pa.binary()), pa.array(np.where(top, None, paths[parent]), pa.binary())],
            ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "end_id", "path", "parent_path"],
        )

    return build


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """One row for each distinct prefix of the ``sequences`` that ``turn_sequences`` gives (stored, as they are read twice).

    * ``conv_id``: its smallest member; with ``depth``, its turns, this names the node
    * ``parent_conv_id``: that of the prefix with one turn less; null for the empty one
    * ``n_convs``, ``n_children``, ``n_leaves``: members, next nodes, and nodes without children at or below it
    * ``saved_tokens``: bytes of text saved at or below it if each node's last turn is kept once and not once a member
    * ``end_id``: the smallest conversation that ends here; null if all go on

    No conversations give no nodes.
    """
    checkpoint_root(sequences.sparkSession)
    distinct = sequences.groupBy("turns").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), F.first("sizes").alias("sizes"))
    distinct = stored(distinct, "distinct-conversations")
    tasks = (distinct.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0) // TURNS + 1
    ordered = distinct.repartitionByRange(tasks, "turns").sortWithinPartitions("turns").checkpoint()
    parts = stored(ordered.mapInArrow(_nodes(_cuts(ordered)), _NODES), "nodes")

    over = parts.where("path is not null").groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("end_id").alias("end_id"), F.first("parent_path").alias("parent_path"))
    over = stored(over, "nodes-over-cuts")
    nodes = parts.where("path is null").unionByName(over)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "end_id"]
    parents = over.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("found"), "n_children")
    below = join_groups(nodes.where("parent_path is not null").withColumnRenamed("n_children", "own_children"), parents, ["parent_path"], "n_children")
    below = below.drop("n_children").withColumnRenamed("own_children", "n_children").withColumn("parent_conv_id", F.col("found"))
    return nodes.where("parent_path is null").select(*columns).union(below.select(*columns))


def end_digests(sequences: DataFrame) -> DataFrame:
    """``end_id`` and ``ends_sha256`` for each distinct conversation: the smallest id with these turns, and the SHA-256 of all of them.

    The ids are in ascending order, as text joined by commas. They are put together in blocks of
    neighbouring ids first, so that the one task that a digest needs reads few rows.
    """
    block = F.expr("conv_id div 4096")
    rows = sequences.select(F.md5("turns").alias("path"), "conv_id")
    blocks = rows.groupBy("path", block.alias("block")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    blocks = blocks.select("path", "block", F.col("ids")[0].alias("first"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, least, state = None, None, None
        for batch in batches:
            done = []
            for new, first, ids in zip(batch["path"].to_pylist(), batch["first"].to_pylist(), batch["ids"].to_pylist()):
                if new == path:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((least, state.hexdigest()))
                path, least, state = new, first, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["end_id", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([least]), pa.array([state.hexdigest()])], ["end_id", "ends_sha256"])

    return blocks.repartition("path").sortWithinPartitions("path", "block").mapInArrow(digest, "end_id long, ends_sha256 string")
