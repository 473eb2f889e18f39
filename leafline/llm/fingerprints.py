"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Each document gets one 64-bit fingerprint: a bit is set if most of the hashes
of its shingles have it. Documents whose fingerprints differ in at most
``most`` bits are linked, and groups are the connected components.

The bits are seen as a ring of segments. If two fingerprints differ in at most
``most`` bits, then from some segment on, the differences added up over the
next 1, 2, 3, ... segments never exceed their share of ``most``: otherwise
stretches above their share would cover the ring. At first that share is below
one bit, so these segments are equal, which makes them a key to join on. Pairs
that meet are dropped as soon as a longer chain exceeds its share, and only the
rest have all their bits counted.

Fingerprints crowd together where many documents are near copies of one text.
There, comparing all pairs of a key would be too much. Instead each fingerprint
is listed under every value that it becomes by flipping half of ``most`` bits.
Two fingerprints share such a value exactly if they are close enough, and no
value has more than a few dozen of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.llm.components import connected_components
from leafline.llm.joins import join_groups
from leafline.llm.storage import stored

BITS = 64
#: Segments of the ring.
SEGMENTS = 8
#: A key with more fingerprints than this is crowded.
CROWD = 64
#: Texts are cut into words in blocks of about this many bytes.
BLOCK = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_hash = partial(xxhash.xxh64_intdigest, seed=42)


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(text):
        gap = _SPACE.search(text, start + BLOCK)
        end = gap.start() if gap else len(text)
        yield text[start:end].split()
        start = end


def _shingle_blocks(text: bytes, size: int) -> Iterator[list[bytes]]:
    """All runs of ``size`` words, joined by spaces; a text of fewer words, but not none, is one run."""
    carried, found = [], False
    for block in _word_blocks(text):
        words = carried + block
        if len(words) >= size:
            found = True
            yield list(map(b" ".join, zip(*[words[i:] for i in range(size)])))
            carried = words[len(words) - size + 1 :]
        else:
            carried = words
    if carried and not found:
        yield [b" ".join(carried)]


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit integer; zero without words."""
    counts, total = np.zeros(BITS, np.int64), 0
    for shingles in _shingle_blocks((text or "").encode().lower(), words):
        hashes = np.fromiter(map(_hash, shingles), ">u8", len(shingles))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, BITS // 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(shingles)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), signed=True)


def with_fingerprint(documents: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) for every document, by its runs of ``words`` lower-cased words, repeats included.

    A text of fewer words is one run; null, empty and blank texts have fingerprint zero.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, "doc_id long, fingerprint long")


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _first_bits(count: int) -> int:
    """A mask of the ``count`` highest bits."""
    return _signed(((1 << count) - 1) << (BITS - count))


def _within_shares(most: int) -> Column:
    """Whether the differences of two rings stay within their share of ``most`` over every chain from the first segment on."""
    width = BITS // SEGMENTS
    shares = {length * most // SEGMENTS: length for length in range(1, SEGMENTS + 1)}  # the longest chain of each share
    kept = [F.expr(f"bit_count((x.ring ^ y.ring) & {_first_bits(length * width)}L) <= {share}") for share, length in shares.items()]
    result = kept[0]
    for condition in kept[1:]:
        result = result & condition
    return result


def _crowded_links(rows: DataFrame, free_bits: int, most: int) -> DataFrame:
    """Links that join all close fingerprints among ``rows``, which agree in all but the last ``free_bits`` of their rings."""
    near, far = most // 2, most - most // 2
    flips = [(sum(1 << bit for bit in bits), count <= near) for count in range(far + 1) for bits in combinations(range(free_bits), count)]
    masks = F.array(*[F.struct(F.lit(mask).cast("long").alias("mask"), F.lit(close).alias("near")) for mask, close in flips])
    values = rows.select("start", "ring", "fingerprint", F.explode(masks).alias("flip"))
    # Whoever reaches a value by the smaller half of the flips is close enough to all others there.
    shared = values.groupBy("start", F.expr("ring ^ flip.mask").alias("value")).agg(
        F.min(F.when(F.col("flip.near"), F.col("fingerprint"))).alias("a"), F.collect_list("fingerprint").alias("members"))
    return shared.where("a is not null and size(members) > 1").select("a", F.explode("members").alias("b")).where("a <> b")


def close_fingerprints(fingerprints: DataFrame, most: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``fingerprints`` that differ in at most ``most`` bits (fewer than ``SEGMENTS``).

    Every close pair is linked, directly or, where fingerprints are crowded, over others that are close to both.
    """
    if not 0 < most < SEGMENTS:
        raise ValueError(f"most must be between 1 and {SEGMENTS - 1}")
    width = BITS // SEGMENTS
    equal = (SEGMENTS - 1) // most * width  # the segments whose share is below one bit
    turned = [F.expr(f"shiftleft(fingerprint, {i * width}) | shiftrightunsigned(fingerprint, {BITS - i * width})") for i in range(SEGMENTS)]
    rings = fingerprints.select("fingerprint", F.posexplode(F.array(*turned)).alias("start", "ring"))
    rings = stored(rings.withColumn("chain", F.expr(f"shiftrightunsigned(ring, {BITS - equal})")), "rings")
    keys = ["start", "chain"]
    shared = stored(rings.groupBy(*keys).agg(F.count("*").alias("held")).where("held > 1"), "shared-chains")
    met = stored(join_groups(rings, shared, keys, "held"), "chained")

    few = met.where(f"held <= {CROWD}")
    pairs = few.alias("x").join(few.alias("y"), keys).where("x.fingerprint < y.fingerprint").where(_within_shares(most))
    links = pairs.select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))
    return links.union(_crowded_links(met.where(f"held > {CROWD}"), BITS - equal, most)).distinct()


def fingerprint_groups(documents: DataFrame, words: int = 3, most: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id of the document's group, for every document.

    Documents without words have fingerprint zero and are linked like others.
    Repeated ids give a row each; a null id gives a row too, but never names a group.
    """
    signed = stored(with_fingerprint(documents, words), "fingerprints")
    distinct = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "distinct-fingerprints")
    linked = connected_components(close_fingerprints(distinct.select("fingerprint"), most)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = stored(grouped.join(least, "component").select("fingerprint", "copies", "component_id"), "fingerprint-groups")
    return join_groups(signed, groups, ["fingerprint"], "copies").select("doc_id", "fingerprint", "component_id")
