"""Phrases whose words stand together more often than chance, per language.

Counting works in stripes: each prefix keys a counter of the words that follow
it. Tasks count their texts into such stripes, and equal stripes are added up
word by word. The stripes of the empty prefix count the words, those of
one word the pairs, and so on. From a merged stripe come the phrases that extend
its prefix, how often the prefix is continued, and its most frequent extension,
which tells whether a longer phrase subsumes it.

A phrase can be frequent only if it is so without its last and without its first
word. A bit map of the frequent phrases, of fixed size, lets each task skip most
others before anything is shuffled. With very many frequent phrases the map
fills up and skips less, which costs time but changes no count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafline.llm.storage import stored
from leafline.llm.text import LOWER, Sequence, byte_table, find_words, mix, range_hashes, text_slices

#: Phrases never run over these characters.
BREAKS = byte_table(*[(ord(mark), ord(mark)) for mark in ".,;:!?"], (0x0A, 0x0D))
SEPARATORS = BREAKS | byte_table((0x20, 0x20), (0x09, 0x09))
#: Texts are counted in slices of about this many bytes.
SLICE = 4_000_000
#: Bits of the map of frequent phrases, at most 8 MB.
MAP_BITS = 1 << 26
#: The next words of a prefix are dealt over this many packs, so a very common prefix is not merged by one task.
SPREAD = 8


def _language_hashes(langs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each row's language, and its number among the languages of these rows."""
    encoded = langs.dictionary_encode()
    own = np.array([zlib.crc32(lang.encode()) for lang in encoded.dictionary.to_pylist()], np.uint64)
    codes = encoded.indices.to_numpy()
    return mix(own + np.uint64(1))[codes], codes


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts of byte ranges that are not empty."""
    offsets = np.append(0, np.cumsum(ends - starts))
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[places]))


def _in_map(frequent: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes % np.uint64(MAP_BITS)
    return (frequent[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def _joined(texts: pa.Array, starts: np.ndarray, separator: str) -> pa.Array:
    """Consecutive texts joined to longer ones, each beginning at one of ``starts``."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(starts, len(texts)).astype(np.int32)), texts), separator)


def _count_stripes(size: int, frequent: np.ndarray | None, packs: int):
    """Stripes of the phrases of ``size`` words, leaving out those with a part that is not in the map of frequent ones.

    A stripe is a line of text: the prefix, the next words and their counts. Lines with the same ``pack`` number share a row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language, codes = _language_hashes(batch["lang"])
            for row, end, data, offsets in text_slices(batch["text"], SLICE):
                data = LOWER[data]
                starts, ends, bounds = find_words(data, offsets, SEPARATORS)
                if len(starts) < size:
                    continue
                owner = np.repeat(np.arange(row, end), np.diff(bounds))
                piece = np.cumsum(BREAKS[data], dtype=np.int64)[starts] + owner
                first = np.flatnonzero(piece[: len(piece) - size + 1] == piece[size - 1 :])
                words = range_hashes(data, starts, ends)
                if size > 1:
                    sequence = Sequence(words)
                    part = lambda at: sequence.stretch(at, at + size - 1) ^ language[owner[at]]
                    first = first[_in_map(frequent, part(first))]
                    first = first[_in_map(frequent, part(first + 1))]
                    prefix = part(first)
                else:
                    prefix = language[owner[first]]
                if not len(first):
                    continue
                following = words[first + size - 1]
                # The only prefix of single words has all of them, so it is spread wider.
                stripe = mix(prefix + following % np.uint64(packs if size == 1 else SPREAD))
                tongue = codes[owner[first]]
                order = np.lexsort((following, stripe, tongue))
                first, stripe, following, tongue = first[order], stripe[order], following[order], tongue[order]
                pack = ((stripe >> np.uint64(32)) * np.uint64(packs) >> np.uint64(32)).astype(np.int32)
                new = lambda values: np.append(True, values[1:] != values[:-1])
                new_pack = new(pack) | new(tongue)
                new_stripe = new_pack | new(stripe)
                entries = np.flatnonzero(new_stripe | new(following))
                stripes, ends_of = np.flatnonzero(new_stripe[entries]), np.append(entries, len(first))
                heads, lasts = first[entries[stripes]], first[entries] + size - 1
                before = [_strings(data, starts[heads + i], ends[heads + i]) for i in range(size - 1)]
                lines = pc.binary_join_element_wise(
                    pc.binary_join_element_wise(*before, " ") if before else pa.array([""] * len(heads)),
                    _joined(_strings(data, starts[lasts], ends[lasts]), stripes, " "),
                    _joined(pc.cast(pa.array(np.diff(ends_of)), pa.string()), stripes, " "), "\t")
                packed = np.flatnonzero(new_pack[entries[stripes]])
                at = entries[stripes[packed]]
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].take(pa.array(owner[first[at]])), pa.array(pack[at]), _joined(lines, packed, "\n")], ["lang", "pack", "stripes"])

    return count


def _merged(texts: DataFrame, size: int, frequent: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``prefix``, ``next`` and ``a``, how often the word follows the prefix, from all stripes of phrases of ``size`` words."""
    packs = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = texts.mapInArrow(_count_stripes(size, frequent, packs), "lang string, pack int, stripes string").repartition("pack")
    stripes = packed.select("lang", "pack", F.explode(F.split("stripes", "\n")).alias("stripe")).withColumn("stripe", F.split("stripe", "\t"))
    counted = F.arrays_zip(F.split(F.col("stripe")[1], " ").alias("next"), F.split(F.col("stripe")[2], " ").alias("count"))
    entries = stripes.select("lang", "pack", F.col("stripe")[0].alias("prefix"), F.explode(counted).alias("entry"))
    # A word after a prefix is always in the same pack, so this needs no further shuffle.
    merged = entries.groupBy("lang", "pack", "prefix", F.col("entry.next").alias("next")).agg(F.sum(F.col("entry.count").cast("long")).alias("a"))
    return merged.drop("pack")


def _map_of(phrases: DataFrame) -> np.ndarray:
    """A bit for the hash of each phrase, as tasks compute it."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language, _ = _language_hashes(batch["lang"])
            for row, end, data, offsets in text_slices(batch["phrase"], SLICE):
                starts, ends, bounds = find_words(data, offsets, byte_table((0x20, 0x20)))
                hashes = Sequence(range_hashes(data, starts, ends)).stretch(bounds[:-1], bounds[1:]) ^ language[row:end]
                slots = hashes % np.uint64(MAP_BITS)
                bits = np.uint64(1) << (slots & np.uint64(63))
                yield pa.RecordBatch.from_arrays([pa.array((slots >> np.uint64(6)).astype(np.int64)), pa.array(bits.view(np.int64))], ["word", "bits"])

    marks = phrases.select("lang", "phrase").mapInArrow(mark, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    frequent = np.zeros(MAP_BITS // 64, np.uint64)
    frequent[marks["word"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
    return frequent


def count_phrases(documents: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur at least ``least`` times, and the number of words of each language.

    The first table has ``lang``, ``phrase``, ``size`` (its words), ``prefix`` (all words but the last) and ``a`` (its occurrences,
    overlapping ones included); the second ``lang`` and ``n``. Phrases lie between two breaks (``. , ; : ! ?`` or a line end).
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    words = stored(_merged(texts, 1), "stripes")
    level, levels = words, []
    for size in range(1, longest + 1):
        if size > 1:
            level = _merged(texts, size, _map_of(levels[-1]))
        phrase = F.concat_ws(" ", F.nullif("prefix", F.lit("")), "next").alias("phrase")
        levels.append(stored(level.where(F.col("a") >= least).select("lang", phrase, F.lit(size).alias("size"), "prefix", "a"), "phrases"))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.union(level)
    return phrases, words.groupBy("lang").agg(F.sum("a").alias("n"))


def find_collocations(documents: DataFrame, longest: int = 5, least: int = 100, percent: int = 100) -> DataFrame:
    """Phrases of two words or more with a score of how much more often they occur than their parts would by chance.

    A phrase is cut into two parts where the score ``1000 * a * n / (l * r)``,
    rounded down, is lowest (of equal ones, at the first): ``a``, ``l`` and ``r``
    are the occurrences of the phrase and of its parts, and ``n`` is the number
    of words in the language. Phrases inside a longer one that has at least
    ``percent`` of their occurrences are left out.

    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. A null
    language is ``und``; null and empty texts have no words. Only A-Z are lower-cased.
    """
    phrases, totals = count_phrases(documents, longest, least)
    longer = phrases.where("size > 1")
    # Counts never grow with length, so of all longer phrases it is enough to look at those with one word more.
    inner = F.explode(F.array(F.col("prefix"), F.expr("substr(phrase, instr(phrase, ' ') + 1)"))).alias("phrase")
    subsumed = longer.where("size > 2").select("lang", inner, "a").groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    whole = longer.join(subsumed, ["lang", "phrase"], "left").where(f"most is null or 100 * most < {percent} * a")

    cuts = whole.select("lang", "phrase", "a", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
    parts = cuts.select("*", F.expr("substring_index(phrase, ' ', cut)").alias("left"), F.expr("substring_index(phrase, ' ', cut - size)").alias("right"))
    count_of = lambda part, name: phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(name))
    scored = parts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"]).join(F.broadcast(totals), "lang")
    # Decimals of 38 digits hold these products exactly.
    score = F.expr("(1000BD * cast(a as decimal(18, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    best = scored.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
    return best.select("lang", "phrase", "best.a", "best.l", "best.r", "best.n", "best.score")


def top_collocations(collocations: DataFrame, top: int) -> DataFrame:
    """The ``top`` highest-scoring phrases of each language with their ``rank``; ties go to more occurrences, then to the smaller phrase."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return collocations.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
