"""Fingerprints, phrases and shared conversation openings, against literal versions. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from leafline.llm import collocations, fingerprints, prefix_trie, queries
from tests.llm.brute import lower


def literal_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reached(nodes, linked):
    least = dict(zip(nodes, nodes))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_fingerprints_equal_the_definition(spark, monkeypatch):
    rng = random.Random(1)
    words = ["Ünique", "ONE", "two", "three\x0bfour", "É", "a", "\x1cb"]
    texts = [None, "", " \n", "One", "one TWO", *[" \t".join(rng.choices(words, k=k)) for k in (3, 4, 5, 50, 300)]]
    df = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)] + [(None, "one", "x"), (0, "one", "x")], "doc_id long, text string, fingerprint string")
    rows = fingerprints.fingerprint_groups(df).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        if row.doc_id:
            assert row.fingerprint % 2**64 == literal_fingerprint(texts[row.doc_id])
    assert {r.component_id for r in rows if r.doc_id is None} == {0}
    monkeypatch.setattr(fingerprints, "BLOCK", 7)
    assert [fingerprints.fingerprint(text) % 2**64 for text in texts] == [literal_fingerprint(text) for text in texts]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_close_fingerprints_equal_brute_force(spark, most):
    """Crowds around a few values, and pairs at every distance, over the ends of the ring too."""
    rng = random.Random(most)
    flip = lambda value, count: value ^ sum(1 << bit for bit in rng.sample(range(64), count))
    values = {0, 2**64 - 1}
    for _ in range(4):
        centre = rng.getrandbits(64)
        values |= {flip(centre, rng.randint(0, 3)) for _ in range(150)}
    for _ in range(150):
        value = rng.getrandbits(64)
        values |= {value, flip(value, rng.randint(1, 5))}
    values = [value - 2**64 if value >> 63 else value for value in values]
    links = fingerprints.close_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), most).collect()
    assert all(0 < ((a ^ b) % 2**64).bit_count() <= most for a, b in links)
    expected = [(a, b) for a, b in combinations(values, 2) if ((a ^ b) % 2**64).bit_count() <= most]
    assert smallest_reached(values, links) == smallest_reached(values, expected)


def test_no_documents_no_fingerprints(spark):
    assert fingerprints.fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def literal_collocations(rows, longest, least, percent=100):
    count, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            count.update((lang or "und", *words[i : i + size]) for size in range(1, longest + 1) for i in range(len(words) - size + 1))
    candidates = {phrase: a for phrase, a in count.items() if len(phrase) > 2 and a >= least}
    inside = lambda short, long: any(long[i : i + len(short) - 1] == short[1:] for i in range(1, len(long) - len(short) + 2))
    found = set()
    for phrase, a in candidates.items():
        lang, n = phrase[0], totals[phrase[0]]
        if any(lang == other[0] and len(other) > len(phrase) and inside(phrase, other) and 100 * b >= percent * a for other, b in candidates.items()):
            continue
        cuts = [(1000 * a * n // (count[phrase[:k]] * count[(lang, *phrase[k:])]), k, count[phrase[:k]], count[(lang, *phrase[k:])]) for k in range(2, len(phrase))]
        score, _, left, right = min(cuts)
        found.add((lang, " ".join(phrase[1:]), a, left, right, n, score))
    return found


@pytest.mark.parametrize("percent", [100, 80])
def test_collocations_equal_brute_force(spark, monkeypatch, percent):
    rng = random.Random(2)
    vocabulary = ["a", "A", "b", "c", "é", "ß\x00", "d-e", "f."]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " \t", " ", ", ", "\n"]) for _ in range(rng.randint(0, 60)))) for _ in range(120)]
    rows += [("en", None), ("en", ""), ("en", "..."), ("de", "a a a a a a a a"), ("fr", "once only")]
    monkeypatch.setattr(collocations, "SLICE", 900)
    df = spark.createDataFrame([(*row, "x") for row in rows], "lang string, text string, phrase string").repartition(5)
    found = collocations.find_collocations(df, longest=5, least=6, percent=percent).collect()
    expected = literal_collocations(rows, 5, 6, percent)
    assert len(expected) > 50
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_highest_collocations_are_ranked(spark):
    rows = [("en", phrase, a, 1, 1, 1, score) for phrase, a, score in [("b b", 5, 9), ("é b", 5, 9), ("a b", 5, 9), ("z", 6, 9), ("y", 1, 10), ("x", 9, 1)]]
    df = spark.createDataFrame(rows, "lang string, phrase string, a long, l long, r long, n long, score long")
    assert [r.phrase for r in collocations.top_collocations(df, 5).orderBy("rank").collect()] == ["y", "z", "a b", "b b", "é b"]
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations.find_collocations(empty).count() == 0


def literal_tree(conversations):
    """Nodes by their turns, from ``{id: [(role, text), ...]}``."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [leaf for leaf in below if not any(len(other) == len(leaf) + 1 and other[:-1] == leaf for other in members)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = ",".join(str(conv) for conv in sorted(convs) if len(conversations[conv]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("turns_a_task", [1_000_000, 40])
def test_prefix_tree_equals_brute_force(spark, monkeypatch, turns_a_task):
    """Many copies, conversations that begin others, and ones without turns; in one range and in many."""
    monkeypatch.setattr(prefix_trie, "TURNS", turns_a_task)
    rng = random.Random(3)
    talks = {conv: [(rng.choice(["user", ""]), rng.choice(["hi", "hello", "é"])) for _ in range(rng.choice([0, 1, 2, 3, 6]))] for conv in range(0, 600, 3)}
    talks |= {conv: [("user", "same"), ("bot", "copy")] for conv in range(10_000, 20_000, 100)}
    talks[7] = [("user", str(i)) for i in range(300)]
    talks[8] = talks[7][:250]
    turns = [(conv, turn or None, role or None, text, "x") for conv, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    turns += [(None, 1, "user", "no conversation", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth string").repartition(4)
    found = queries.shared_openings(df, spark.createDataFrame([(conv,) for conv in talks], "conv_id long"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    rows = [tuple(row) for row in found.select(*columns).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == literal_tree(talks)


def test_trees_of_no_and_of_empty_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert queries.shared_openings(turns).count() == 0
    only = queries.shared_openings(turns, spark.range(4, 6).select(F.col("id").alias("conv_id"))).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in only] == [(4, 0, 2, 0, 1, 0)]
