"""Operators on documents, against literal versions and on odd rows. All texts are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leafline.llm import decontamination, language, line_dedup, near_duplicates, packing, privacy, quality, suffix_dedup
from leafline.llm.components import connected_components
from leafline.llm.suffix_order import suffix_order
from tests.llm import brute

SCHEMA = "doc_id long, text string, source string, n_bytes string, component_id string"


def sentence(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a shared passage, null and empty texts, marks only, accents and one long text."""
    rng = random.Random(5)
    base, passage = sentence(rng, 120), sentence(rng, 60)
    texts = [base, base, None, "", " \n\t", "?!", "word", "Word", passage + " " + sentence(rng, 30), sentence(rng, 25) + " " + passage,
             "é" * 150 + passage, "ab" * 300, sentence(rng, 20000), "line one is here now\n" * 3]
    for _ in range(12):  # near copies of one text
        words = base.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return [(i * 3, text, "hot", "clash", "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_suffix_order_is_the_sorted_order():
    rng = np.random.default_rng(3)
    for size in [0, 1, 2, *rng.integers(3, 60, 300)]:
        symbols = rng.integers(0, rng.integers(1, 5), size)
        assert suffix_order(symbols).tolist() == sorted(range(size), key=lambda i: symbols[i:].tolist())


def test_repeated_passages_equal_brute_force(documents, rows):
    found = {r.doc_id: r for r in suffix_dedup.remove_repeated_passages(documents).collect()}
    texts = [(row[1] or "").encode() for row in rows]
    for (doc_id, *_), text, gone in zip(rows, texts, brute.repeated_bytes(texts, suffix_dedup.LENGTH)):
        row = found[doc_id]
        assert (row.n_bytes, row.n_removed) == (len(text), sum(gone))
        assert bytes(row.kept) == bytes(b for b, cut in zip(text, gone) if not cut)
        assert row.n_spans == len([1 for part in bytes(gone).split(b"\0") if part])


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_brute_force(documents, rows, words):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(documents, words).collect()}
    assert found == brute.groups({row[0]: row[1] for row in rows}, words, 80)


def test_similar_documents_of_one_template_are_found(spark):
    """All documents are 77% similar; each of the first half is 83% similar to one of the second."""
    texts = []
    for i in range(3000):
        own = [f"own{i % 1500}-{n}" for n in range(8)] + [f"only{i}-{n}" for n in range(18)]
        texts.append((i, " ".join([f"template{n}" for n in range(174)] + own)))
    df = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(df, words=1).collect()}
    assert len(found) == 3000 and sum(group != i % 1500 for i, group in found.items()) == 0


def test_one_document_of_a_group_stays(documents, rows):
    kept = near_duplicates.drop_near_duplicates(documents)
    groups = brute.groups({row[0]: row[1] for row in rows}, 5, 80)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, group) in groups.items() if i == group}


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100), (50, 60), (60, 50), (None, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 50: 50, 60: 50}


def test_benchmark_matches_equal_brute_force(spark, documents, rows):
    passage = rows[8][1].split()
    items = [(1, " ".join(passage[5:30])), (2, "word"), (3, None), (4, "?!"), (5, " ".join(passage[5:30])), (6, "never seen"), (7, " ".join(passage[:12]))]
    found = decontamination.benchmark_matches(documents, spark.createDataFrame(items, "item_id long, text string"))
    for row in found.collect():
        text = next(r[1] for r in rows if r[0] == row.doc_id)
        assert (row.n_words, row.n_hit, row["items"]) == brute.benchmark_hits(text, items)


def test_proximity_depends_on_distance_not_on_place(spark):
    item = "alpha beta gamma"
    moved = lambda gap, before: "x " * before + "alpha beta " + "y " * gap + "gamma"
    texts = [moved(gap, before) for before in range(0, 70, 7) for gap in (1, 32, 33)] + [item, "alpha beta", "gamma " + "z " * 32 + "alpha beta"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.benchmark_matches(df, spark.createDataFrame([(1, item)], "item_id long, text string")).orderBy("doc_id").collect()
    assert [bool(r.near_items) for r in found] == [True, True, False] * 10 + [False] * 3
    assert [bool(r["items"]) for r in found] == [False] * 30 + [True, False, False]


def test_packing_holds_every_id_once(documents, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(documents, path).orderBy("doc_id", "start").collect()
    for doc_id, text, *_ in rows:
        own = [p for p in pieces if p.doc_id == doc_id]
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert b"".join(bytes(p.ids) for p in own) == ids.tobytes()
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
    sequences = {}
    for piece in sorted(pieces, key=lambda p: p.offset):
        assert piece.offset == sequences.get(piece.sequence_id, 0)
        sequences[piece.sequence_id] = piece.offset + piece.length
    assert sum(size < packing.LENGTH for size in sequences.values()) <= 1 and max(sequences.values()) <= packing.LENGTH


@pytest.mark.parametrize("text", ["it's 'they'll.' <|endoftext|>. a<|endoftext|>b", "x y é. É!? 12,5% ½…", "a.b.c. --- \"Q\" (z)]", "İI ΑΣ."])
def test_word_cache_gives_the_ids_of_the_whole_text(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, data = packing.WordEncoder(path), np.frombuffer(text.encode(), np.uint8)
    for _ in range(2):  # the second time from the cache
        ids, _ = encoder.encode(data, np.array([0, len(data)]))
        assert ids.tolist() == encoder._tokenizer.encode(text, add_special_tokens=False).ids


def test_lines_within_one_word_of_an_earlier_one_go(spark):
    line = "one two three four five six seven eight nine ten"
    texts = [line + "\nshort line", "ONE  two three four five six seven eight nine ten\nshort line", line.replace("four", "4") + "\nx",
             line + " eleven", line.replace("two three", "three two") + "\n\n", None, "", "a b c d e\na b c d e"]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, lines_removed string")
    found = [(r.text, r.lines_removed) for r in line_dedup.drop_repeated_lines(df).orderBy("doc_id").collect()]
    assert found == [(texts[0], 0), ("", 2), ("x", 1), ("", 1), (texts[4], 0), (None, 0), ("", 0), ("a b c d e", 1)]


def test_lines_without_a_match_are_not_shuffled_to_find_repeats(spark):
    docs = spark.createDataFrame([(1, "one line\nanother line"), (2, "one line")], "doc_id long, text string")
    found = line_dedup.repeated_lines(docs)
    assert "getbit" in found._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [(2, [0])]


def test_lines_equal_brute_force(spark):
    """Short lines, scripts without spaces, blank lines and lines at the bound of ten words, with copies and near copies of each."""
    rng = random.Random(6)
    han, thai = "天地玄黃宇宙洪荒日月盈昃辰宿列張", "กขคงจฉชซญฎฏฐ"
    pool = ["}", "Yes.", " \t", "", han, thai, han[:9], *[sentence(rng, size) for size in (1, 2, 4, 8, 9, 10, 11, 12, 30)]]

    def changed(line):
        units = list(line) if line[:1] in (han[0], thai[0]) else line.split(" ")
        at = rng.randrange(len(units))
        units[at : at + rng.choice([0, 1])] = rng.choice([[], ["新"], ["ab"]])
        return ("" if line[:1] in (han[0], thai[0]) else " ").join(units)

    texts = ["\n".join(rng.choice([lambda x: x, str.upper, changed])(rng.choice(pool)) for _ in range(rng.randint(1, 5))) for _ in range(120)]
    units = lambda line: re.findall(r"[\u0800-\u1fff\u3000-\udfff]|[^\s\u0800-\u1fff\u3000-\udfff]+", brute.lower(line))

    def one_edit(x, y):
        if len(x) == len(y):
            return sum(a != b for a, b in zip(x, y)) <= 1
        short, long = sorted((x, y), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    seen, expected = [], []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            own = units(line)
            near = lambda other: max(len(own), len(other)) >= line_dedup.MIN_WORDS_NEAR and min(len(own), len(other)) >= line_dedup.MIN_WORDS_NEAR - 1 and one_edit(own, other)
            if not own or not any(own == other or near(other) for other in seen):
                kept.append(line)
            if own:
                seen.append(own)
        expected.append("\n".join(kept))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = [r.text for r in line_dedup.drop_repeated_lines(df).orderBy("doc_id").collect()]
    differ = [(i, a, b) for i, (a, b) in enumerate(zip(found, expected)) if a != b]
    assert not differ, differ[:3]


def test_personal_data_places_and_checks(spark):
    texts = ["mail é a.b@x.org, c@d@e.fr 10.0.0.256 1.2.3.4.5", "4111 1111 1111 1111 and 4111 1111 1111 1112, +1 (555) 010-9999.", None, "", "9" * 3000, "a" * 3000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = privacy.find_personal_data(df).withColumn("clean", privacy.sanitised_text()).orderBy("doc_id").collect()
    values = lambda row: {kind: [row.text[s.start : s.end] for s in row[kind]] for kind in privacy.KINDS if row[kind]}
    assert values(rows[0]) == {"email": ["a.b@x.org", "d@e.fr"], "ip": ["1.2.3.4"]}
    assert values(rows[1]) == {"card": ["4111 1111 1111 1111"], "phone": ["+1 (555) 010-9999"]}
    assert rows[1].clean == "<card> and 4111 1111 1111 1112, <phone>."
    assert [values(row) for row in rows[2:]] == [{}] * 4


@pytest.mark.parametrize("sentence", ["was sent by Quillon to q@example.org today", "was sent to q@example.org, Quillon, today"])
def test_a_name_that_always_stands_by_an_address_is_reported(spark, sentence):
    texts = [f"case {i} {sentence}" for i in range(6)] + ["Quillon called again"] + ["that case was sent to us by nobody today"] * 9
    found = privacy.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {s.value for row in found for s in row.term} == {"Quillon"}
    assert all(row.term for row in found if "Quillon" in row.text)


def test_languages_of_held_out_documents(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language.with_language(df.where(held), language.learn_languages(df.where(~held)))
    assert found.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {r.lang_pred for r in language.with_language(odd, language.learn_languages(df)).collect()} == {"und"}
    nothing = language.learn_languages(df.limit(0))
    assert {r.lang_pred for r in language.with_language(df.limit(5), nothing).collect()} == {"und"}


def test_the_limit_on_texts_spares_rare_languages(spark):
    df = spark.range(4200).selectExpr("id as doc_id", "if(id < 4000, 'common', concat('rare', id % 5)) as lang", "concat('text ', id) as text")
    assert language.learn_languages(df, per_language=40, most=40).languages == ["common", *[f"rare{i}" for i in range(5)]]


def test_quality_follows_wording():
    """Made-up texts in the same plain sentences; a good and a bad one differ in an eighth of their words only."""
    rng = np.random.default_rng(3)
    words = np.array(["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(3, 9))) for _ in range(1120)])

    def text(label):
        chosen = rng.integers(120, 1120, rng.integers(40, 160))
        own = rng.random(len(chosen)) < 1 / 8
        chosen[own] = rng.integers(60 * label, 60 * label + 60, own.sum())
        return ". ".join(" ".join(words[chosen[i : i + 9]]).capitalize() for i in range(0, len(chosen), 9)) + "."

    labels = rng.integers(0, 2, 1200)
    counts = np.vstack(list(quality.term_counts(pa.array([text(label) for label in labels]))))
    scores = quality.fit_model(counts[:1000], labels[:1000]).score(counts[1000:])
    assert np.mean((scores >= 0.5) == labels[1000:]) > 0.95


def test_quality_of_held_out_documents(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet"))
    model = quality.fit_quality(df, labels.where("doc_id % 4 <> 0"))
    found = quality.with_quality(df, model).join(labels.where("doc_id % 4 = 0").select("doc_id", "quality"), "doc_id").collect()
    assert np.mean([(r.quality_score >= 0.3) == (r.quality == 1) for r in found]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.quality_score <= 1 for r in quality.with_quality(odd, model).collect())
    assert {r.quality_score for r in quality.with_quality(df.limit(3), quality.fit_quality(df, labels.limit(0))).collect()} == {0.5}


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (suffix_dedup.remove_repeated_passages(none), near_duplicates.drop_near_duplicates(none), packing.pack_documents(none, path),
                   decontamination.benchmark_matches(none, items), line_dedup.drop_repeated_lines(none), privacy.find_personal_data(none)):
        assert result.count() == 0


def test_no_benchmark_items(spark, documents):
    found = decontamination.benchmark_matches(documents, spark.createDataFrame([], "item_id long, text string"))
    assert {(r.n_hit, len(r["items"])) for r in found.collect()} == {(0, 0)}


def test_parity_bits_never_differ_in_more_places_than_the_sets():
    rng = np.random.default_rng(3)
    common = rng.integers(0, 1 << 63, 900, dtype=np.uint64)
    for own in (0, 1, 40, 3000):
        other = np.append(common, rng.integers(0, 1 << 63, own, dtype=np.uint64))
        a, b = near_duplicates._parity(np.append(common, other), np.array([len(common), len(other)])).to_pylist()
        differing = sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(a, b))
        assert differing <= own and (own == 0 or differing > 0)


def test_bucket_counts_never_differ_by_more_than_the_sets():
    rng = np.random.default_rng(4)
    for size in (0, 1, 7, 16, 900, 5000):
        common = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        for own in (0, 1, 40, 6000):
            other = np.append(common, rng.integers(0, 1 << 63, own, dtype=np.uint64) * np.uint64(2))
            least = near_duplicates.least_difference(near_duplicates.bucket_counts(common), near_duplicates.bucket_counts(other))
            assert abs(len(other) - size) <= least <= own
    apart = [near_duplicates.bucket_counts(rng.integers(0, 1 << 63, 20_000, dtype=np.uint64) * np.uint64(2)) for _ in range(2)]
    assert 9 * near_duplicates.least_difference(*apart) > 40_000  # more than sets with a similarity of 0.8 may differ
