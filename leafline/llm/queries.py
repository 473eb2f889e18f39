"""Jobs over a data folder with ``documents``, ``benchmark``, ``labels``, ``embeddings`` and ``pages``.

Each applies one operator of this package to its whole table and reports, for
every row, what was found: counts, places, and digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.llm import (
    collocations,
    decontamination,
    fingerprints,
    language,
    line_dedup,
    near_duplicates,
    packing,
    prefix_trie,
    privacy,
    quality,
    suffix_dedup,
    url_filter,
    vector_search,
)
from leafline.llm.storage import stored
from leafline.session import use_utc

#: A document is judged good from this score on.
GOOD = 0.3

URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> str:
    """SQL for a document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return f"crc32(cast(cast(doc_id as string) as binary)) % {folds}"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that lie in a 200-byte string occurring elsewhere too, and a digest of what is left."""
    cleaned = suffix_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, by shingles of two words."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), words=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = decontamination.benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"),
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of each piece of each document in sequences of 2,048 tokens, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document; a third of the documents is never learnt from."""
    documents = _table(spark, data_dir, "documents")
    model = language.learn_languages(documents.where(f"{_fold(3)} <> 1"))
    found = language.with_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", F.expr(f"{_fold(3)} = 1").alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers and disclosing terms in each document: counts and places."""
    found = privacy.find_personal_data(_table(spark, data_dir, "documents"))

    def places(kinds: tuple[str, ...]) -> Column:
        marked = [F.expr(f"transform({kind}, s -> concat_ws(':', '{kind}', s.start, s.end))") for kind in kinds]
        return F.array_join(F.concat(*marked), ",")

    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in privacy.KINDS],
        F.sha2(places(privacy.KINDS).cast("binary"), 256).alias("base_sha256"), places((*privacy.KINDS, "term")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document; labels of a fifth of the documents are never learnt from."""
    documents = _table(spark, data_dir, "documents")
    model = quality.fit_quality(documents, _table(spark, data_dir, "labels").where(f"{_fold(5)} <> 0"))
    found = quality.with_quality(documents.select("doc_id", "text"), model)
    return found.select(
        "doc_id", F.expr(f"{_fold(5)} = 0").alias("held_out"), F.col("quality_score").alias("score"),
        F.when(F.col("quality_score") >= GOOD, 1).otherwise(0).alias("predicted"),
    )


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that repeat an earlier line, exactly or up to one word."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents")).select("doc_id", "text", "lines_removed")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by cosine."""
    vectors = _table(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def fingerprint_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document, and its group of documents whose fingerprints differ in two bits or fewer."""
    groups = fingerprints.fingerprint_groups(_table(spark, data_dir, "documents"), words=3, most=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    found = collocations.find_collocations(_table(spark, data_dir, "documents"), longest=5, least=100)
    return collocations.top_collocations(found, top=2000).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of conversations, with a digest of those that end at each node.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may add ids without turns.
    """
    use_utc(turns.sparkSession)
    sequences = stored(prefix_trie.turn_sequences(turns, conversations), "turn-sequences")
    nodes = prefix_trie.prefix_nodes(sequences)
    ended = nodes.join(prefix_trie.end_digests(sequences), "end_id")
    return ended.unionByName(nodes.where("end_id is null").withColumn("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))).drop("end_id")
