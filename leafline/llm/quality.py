"""Text quality by the vote of the nearest labelled documents in a latent-semantic space.

A document is a bag of terms of two sorts. Surface terms are runs of three
character kinds (lower case, capital, digit, space, line end, each common mark),
words that repeat the word before them, and words seen earlier in the document.
They tell prose from tables, shouting, symbol noise and stuttering in any
language. Words, hashed to a fixed number of terms, tell what is said. Labelled
documents are weighted by inverse document frequency and reduced to latent
vectors by a singular value decomposition. Each document is then compared with
all labelled vectors by exact matrix products, and its nearest neighbours vote,
weighted by similarity.

The labelled vectors are the only thing sent to every task. Their number is
bounded by ``max_labelled``, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.llm.text import LOWER, WHITE_SPACE, find_words, range_hashes, text_slices

MAX_LABELLED = 2000
DIMENSIONS = 48
NEIGHBOURS = 25
BLOCK_ROWS = 256

#: Character kinds: 0 letter, 1 capital, 2 digit, 3 space, 4 line end, then one for each common mark, 15 any other mark.
_KINDS = np.full(256, 15, np.uint8)
_KINDS[[*range(97, 123), *range(128, 256)]] = 0
_KINDS[65:91], _KINDS[48:58], _KINDS[[32, 9]], _KINDS[[10, 13]] = 1, 2, 3, 4
for _kind, _mark in enumerate(".,!|*#$%&-", start=5):
    _KINDS[ord(_mark)] = _kind

_SHAPES = 16**3
#: Shape terms, then: words equal to the one before (beyond a tenth of all), word seen earlier in the text, first use of a word.
_SURFACE = _SHAPES + 3
#: Terms that words are hashed to.
WORD_TERMS = 4096
TERMS = _SURFACE + WORD_TERMS
#: Weight of the words of a document beside its surface terms.
WORD_WEIGHT = 0.5


def term_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Term counts, one row for each text, in consecutive blocks of rows. A null or empty text counts nothing."""
    for start in range(0, len(column), BLOCK_ROWS):
        block = column.slice(start, BLOCK_ROWS)
        counts = np.zeros((len(block), TERMS), np.float32)
        for row, end, data, offsets in text_slices(block):
            rows = np.repeat(np.arange(end - row), np.diff(offsets))
            kinds = _KINDS[data].astype(np.int64)
            if len(kinds) > 2:
                shapes = kinds[:-2] * 256 + kinds[1:-1] * 16 + kinds[2:]
                within = rows[:-2] == rows[2:]
                found = np.bincount((rows[:-2] * _SHAPES + shapes)[within], minlength=(end - row) * _SHAPES)
                counts[row:end, :_SHAPES] = found.reshape(end - row, _SHAPES)
            data = LOWER[data]
            starts, stops, bounds = find_words(data, offsets, WHITE_SPACE)
            words = range_hashes(data, starts, stops)
            owners = np.repeat(np.arange(end - row), np.diff(bounds))
            found = np.bincount(owners * WORD_TERMS + (words % WORD_TERMS).astype(np.int64), minlength=(end - row) * WORD_TERMS)
            counts[row:end, _SURFACE:] = found.reshape(end - row, WORD_TERMS)
            for i in range(end - row):
                own = words[bounds[i] : bounds[i + 1]]
                if len(own):
                    distinct = len(np.unique(own))
                    stutters = np.count_nonzero(own[1:] == own[:-1]) - len(own) / 10  # prose repeats a word now and then
                    counts[row + i, _SHAPES:_SURFACE] = max(0, stutters), len(own) - distinct, distinct
        yield counts


@dataclass(frozen=True)
class QualityModel:
    """Labelled latent vectors, and what maps term counts to them."""

    term_weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_weighted(counts, self.term_weights) @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of good neighbours; the overall share for a text without terms."""
        if not len(self.labels):
            return np.full(len(counts), self.prior)
        near = self.latent(counts) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        nearest = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(near, nearest, axis=1), 0).astype(float) ** 8
        total = weights.sum(axis=1)
        votes = (weights * self.labels[nearest]).sum(axis=1)
        return np.where((total > 0) & counts.any(axis=1), votes / np.where(total > 0, total, 1), self.prior)


def _unit(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return (rows / np.where(norms > 0, norms, 1)).astype(np.float32)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted terms in which surface and words each have a fixed share, however long the text."""
    terms = np.log1p(counts) * weights
    return np.hstack([_unit(terms[:, :_SURFACE]), WORD_WEIGHT * _unit(terms[:, _SURFACE:])])


def fit_model(counts: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Latent vectors of labelled term counts. Without labels every document scores 0.5.

    Full-size copies are avoided: besides ``counts`` only one matrix of that shape is held.
    """
    if not len(labels):
        none = np.zeros((0, DIMENSIONS), np.float32)
        return QualityModel(np.ones(TERMS, np.float32), np.zeros((TERMS, DIMENSIONS), np.float32), none, np.zeros(0), 0.5)
    weights = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + 0.1
    terms = np.empty(counts.shape, np.float32)
    for start in range(0, len(counts), BLOCK_ROWS):
        block = slice(start, start + BLOCK_ROWS)
        terms[block] = _weighted(counts[block].astype(np.float32), weights)
    # The eigenvectors of the smaller Gram matrix give the same decomposition.
    values, left = np.linalg.eigh((terms @ terms.T).astype(np.float64))
    top = [i for i in np.argsort(-values)[:DIMENSIONS] if values[i] > 1e-6]
    directions = left[:, top] / np.sqrt(values[top])
    axes = np.vstack([terms[:, start : start + 1024].T @ directions for start in range(0, TERMS, 1024)]).astype(np.float32)
    return QualityModel(weights, axes, _unit(terms @ axes), labels.astype(float), float(labels.mean()))


def fit_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit on at most ``max_labelled`` documents that have a non-null ``quality`` label, picked by the hash of their id.

    Only their term counts reach the driver, never texts. Of several labels for one document the lowest counts.
    """
    labelled = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = (
        documents.select("doc_id")
        .join(labelled, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for counts in term_counts(batch["text"]):
                quality = batch["quality"].slice(start, len(counts))
                start += len(counts)
                used = [np.flatnonzero(row).astype(np.uint16) for row in counts]
                values = [np.minimum(row[terms], 60000).astype(np.float16) for row, terms in zip(counts, used)]
                columns = [pa.array([part.tobytes() for part in parts], pa.binary()) for parts in (used, values)]
                yield pa.RecordBatch.from_arrays([quality.cast(pa.int32()), *columns], ["quality", "terms", "counts"])

    # The broadcast side holds at most max_labelled ids.
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    rows = texts.select("quality", "text").mapInArrow(count, "quality int, terms binary, counts binary").collect()
    rows.sort(key=lambda row: (bytes(row["terms"]), bytes(row["counts"]), row["quality"]))  # task order must not change the model
    counts = np.zeros((len(rows), TERMS), np.float16)
    for place, row in enumerate(rows):
        counts[place, np.frombuffer(row["terms"], np.uint16)] = np.frombuffer(row["counts"], np.float16)
    return fit_model(counts, np.array([row["quality"] for row in rows]))


def with_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with ``quality_score``: 0 to 1, higher where a good label is likelier.

    A null or empty text gets the share of good labels. A column that already
    has the name is replaced; all others pass through. No rows give no rows.
    """

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        scores = [model.score(counts) for counts in term_counts(text)]
        return pa.array(np.clip(np.concatenate(scores), 0, 1) if scores else np.zeros(0), pa.float64())

    # Non-deterministic, or a later filter on the score would compute it twice.
    return documents.withColumn("quality_score", score.asNondeterministic()("text"))
