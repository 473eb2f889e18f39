"""Language identification with a blended-spectrum string kernel.

The kernel of two texts is the cosine of the sets of character n-grams (one to
three bytes) that occur in them, averaged over the lengths: presence counts, not
frequency, so a long text doesn't outweigh a short one. A bounded sample of the
labelled texts serves as Nyström landmarks for kernel ridge regression, with one
regression for each language against the rest. Texts are scored in batches by
matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from leafline.llm.text import LOWER, text_slices

PER_LANGUAGE = 400
MOST_TEXTS = 20_000
LANDMARKS = 300
RIDGE = 1e-3
UNDETERMINED = "und"

#: Hash bits for n-grams of one, two and three bytes.
_BITS = (8, 12, 13)
_SIZE = sum(1 << bits for bits in _BITS)
_BLOCK_ROWS = 256
#: Digits, white space and marks all count as one separator.
_LETTERS = LOWER.copy()
_LETTERS[[i for i in range(128) if not 97 <= LOWER[i] <= 122]] = 32
_PREDICTED = StructType([StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())])


def ngram_presence(column: pa.Array) -> Iterator[np.ndarray]:
    """Which hashed n-grams each text holds, in blocks of rows: one unit vector for each length, side by side."""
    for start in range(0, len(column), _BLOCK_ROWS):
        block = column.slice(start, _BLOCK_ROWS)
        found = np.zeros((len(block), _SIZE), np.float32)
        flat = found.ravel()
        for row, end, data, offsets in text_slices(block):
            letters = _LETTERS[data].astype(np.uint32)
            rows = np.repeat(np.arange(row, end) * _SIZE, np.diff(offsets))
            codes, base = np.zeros(len(data), np.uint32), 0
            for n, bits in enumerate(_BITS, start=1):
                if len(data) < n:
                    break
                codes = codes[: len(data) - n + 1] << np.uint32(8) | letters[n - 1 :]
                hashed = codes if n == 1 else codes * np.uint32(2654435761) >> np.uint32(32 - bits)
                within = rows[: len(codes)] == rows[n - 1 :]
                flat[(rows[: len(codes)] + base + hashed)[within]] = 1
                base += 1 << bits
        base = 0
        for bits in _BITS:
            part = found[:, base : base + (1 << bits)]
            part /= np.sqrt(np.maximum(part.sum(axis=1, keepdims=True), 1) * len(_BITS))
            base += 1 << bits
        yield found


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` maps n-gram presence to one value a language: the landmarks' n-grams times their coefficients."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, presence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the best language and its share of the scores, 0 to 1."""
        scores = np.exp(8 * np.clip(presence @ self.weights, -2, 2).astype(float))
        best = scores.argmax(axis=1)
        return best, scores[np.arange(len(best)), best] / scores.sum(axis=1)


def fit_languages(presence: np.ndarray, languages: list[str]) -> LanguageModel:
    """Kernel ridge regression on landmarks spread evenly over the given texts."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((_SIZE, 0), np.float32))
    wanted = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    landmarks = presence[np.linspace(0, len(presence) - 1, min(LANDMARKS, len(presence))).astype(int)]
    near = (presence @ landmarks.T).astype(float)
    between = (landmarks @ landmarks.T).astype(float)
    system = near.T @ near + RIDGE * len(presence) * between + 1e-6 * np.eye(len(landmarks))
    coefficients = np.linalg.solve(system, near.T @ wanted)
    return LanguageModel(names, (landmarks.T @ coefficients).astype(np.float32))


def learn_languages(documents: DataFrame, per_language: int = PER_LANGUAGE, most: int = MOST_TEXTS) -> LanguageModel:
    """Learn from ``lang`` and ``text`` of at most ``per_language`` documents of each language and ``most`` in all.

    They are picked by the hash of their id. Rows with a null ``lang`` or text
    are left out. Only n-gram presence reaches the driver, never texts.
    """
    known = documents.where("lang is not null and text is not null")
    counts = known.groupBy("lang").count().select("lang", (F.lit(float(per_language)) / F.col("count")).alias("share"))
    # A hash below the language's share keeps about per_language documents of each, without ranking them.
    place = (F.expr("pmod(xxhash64(doc_id), 1000003)") / 1000003).alias("place")
    picked = known.select("doc_id", "lang", place).join(counts, "lang").where("place < share")
    # Relative to the share, so that the limit takes from the common languages and never first from the rare ones.
    picked = picked.orderBy(F.col("place") / F.col("share"), "doc_id").limit(most).select("doc_id", F.col("lang").alias("known_lang"))

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for found in ngram_presence(batch["text"]):
                rows = [bits.tobytes() for bits in np.packbits(found > 0, axis=1)]
                yield pa.RecordBatch.from_arrays([batch["known_lang"].slice(start, len(rows)), pa.array(rows, pa.binary())], ["lang", "found"])
                start += len(rows)

    # The broadcast side holds at most `most` ids.
    rows = known.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("known_lang", "text")
    rows = sorted((bytes(r["found"]), r["lang"]) for r in rows.mapInArrow(presence, "lang string, found binary").collect())
    found = np.array([np.unpackbits(np.frombuffer(bits, np.uint8)) for bits, _ in rows], np.float32).reshape(len(rows), _SIZE)
    base = 0
    for bits in _BITS:
        part = found[:, base : base + (1 << bits)]
        part /= np.sqrt(np.maximum(part.sum(axis=1, keepdims=True), 1) * len(_BITS))
        base += 1 << bits
    return fit_languages(found, [lang for _, lang in rows])


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``lang_score`` (0 to 1), from ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when the model has learnt no language. Columns of these names are
    replaced; all others pass through.
    """

    @F.arrow_udf(_PREDICTED)
    def predict(text: pa.Array) -> pa.Array:
        names, scores = [], []
        for presence in ngram_presence(text):
            if model.languages:
                best, score = model.predict(presence)
                names += [model.languages[i] for i in best]
                scores += score.tolist()
            else:
                names += [UNDETERMINED] * len(presence)
                scores += [0.0] * len(presence)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "lang_score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = documents.withColumn("_lettered", lettered).withColumn("_found", predict.asNondeterministic()("text"))
    return found.withColumns({
        "lang_pred": F.when(F.col("_lettered"), F.col("_found.lang_pred")).otherwise(UNDETERMINED),
        "lang_score": F.when(F.col("_lettered"), F.col("_found.lang_score")).otherwise(0.0),
    }).drop("_found", "_lettered")
