"""Language identification by averaged embeddings of hashed subwords and a linear softmax.

A text is the mean of the embeddings of its 2-, 3- and 4-byte subwords. Embeddings and
softmax weights are learned together by stochastic gradient descent on a bounded,
balanced sample of labelled texts. Both are linear, so prediction needs only the score of
each subword for each language, and whole texts of any length are scored in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.common import by_size
from postlens.llm.words import ALPHANUMERIC, text_bytes
from postlens.sources.tables import read_table

BUCKETS = 1 << 14
DIMENSIONS = 16
ORDERS = (2, 3, 4)
#: Labelled texts of each language that the model is fitted on, at most.
SAMPLE_PER_LANGUAGE = 400


def subwords(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Bucket of the subword that starts at each byte, for every length, with the offsets of the texts and their bytes.

    A subword that would run into the next text is in the extra bucket ``BUCKETS``.
    """
    data, offsets = text_bytes(texts)
    folded = ALPHANUMERIC[data].astype(np.uint32)
    padded = np.concatenate((folded, np.zeros(max(ORDERS), np.uint32)))
    code, found = folded.copy(), []
    for size in range(2, max(ORDERS) + 1):
        code = (code * np.uint32(0x01000193)) ^ padded[size - 1 : size - 1 + len(folded)]
        if size in ORDERS:
            buckets = ((code * np.uint32(0x9E3779B1)) >> np.uint32(18)).astype(np.int32)
            for back in range(1, size):
                ends = offsets[1:] - back
                buckets[ends[ends >= offsets[:-1]]] = BUCKETS
            found.append(buckets)
    return found, offsets, data


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each text; 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        sums[full] = np.add.reduceat(values, offsets[:-1][full], dtype=np.float64)
    return sums


@dataclass
class LanguageModel:
    """``scores[bucket, language]`` and the calibration found on texts left out of training."""

    languages: list[str]
    scores: np.ndarray
    temperature: float
    least_score: float

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language and its probability for each text."""
        found, offsets, _ = subwords(texts)
        logits = np.zeros((len(texts), len(self.languages)))
        number = np.zeros(len(texts))
        for buckets in found:
            number += sums_by_text(buckets != BUCKETS, offsets)
            for k in range(len(self.languages)):
                logits[:, k] += sums_by_text(self.scores[:, k][buckets], offsets)
        shares = softmax(logits / np.maximum(number, 1)[:, None] / self.temperature)
        return shares.argmax(axis=1), shares.max(axis=1)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp / exp.sum(axis=1, keepdims=True)


def fit(texts: list[str], labels: list[str], epochs: int = 12, rate: float = 40.0, accuracy: float = 0.99, seed: int = 7) -> LanguageModel:
    """Train on four fifths of the texts and calibrate on the rest.

    The temperature makes the probabilities fit the texts left out. ``least_score`` is the
    lowest probability above which at least ``accuracy`` of those texts are right.
    """
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    bags = []
    for text in texts:
        found, _, _ = subwords(pa.array([text], pa.string()))
        bag = np.concatenate(found)
        bags.append(bag[bag != BUCKETS].astype(np.uint16))
    random = np.random.default_rng(seed)
    order = random.permutation(len(texts))
    held, train = order[: len(order) // 5], order[len(order) // 5 :]
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights = random.normal(0, 0.1, (DIMENSIONS, len(languages)))

    def means(rows: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(bags[k], minlength=BUCKETS) / max(1, len(bags[k])) for k in rows])

    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(random.permutation(train), max(1, len(train) // 16)):
            inputs = means(rows)
            hidden = inputs @ embeddings
            error = softmax(hidden @ weights)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            embeddings, weights = embeddings - step * (inputs.T @ (error @ weights.T)), weights - step / 10 * (hidden.T @ error)
    scores = embeddings @ weights
    temperature, least = 1.0, 0.0
    if len(held):
        logits = np.concatenate([means(rows) @ scores for rows in np.array_split(held, len(held) // 64 + 1) if len(rows)])
        own = np.arange(len(held)), target[held]
        choices = np.geomspace(0.01, 10, 40)
        temperature = float(min(choices, key=lambda t: -np.log(softmax(logits / t)[own] + 1e-12).sum()))
        shares = softmax(logits / temperature)
        best = np.argsort(-shares.max(axis=1))
        right = np.cumsum(shares.argmax(axis=1)[best] == own[1][best]) / np.arange(1, len(held) + 1)
        enough = np.flatnonzero(right >= accuracy)
        least = float(shares.max(axis=1)[best[enough[-1]]]) if len(enough) else 1.0
    return LanguageModel(languages, np.vstack((scores, np.zeros(len(languages)))).astype(np.float32), temperature, least)


def identify_languages(docs: DataFrame, learn: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Predicted language of every whole text of ``docs(doc_id, text, lang)``.

    Only rows where ``learn`` holds and ``lang`` and ``text`` are not null teach the model,
    ``per_language`` of each language at most, chosen by a hash of their id. ``lang_pred``
    is a learned language, or ``und`` for a null text or one without a letter, ``score``
    its calibrated probability (0 for ``und``), and ``accepted`` is false where the score is below the
    calibrated limit. With nothing to learn from, every text is ``und``. Rows stay as they
    are, repeated ones too; other columns are ignored.
    """
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    labelled = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = labelled.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= per_language)
    sample = labelled.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").select("text", "lang").toPandas()
    model = fit(sample["text"].tolist(), sample["lang"].tolist()) if len(sample) else None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in by_size(batches, "text", 2 << 20):
            texts = batch.column("text")
            letters = has_letter(texts)
            names, scores, accepted = np.full(len(texts), "und", object), np.zeros(len(texts)), np.zeros(len(texts), bool)
            if known is not None:
                best, share = known.predict(texts)
                names[letters] = np.array(known.languages, object)[best[letters]]
                scores[letters] = share[letters]
                accepted = letters & (share >= known.least_score)
            columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "accepted"])

    schema = "doc_id long, lang_pred string, score double, accepted boolean"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(predict, schema)


_ASCII_LETTER = np.array([i < 128 and chr(i).isalpha() for i in range(256)])


def has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    data, offsets = text_bytes(texts)
    found = sums_by_text(_ASCII_LETTER[data], offsets) > 0
    for k in np.flatnonzero(~found):
        found[k] = any(map(str.isalpha, texts[k].as_py() or ""))
    return found


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents; a fifth of them, told by a checksum of the id, teaches nothing."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify_languages(read_table(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
