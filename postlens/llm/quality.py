"""Quality classification by importance resampling with hashed n-gram models.

Two generative models give the chance that a document holds a feature: one for target
text (labelled good), one for raw text (every document). A document's importance
weight is the ratio of the two over its features. Documents are then drawn without
replacement in proportion to their weights, by adding Gumbel noise to the log weights and
taking the top k.

Features are hashed words and pairs of neighbouring words, the first four and six bytes of
words, runs of punctuation, and how often a word follows itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.common import by_size, saved
from postlens.llm.words import ALPHANUMERIC, find_words, hash_runs, lower_table, mix, span_hasher
from postlens.sources.tables import read_table

#: Bits of the buckets of features within words, and of those of pairs of words, which follow them.
WORD_BITS, PAIR_BITS = 18, 18
BUCKETS = (1 << WORD_BITS) + (1 << PAIR_BITS)
#: Labelled documents that teach the target model, about this many at most; their labels are sent to every task.
TAUGHT = 1_000_000
#: Log ratios are moved towards zero by this much, or by so many of their standard errors if that
#: is more: what few documents tell counts for nothing. Pairs are many, and come and go with groups of copies.
SHRINK, WORD_ERRORS, PAIR_ERRORS = 1.0, 5.0, 10.0
#: The weights are raised to this power before sampling, so that noise decides only between like documents.
SHARPNESS = 20.0
_SYMBOLS = lower_table(bytes(i for i in range(256) if i >= 128 or i <= 32 or i == 127 or chr(i).isalnum()))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, as pairs of its row and a bucket, sorted."""
    words = find_words(texts, ALPHANUMERIC)
    owner = np.repeat(np.arange(len(texts)), words.counts)
    hasher = span_hasher(ALPHANUMERIC[words.data])
    pairs = np.flatnonzero(owner[1:] == owner[:-1])
    again = pairs[words.hashes[pairs + 1] == words.hashes[pairs]]
    repeats = np.bincount(owner[again], minlength=len(texts))
    symbols = find_words(texts, _SYMBOLS)
    found = [
        (owner, words.hashes),
        *((owner, hasher(words.starts, np.minimum(words.starts + size, words.ends)) + np.uint64(size)) for size in (4, 6)),
        (np.repeat(np.arange(len(texts)), symbols.counts), symbols.hashes),
        (np.flatnonzero(repeats), mix(np.log2(repeats[repeats > 0]).astype(np.uint64))),
    ]
    keys = [rows * BUCKETS + (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64) for rows, hashes in found]
    pair_buckets = (hash_runs(words.hashes, 2)[pairs] >> np.uint64(64 - PAIR_BITS)).astype(np.int64) + (1 << WORD_BITS)
    return np.divmod(np.unique(np.concatenate([*keys, owner[pairs] * BUCKETS + pair_buckets])), BUCKETS)


def log_ratios(bucket: np.ndarray, good: np.ndarray, seen: np.ndarray, n_good: float, n_seen: float) -> np.ndarray:
    """Log ratio of target to raw model for features found in ``good`` and ``seen`` documents."""
    expected = seen * (n_good / max(n_seen, 1)) + 1
    ratio = np.log((good + 1) / expected)
    errors = np.where(bucket < 1 << WORD_BITS, WORD_ERRORS, PAIR_ERRORS) / np.sqrt(expected)
    return np.sign(ratio) * np.maximum(np.abs(ratio) - np.maximum(errors, SHRINK), 0)


def importance(docs: DataFrame, labels: DataFrame, taught_at_most: int = TAUGHT) -> DataFrame:
    """Log importance weight of every text of ``docs(doc_id, text)`` by ``labels(doc_id, good)``.

    The raw model counts every document. The target model learns from the documents labelled
    good, out of about ``taught_at_most`` labels at most, chosen by a hash of their id. ``good``
    is returned too, null for other documents. A document is weighed as if it had taught
    neither model.
    """
    known = labels.where("good is not null").groupBy("doc_id").agg(F.min("good").alias("good"))
    share = taught_at_most / max(known.count(), taught_at_most)
    known = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < int(share * (1 << 32))))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(known, "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, good = np.zeros(BUCKETS + 1, np.int64), np.zeros(BUCKETS + 1, np.int64)
        for batch in by_size(batches, "text"):
            label = batch.column("good").fill_null(False).to_numpy(zero_copy_only=False)
            row, bucket = features(batch.column("text"))
            seen += np.bincount(np.append(bucket, [BUCKETS] * len(label)), minlength=BUCKETS + 1)
            good += np.bincount(np.append(bucket[label[row]], [BUCKETS] * label.sum()).astype(np.int64), minlength=BUCKETS + 1)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used]), pa.array(good[used])], ["bucket", "seen", "good"])

    counts = rows.select("text", "good").mapInArrow(count, "bucket long, seen long, good long")
    sums = counts.groupBy("bucket").agg(F.sum("seen").alias("seen"), F.sum("good").alias("good")).toArrow()
    seen, good = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    buckets = sums["bucket"].to_numpy()
    seen[buckets], good[buckets] = sums["seen"].to_numpy(), sums["good"].to_numpy()
    models = docs.sparkSession.sparkContext.broadcast((good.astype(np.float32), seen.astype(np.float32)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, seen = models.value
        totals = float(good[BUCKETS]), float(seen[BUCKETS])
        for batch in by_size(batches, "text"):
            row, bucket = features(batch.column("text"))
            label = batch.column("good").fill_null(False).to_numpy(zero_copy_only=False)
            value = log_ratios(bucket, good[bucket] - label[row], seen[bucket] - 1, *totals)
            weights = np.bincount(row, value, minlength=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("good"), pa.array(weights)], ["doc_id", "good", "log_weight"])

    return rows.mapInArrow(weigh, "doc_id long, good boolean, log_weight double")


def least_weight(weighed: DataFrame) -> float:
    """The log weight that best parts good from other labelled documents.

    Losing a share of the good ones counts ten times as much as keeping that share of the others.
    """
    step = F.floor(F.greatest(F.least("log_weight", F.lit(0.0)), F.lit(-50.0)) * 10).alias("step")
    bins = weighed.where("good is not null").groupBy(step).agg(F.sum(F.col("good").cast("int")).alias("good"), F.count("*").alias("all")).toPandas()
    bins = bins.sort_values("step")
    good, bad = bins["good"].to_numpy(float), (bins["all"] - bins["good"]).to_numpy(float)
    if not good.sum() or not bad.sum():
        return -np.inf
    gain = np.cumsum(bad) / bad.sum() - 10 * np.cumsum(good) / good.sum()
    return float((bins["step"].to_numpy()[gain.argmax()] + 1) / 10) if gain.max() > 0 else -np.inf


def kth_largest(values: DataFrame, k: int) -> float:
    """The ``k``-th largest of one numeric column, by counting in ever finer steps."""
    column = values.columns[0]
    low, high, total = values.agg(F.min(column), F.max(column), F.count(column)).first()
    if not total or k >= total:
        return -np.inf
    if k <= 0:
        return np.inf
    while low < high:
        width = (high - low) / 1000
        inside = values.where(F.col(column).between(low, high))
        step = F.least(F.floor((F.col(column) - low) / width), F.lit(999)).alias("step")
        bins = inside.groupBy(step).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(bins.collect(), key=lambda row: -row.step):
            if k <= row.n:
                break
            k -= row.n
        if (row.low, row.high) == (low, high):
            return low
        low, high = row.low, row.high
    return low


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0) -> DataFrame:
    """Draw ``k`` documents of ``docs(doc_id, text)`` that resemble those labelled good.

    Returns ``doc_id``, ``log_weight`` and ``kept`` for every row. Without ``k``, as many
    are drawn as weigh no less than labelled good documents do. Null and empty texts have
    no features and weigh 1. Without labels of both kinds nothing tells documents apart,
    and all are kept. Repeated rows get equal noise, so they stay or go together.
    """
    weighed = saved(importance(docs, labels), "weights")
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    keyed = weighed.withColumn("key", F.col("log_weight") * SHARPNESS - F.log(-F.log(uniform)))
    if k is None:
        k = weighed.where(F.col("log_weight") >= least_weight(weighed)).count()
    return keyed.select("doc_id", "log_weight", (F.col("key") >= kth_largest(keyed.select("key"), k)).alias("kept"))


def good_labels(labels: DataFrame) -> DataFrame:
    """Documents labelled of good quality and not toxic are target text; an unknown label decides nothing alone."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document and whether it is kept as training text."""
    return resample(read_table(spark, data_dir, "documents"), good_labels(read_table(spark, data_dir, "labels")))
