"""How quality filters interact: what each removes in every order they can be applied in.

A document is removed by the first filter of the order that it fails. Of all orders in
lexicographic sequence, those that share a beginning are neighbours, so the orders in which
a given set of failures is removed at a given step are a few intervals of ranks. Documents
are counted by their set of failures; the counts are added at the ends of the intervals,
and running sums give every order's totals.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.common import by_size, saved
from postlens.llm.words import SPACES, find_words, mix, text_bytes
from postlens.sources.tables import read_table

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = b"#$%&*|"
#: Words are runs of anything but white space, in the case they are written in; NUL counts as a letter.
_AS_WRITTEN = np.arange(256, dtype=np.uint8)
_AS_WRITTEN[0] = 0xFF
_AS_WRITTEN[list(SPACES)] = 0
_FAULTS = "doc_id long, part string, faults int, low long, high long"
_REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def removal_ranks(faults: int, size: int) -> Iterator[tuple[int, int, int]]:
    """Step and interval of order ranks at which a document that fails the filters in ``faults`` is removed.

    ``faults`` has a bit for each of ``size`` filters. Ranks count the orders
    lexicographically: a beginning's rank follows from how many of the filters left at each
    of its steps come before the one taken (its Lehmer code).
    """

    def walk(left: list[int], rank: int) -> Iterator[tuple[int, int, int]]:
        share = factorial(len(left) - 1)
        for k, taken in enumerate(left):
            start = rank + k * share
            if faults >> taken & 1:
                yield size - len(left), start, start + share
            else:
                yield from walk(left[:k] + left[k + 1 :], start)

    return walk(list(range(size)), 0) if faults else iter(())


def audit_orders(counts: DataFrame, names: str) -> DataFrame:
    """All orders of the filters ``names``, one letter each, from ``counts(part, faults, n, good, toxic)``.

    Bit k of ``faults`` says that ``n`` documents, ``good`` and ``toxic`` ones among them,
    fail filter k. A part has one row per order and step, zeros included.
    """
    size = len(names)
    orders = np.array(list(permutations(range(size))))
    texts = ["".join(names[k] for k in order) for order in orders]

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        amounts = rows[["n", "good", "toxic"]].to_numpy(np.int64)
        changes = np.zeros((len(orders) + 1, size, 3), np.int64)
        for faults, amount in zip(rows["faults"], amounts):
            for step, start, stop in removal_ranks(int(faults), size):
                changes[start, step] += amount
                changes[stop, step] -= amount
        removed, good, toxic = np.moveaxis(changes.cumsum(axis=0)[:-1], 2, 0)
        bits = rows["faults"].to_numpy()[:, None] >> np.arange(size) & 1
        failing = (bits * amounts[:, :1]).sum(axis=0)
        alone = (bits * amounts[:, :1] * (bits.sum(axis=1, keepdims=True) == 1)).sum(axis=0)
        shapley = np.array([removed[orders == k].sum() for k in range(size)])
        return pd.DataFrame({
            "part": rows["part"].iloc[0],
            "filter_order": np.repeat(texts, size),
            "step": np.tile(np.arange(1, size + 1), len(orders)),
            "kept": (amounts[:, 0].sum() - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (failing[orders] - removed).ravel(),
            "unique_fails": alone[orders].ravel(),
            "good_lost": good.ravel(),
            "toxic_lost": toxic.ravel(),
            "shapley": shapley[orders].ravel(),
        })

    return counts.groupBy("part").applyInPandas(audit, _REPORT)


def text_faults(docs: DataFrame) -> DataFrame:
    """Faults that each of ``docs(doc_id, part, text)`` shows by itself, with a 128-bit digest of its text.

    Bits: 1 under 100 words, 2 under 80 percent distinct words, 4 over 10 percent capital
    letters, 8 any of the symbols ``#$%&*|``.
    """
    symbols = np.isin(np.arange(256), list(SYMBOLS))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            texts = batch.column("text")
            data, offsets = text_bytes(texts)
            words = find_words(texts, _AS_WRITTEN)

            def count(found: np.ndarray) -> np.ndarray:
                return np.diff(np.searchsorted(np.flatnonzero(found), offsets))

            text_of = np.repeat(np.arange(len(texts)), words.counts)
            _, firsts = np.unique(words.hashes ^ mix(text_of.astype(np.uint64)), return_index=True)
            distinct = np.bincount(text_of[firsts], minlength=len(texts))
            capitals, characters = count((data >= ord("A")) & (data <= ord("Z"))), count((data & 0xC0) != 0x80)
            faults = (
                (words.counts < MIN_WORDS)
                + 2 * (100 * distinct < MIN_DISTINCT_PERCENT * words.counts)
                + 4 * (100 * capitals > MAX_CAPITALS_PERCENT * characters)
                + 8 * (count(symbols[data]) > 0)
            )
            whole = data.tobytes()
            digests = b"".join(blake2b(whole[a:b], digest_size=16).digest() for a, b in zip(offsets[:-1], offsets[1:]))
            low, high = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("part"), pa.array(faults, pa.int32()), pa.array(low), pa.array(high),
            ], ["doc_id", "part", "faults", "low", "high"])

    return docs.select("doc_id", "part", "text").mapInArrow(judge, _FAULTS)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Interaction of five filters on ``docs(doc_id, lang, text)``, by language; null is the empty string.

    Filters A to D are the faults of ``text_faults``. Filter E removes a document whose text
    equals that of one with a smaller ``doc_id``, whatever happened to that one. ``labels``
    names good and toxic documents (``quality`` or ``toxic`` is 1 in any of its rows).

    A null text is empty. A document without an id has no place in the order of ids: it is
    no copy and makes none, and it has no labels. Of rows that share an id and a text, all
    fail filter E or none does. Other columns are ignored; no documents give no rows.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.col("text").cast("string")
    )
    faults = saved(text_faults(docs), "faults")
    firsts = faults.where("doc_id is not null").groupBy("low", "high").agg(F.min("doc_id").alias("doc_id"))
    graded = (
        labels.where("doc_id is not null and (quality = 1 or toxic = 1)").groupBy(F.col("doc_id").cast("long").alias("label_id"))
        .agg(F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    )
    # The id takes part in the first join, and rows without one go by their text, so no group of copies meets in one task.
    labelled = F.coalesce("doc_id", "low") == F.col("label_id")
    counts = (
        faults.join(firsts.withColumn("first", F.lit(True)), ["low", "high", "doc_id"], "left")
        .withColumn("faults", F.col("faults") + F.when(F.col("first") | F.col("doc_id").isNull(), 0).otherwise(16))
        .join(graded, labelled & F.col("doc_id").isNotNull(), "left")
        .groupBy("part", "faults")
        .agg(F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")))
    )
    return audit_orders(counts, "ABCDE")


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filter audit over all documents of a data folder."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
