"""Approximate reports for archives too large to count exactly.

- Distinct authors per language: HyperLogLog++ (``approx_count_distinct``), a
  fixed-size sketch per group merged in the partial aggregation.
- Top words: a Misra-Gries summary per partition (mergeable heavy hitters,
  Agarwal et al., 2012). Each task keeps at most ``counters`` words; when it
  overflows, every counter drops by the (counters+1)-th largest value, which is
  added to the task's error ``delta``. Summaries are summed by word in one small
  shuffle (at most ``counters`` rows per task). A word's summed counter is at
  most its true count and at least the true count minus the total ``delta``,
  which is below ``N / (counters + 1)``; reporting ``counter + delta`` gives
  ``true <= reported <= true + N / (counters + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.reports import word_occurrences
from postlens.session import checkpointed

SUMMARY_SCHEMA = "word string, count bigint"


def distinct_authors_by_language(tweets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per non-null language: estimated distinct author ids and exact post count."""
    return (
        tweets.where(F.col("lang").isNotNull())
        .groupBy("lang")
        .agg(
            F.approx_count_distinct(F.col("user.id_str"), rsd).alias("authors"),
            F.count(F.lit(1)).alias("posts"),
        )
    )


def misra_gries(counters: int):
    """mapInPandas function: one Misra-Gries summary per task, plus a null-word row holding its delta."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.Series(dtype="int64")
        delta = 0
        for batch in batches:
            kept = kept.add(batch["word"].value_counts(), fill_value=0)
            if len(kept) > counters:
                cut = kept.nlargest(counters + 1).iloc[-1]
                delta += int(cut)
                kept = kept[kept > cut] - cut
        out = pd.DataFrame({"word": kept.index.astype(object), "count": kept.values.astype("int64")})
        err = pd.DataFrame({"word": [None], "count": [delta]})
        yield pd.concat([out, err], ignore_index=True)

    return summarize


def heavy_hitters(words: DataFrame, k: int = 100, counters: int = 2000) -> DataFrame:
    """The ``k`` most frequent values of ``words.word`` with counts over by at most N / (counters + 1)."""
    summaries = words.select("word").mapInPandas(misra_gries(counters), SUMMARY_SCHEMA)
    # The merged summary is small (at most ``counters`` rows per task); checkpointing
    # it runs the one pass over the words exactly once for both uses below.
    merged = checkpointed(summaries.groupBy("word").agg(F.sum("count").alias("count")))
    delta = merged.where(F.col("word").isNull()).select(F.coalesce(F.sum("count"), F.lit(0))).scalar()
    return (
        merged.where(F.col("word").isNotNull())
        .orderBy(F.desc("count"), F.asc("word"))
        .limit(k)
        .select("word", (F.col("count") + delta).cast("bigint").alias("count"))
    )


def approx_top_words(tweets: DataFrame, k: int = 100, counters: int = 2000) -> DataFrame:
    """The ``k`` most frequent stripped words of the post texts, approximately counted."""
    return heavy_hitters(word_occurrences(tweets), k, counters)
