"""The approximate reports stay within their stated error bounds of the exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from postlens.operators import approx as AP
from postlens.operators import reports as R
from postlens.plans import reports as jobs
from postlens.sources import tables


def test_distinct_authors_within_bound(spark, sf001):
    approx = {r.lang: (r.authors, r.posts) for r in jobs.approx_distinct_users_by_language(spark, sf001).collect()}
    tw = tables.tweets(spark, sf001).where(F.col("lang").isNotNull())
    exact = {
        r.lang: (r.a, r.p)
        for r in tw.groupBy("lang").agg(F.count_distinct("user.id_str").alias("a"), F.count("*").alias("p")).collect()
    }
    assert set(approx) == set(exact)
    for lang, (a, p) in exact.items():
        got_a, got_p = approx[lang]
        assert got_p == p
        assert abs(got_a - a) <= 0.05 * a + 2
        if a == 1:
            assert got_a == 1


def _check_top_words(result, exact, k):
    n = sum(exact.values())
    slack = 0.001 * n
    assert len(result) == min(k, len(exact))
    for w, c in result.items():
        assert exact[w] <= c <= exact[w] + slack
    kth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    for w, c in exact.items():
        if c > kth + slack:
            assert w in result


def test_top_words_within_bound(spark, sf001):
    result = {r.word: r["count"] for r in jobs.approx_top_words(spark, sf001).collect()}
    exact = {r.word: r["count"] for r in R.word_counts(tables.tweets(spark, sf001)).collect()}
    _check_top_words(result, exact, 100)


def test_heavy_hitters_small_summary_many_partitions(spark):
    # Few counters and many partitions make the summaries truncate and merge.
    rows = [(f"w{i % 37}",) for i in range(5000)] + [("hot",)] * 3000 + [(f"rare{i}",) for i in range(800)]
    df = spark.createDataFrame(rows, "word string").repartition(16)
    counters = 20
    got = {r.word: r["count"] for r in AP.heavy_hitters(df, k=10, counters=counters).collect()}
    exact = {}
    for (w,) in rows:
        exact[w] = exact.get(w, 0) + 1
    n = len(rows)
    for w, c in got.items():
        assert exact[w] <= c <= exact[w] + n / (counters + 1)
    assert "hot" in got
