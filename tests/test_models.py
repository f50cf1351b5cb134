"""Held-out accuracy: the classifiers beat always predicting the majority class."""

from __future__ import annotations

from pyspark.sql import functions as F
from postlens.plans import sentiment_model as model_jobs


def _accuracy_and_majority(pred):
    row = pred.agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    counts = [r["count"] for r in pred.groupBy("label").count().collect()]
    return row.acc, max(counts) / row.n


def test_sentiment_classifiers_beat_majority(spark, sf001):
    for job in (model_jobs.sentiment_logistic, model_jobs.sentiment_tree):
        acc, majority = _accuracy_and_majority(job(spark, sf001))
        assert acc > majority, job.__name__


def test_sentiment_training_report(spark, sf001):
    rows = {r.split: r for r in model_jobs.sentiment_model_training(spark, sf001).collect()}
    assert set(rows) == {"train", "test"}
    total = model_jobs.labelled_corpus(spark, sf001).count()
    assert rows["train"].rows + rows["test"].rows == total
    assert rows["train"].accuracy >= rows["test"].accuracy > 0.5


def test_importances_cover_vocabulary(spark, sf001):
    top = model_jobs.top_term_importance(spark, sf001).collect()
    unused = {r.word for r in model_jobs.unused_terms(spark, sf001).collect()}
    vocab = {r.term for r in model_jobs.tfidf_vocabulary(spark, sf001).collect()}
    assert len(top) == 20 and all(0 <= r.importance <= 1 for r in top)
    assert {r.word for r in top if r.importance > 0}.isdisjoint(unused)
    assert unused <= vocab and {r.word for r in top} <= vocab


def test_used_and_unused_terms_make_up_the_vocabulary(spark, sf0001):
    unused = [r.word for r in model_jobs.unused_terms(spark, sf0001).collect()]
    used = [r.word for r in model_jobs._forest_importances(spark, sf0001).where("importance > 0").collect()]
    assert used and sorted(unused + used) == sorted(r.term for r in model_jobs.tfidf_vocabulary(spark, sf0001).collect())
