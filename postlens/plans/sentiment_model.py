"""Sentiment model jobs: TF-IDF weights and vocabulary, four classifiers, the
saved model and its use on unseen posts and from SQL.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.ml import sentiment as MS
from postlens.ml import term_trees as TT
from postlens.plans.sentiment import LABELLED_CORPUS_QUERY, load_stop_words, labelled_corpus
from postlens.session import ensure_utc, work_path
from postlens.sources import tables
from postlens.sources.writers import write_table


def _split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled corpus with its split, written once so that every fit reads a small table."""
    rows = MS.with_split(labelled_corpus(spark, data_dir))
    return write_table(rows, work_path(spark, "labelled_split"))


# Split rule and term rule restated in SQL: md5 bucket of '42:<post_id>' below 3000 is test.
_SPLIT_ROWS_SQL = f"""
SELECT *, CASE WHEN ('0x' || substr(md5('42:' || CAST(post_id AS VARCHAR)), 1, 8))::BIGINT % 10000 < 3000
               THEN 'test' ELSE 'train' END AS split
FROM ({LABELLED_CORPUS_QUERY})
"""

_ROW_TERMS_SQL = f"""
SELECT post_id, split, term FROM (
  SELECT post_id, split, unnest(regexp_extract_all(tweet_txt, '\\w{{2,}}')) AS term FROM ({_SPLIT_ROWS_SQL}))
WHERE term NOT IN (SELECT term FROM term_lists WHERE list_name = 'stop')
"""

TFIDF_VOCABULARY_SQL = f"""
SELECT term, count(DISTINCT post_id) AS doc_freq FROM ({_ROW_TERMS_SQL}) WHERE split = 'train' GROUP BY term
"""

TFIDF_WEIGHTS_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM ({_SPLIT_ROWS_SQL}) WHERE split = 'train'),
v AS ({TFIDF_VOCABULARY_SQL}),
tf AS (SELECT post_id, split, term, count(*) AS tf FROM ({_ROW_TERMS_SQL}) GROUP BY ALL),
raw AS (SELECT tf.post_id, tf.split, tf.term, tf.tf * (ln((1 + n.n) / (1 + v.doc_freq)) + 1) AS raw
        FROM tf JOIN v USING (term), n)
SELECT post_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY post_id)) AS weight,
       split = 'train' AS in_train
FROM raw
"""


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted vocabulary with each term's training document frequency."""
    rows = MS.with_split(labelled_corpus(spark, data_dir))
    return MS.vocabulary(rows, tables.term_list(spark, data_dir, "stop"))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights per post and vocabulary term, document frequencies from train rows."""
    rows = _split_rows(spark, data_dir)
    return MS.tfidf_long(rows, tables.term_list(spark, data_dir, "stop"))


def sentiment_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression (C = 5) hold-out predictions."""
    rows = MS.training_frame(_split_rows(spark, data_dir))
    model = MS.fit_model(rows.where("split = 'train'"), load_stop_words(spark, data_dir))
    pred = MS.predict(model, rows.where("split = 'test'"))
    return pred.select(
        "post_id",
        F.col("sentiment_description").alias("label"),
        F.col("predicted_label").alias("prediction"),
    )


def _holdout(spark: SparkSession, data_dir: str, name: str, **kw) -> DataFrame:
    """Hold-out predictions of trees."""
    rows, terms = MS.term_weights(MS.training_frame(_split_rows(spark, data_dir)), load_stop_words(spark, data_dir))
    trees, shares, least = MS.fit_trees(rows.where("split = 'train'"), len(terms), name, **kw)
    test = rows.where("split = 'test'").select("post_id", F.col("sentiment_description").alias("label"), "terms", "steps")
    return TT.scored(test, trees, shares).select(
        "post_id", "label", F.when(F.col("score") > least, "positive").otherwise("negative").alias("prediction"))


def sentiment_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpruned decision tree hold-out predictions."""
    return _holdout(spark, data_dir, "tree")


def sentiment_forest(spark: SparkSession, data_dir: str, max_depth: int = 12) -> DataFrame:
    """Random forest (100 trees) hold-out predictions."""
    return _holdout(spark, data_dir, "forest", forest_depth=max_depth)


def sentiment_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 rounds) hold-out predictions."""
    return _holdout(spark, data_dir, "boosted")


# ------------------------------------------------------------------ saved model

# Models saved in this application, by data folder: later jobs load the saved
# model instead of fitting it again.
_SAVED_MODELS: dict[tuple[str, str], str] = {}


def train_and_save(spark: SparkSession, data_dir: str, path: str | None = None):
    """Fit the logistic sentiment model on the train rows and save it; returns (path, rows)."""
    rows = MS.training_frame(_split_rows(spark, data_dir))
    model = MS.fit_model(rows.where("split = 'train'"), load_stop_words(spark, data_dir))
    path = path or work_path(spark, "sentiment_model")
    model.write().overwrite().save(path)
    _SAVED_MODELS[(spark.sparkContext.applicationId, data_dir)] = path
    return path, rows


def saved_model(spark: SparkSession, data_dir: str) -> tuple[str, PipelineModel]:
    """The sentiment model saved for ``data_dir`` in this application, fitted and saved if there is none."""
    path = _SAVED_MODELS.get((spark.sparkContext.applicationId, data_dir))
    if path is not None:
        try:
            return path, PipelineModel.load(path)
        except Exception:
            # A saved model that can no longer be read is fitted and saved again.
            pass
    path, _ = train_and_save(spark, data_dir)
    return path, PipelineModel.load(path)


def sentiment_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, and report rows and accuracy per split."""
    path, rows = train_and_save(spark, data_dir)
    return MS.accuracy_by_split(PipelineModel.load(path), rows)


def sentiment_model_tuning(spark: SparkSession, data_dir: str, candidates: tuple[float, ...] = (0.05, 0.5, 5.0, 50.0),
                           path: str | None = None) -> DataFrame:
    """Cross-validated accuracy of each loss factor; the best, fitted to all rows, is saved at ``path``.

    Of equally accurate factors the smallest, which regularises most, is the best.
    """
    labelled = labelled_corpus(spark, data_dir).select(
        F.col("tweet_txt").alias("text"), (F.col("sentiment_description") == "positive").cast("double").alias("label"))
    rows, stop_words = write_table(labelled, work_path(spark, "tuning_rows")), load_stop_words(spark, data_dir)
    found = MS.cross_validate(rows, stop_words, sorted(set(candidates)))
    best = max(found, key=lambda x: (x[2], -x[0]))[0]
    MS.fit_model(rows, stop_words, c=best).write().save(path or work_path(spark, "tuned_sentiment_model"))
    report = [(c, total, right / total if total else None, c == best) for c, total, right in found]
    return spark.createDataFrame(report, "c double, rows bigint, accuracy double, best boolean")


def save_load_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the fitted model and of the same model loaded back from disk."""
    rows = MS.training_frame(_split_rows(spark, data_dir))
    model = MS.fit_model(rows.where("split = 'train'"), load_stop_words(spark, data_dir))
    path = work_path(spark, "sentiment_model")
    model.write().save(path)
    reloaded = PipelineModel.load(path)
    test = rows.where("split = 'test'")
    before = MS.predict(model, test).select("post_id", F.col("predicted_label").alias("prediction"))
    after = MS.predict(reloaded, test).select(
        "post_id", F.col("predicted_label").alias("reloaded_prediction")
    )
    return before.join(after, "post_id")


def predict_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of unseen post texts from the saved model."""
    ensure_utc(spark)
    _, model = saved_model(spark, data_dir)
    posts = tables.tweets(spark, data_dir).where(F.col("full_text").isNotNull()).select(
        "id", F.col("full_text").alias("text")
    )
    return MS.predict(model, posts).select(
        "id", F.col("cleaned_text").alias("text"), F.col("predicted_label").alias("label")
    )


def sql_predict_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's label of each normalised relay line, through a SQL function."""
    from postlens.functions.model_udf import register_predict_sentiment

    path, _ = saved_model(spark, data_dir)
    name = register_predict_sentiment(spark, path)
    tables.wire_lines(spark, data_dir).createOrReplaceTempView("postlens_wire_lines")
    return spark.sql(
        f"SELECT wire_seq, {name}(lower(replace(value, ',', ''))) AS label FROM postlens_wire_lines"
    )


def _forest_importances(spark: SparkSession, data_dir: str, max_depth: int = 12) -> DataFrame:
    """``word`` and ``importance`` of the whole vocabulary, 0 for terms that the forest never uses."""
    split_rows = _split_rows(spark, data_dir)
    rows, terms = MS.term_weights(MS.training_frame(split_rows), load_stop_words(spark, data_dir))
    trees, *_ = MS.fit_trees(rows.where("split = 'train'"), len(terms), "forest", forest_depth=max_depth)
    used = spark.createDataFrame([(terms[k], x) for k, x in TT.importances(trees).items()], "term string, importance double")
    words = MS.vocabulary(split_rows, tables.term_list(spark, data_dir, "stop"))
    return words.join(used, "term", "left").select(F.col("term").alias("word"), F.coalesce("importance", F.lit(0.0)).alias("importance"))


def top_term_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty terms the sentiment forest relies on most."""
    imp = _forest_importances(spark, data_dir)
    return imp.orderBy(F.desc("importance"), F.asc("word")).limit(20)


def unused_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary terms the sentiment forest never uses."""
    return _forest_importances(spark, data_dir).where(F.col("importance") <= 0).select("word")


BASELINE_ACCURACY_SQL = f"""
SELECT 'positive' AS constant, avg(CASE WHEN sentiment_description = 'positive' THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
FROM ({LABELLED_CORPUS_QUERY})
"""


def baseline_accuracy(spark: SparkSession, data_dir: str, constant: str = "positive") -> DataFrame:
    """Accuracy of always predicting ``constant``."""
    labelled = labelled_corpus(spark, data_dir)
    return labelled.agg(
        F.lit(constant).alias("constant"),
        F.avg((F.col("sentiment_description") == constant).cast("double")).alias("accuracy"),
    )
