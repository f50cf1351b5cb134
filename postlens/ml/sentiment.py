"""TF-IDF sentiment classifiers trained on the lexicon-labelled corpus.

Weights are ``tf * (ln((1 + n) / (1 + df)) + 1)``, L2-normalised per row, with
``n`` and ``df`` from the training rows only. Spark's IDF stage computes
``ln((1 + n) / (1 + df))``; the ``+ 1`` is applied by an ``ElementwiseProduct``
with the fitted IDF vector plus one, then a ``Normalizer`` scales each row. The
saved model is one ``PipelineModel``: text cleaning, tokenizer, stop-word
removal, vocabulary, weighting, normalisation, classifier and label decoding.

Trees are grown by ``term_trees`` from the terms that each row has, as Spark's own trees hold a
number for every term of the vocabulary in each row and node.

The long form of the weights (one row per post and term) is computed with
DataFrame operations, for reports and checks that do not need vectors.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    CountVectorizerModel,
    ElementwiseProduct,
    IndexToString,
    Normalizer,
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.lexicon import letters_only_sql
from postlens.ml import term_trees as TT
from postlens.ml.split import fit_partitions, hash_bucket, train_test_split
from postlens.session import work_path
from postlens.sources.writers import write_table

SEED = 42
LABELS = ["negative", "positive"]  # label index 0 and 1
TERM_PATTERN = "\\w{2,}"
# Vocabulary bound large enough never to cut a real vocabulary (a cut would break ties arbitrarily).
VOCAB_LIMIT = 1 << 30


def with_split(labelled: DataFrame, test: float = 0.3, seed: int = SEED) -> DataFrame:
    """Adds ``split`` by the post_id hash and ``label`` (0.0 negative, 1.0 positive)."""
    return train_test_split(labelled, "post_id", test, seed).withColumn(
        "label", (F.col("sentiment_description") == "positive").cast("double")
    )


# ------------------------------------------------------------------ long form

def vocabulary(split_rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Terms of the train rows with their document frequency (train rows containing them).

    Terms are maximal runs of two or more word characters outside ``stop_words(term)``.
    """
    terms = F.array_distinct(F.regexp_extract_all("tweet_txt", F.lit(TERM_PATTERN), 0))
    found = split_rows.where("split = 'train'").select(F.explode(terms).alias("term"))
    return found.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq")).join(stop_words.select("term"), "term", "left_anti")


def term_frequencies(split_rows: DataFrame) -> DataFrame:
    """(post_id, split, term, tf), with the rows hash-partitioned by post_id once.

    Rows are exchanged by post_id before their terms are exploded, so that the counts
    don't shuffle the exploded terms.
    """
    terms = F.regexp_extract_all("tweet_txt", F.lit(TERM_PATTERN), 0)
    by_post = split_rows.select("post_id", "split", "tweet_txt").repartition("post_id")
    exploded = by_post.select("post_id", "split", F.explode(terms).alias("term"))
    return exploded.groupBy("post_id", "split", "term").agg(F.count(F.lit(1)).alias("tf"))


def tfidf_long(split_rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    """One row per post and vocabulary term present: post_id, term, weight, in_train."""
    n = split_rows.where("split = 'train'").count()
    tf = term_frequencies(split_rows)
    vocab = vocabulary(split_rows, stop_words).select(
        "term", (F.log((F.lit(1.0) + F.lit(n)) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0)).alias("idf1")
    )
    raw = tf.join(vocab, "term").withColumn("raw", F.col("tf") * F.col("idf1"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("post_id")))
    return raw.select(
        "post_id",
        "term",
        (F.col("raw") / norm).alias("weight"),
        (F.col("split") == "train").alias("in_train"),
    )


# ------------------------------------------------------------------ vectors and models

def cleaner(text_col: str = "text", out_col: str = "cleaned_text") -> SQLTransformer:
    """Letters-only cleaning as a pipeline stage (idempotent on cleaned text)."""
    return SQLTransformer(
        statement=f"SELECT *, {letters_only_sql(text_col)} AS {out_col} FROM __THIS__"
    )


def fit_featurizer(train: DataFrame, stop_words, text_col: str = "text", by_name: bool = False) -> list:
    """Fitted stages from raw text to L2-normalised TF-IDF ``features``, vocabulary from ``train``.

    Terms are numbered by frequency, in any order among equals, or ``by_name``, the same in each run.
    """
    clean = cleaner(text_col)
    tok = RegexTokenizer(inputCol="cleaned_text", outputCol="tokens", pattern=TERM_PATTERN,
                         gaps=False, toLowercase=False, minTokenLength=1)
    stop = StopWordsRemover(inputCol="tokens", outputCol="terms", stopWords=list(stop_words),
                            caseSensitive=True)
    prepared = stop.transform(tok.transform(clean.transform(train))).select("terms").persist(StorageLevel.MEMORY_AND_DISK)
    cv = CountVectorizer(inputCol="terms", outputCol="tf", minDF=1.0, vocabSize=VOCAB_LIMIT).fit(prepared)
    if by_name:
        cv = CountVectorizerModel.from_vocabulary(sorted(cv.vocabulary), "terms", "tf")
    idf = IDF(inputCol="tf", outputCol="_idf", minDocFreq=0).fit(cv.transform(prepared))
    prepared.unpersist()
    scale = Vectors.dense([w + 1.0 for w in idf.idf.toArray()])
    weigh = ElementwiseProduct(scalingVec=scale, inputCol="tf", outputCol="tfidf")
    norm = Normalizer(p=2.0, inputCol="tfidf", outputCol="features")
    return [clean, tok, stop, cv, weigh, norm]


#: Factor on the total log loss of the logistic classifier, against |w|^2 / 2.
LOSS_FACTOR = 5.0


def classifier(n_train: int, c: float = LOSS_FACTOR) -> LogisticRegression:
    """|w|^2 / 2 + c * total log loss, as a mean-loss objective."""
    return LogisticRegression(regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=0.0,
                              maxIter=200, standardization=False, fitIntercept=True,
                              family="binomial")


def fit_model(train: DataFrame, stop_words, text_col: str = "text", c: float = LOSS_FACTOR) -> PipelineModel:
    """Fit featurizer and logistic classifier on ``train`` (needs ``text_col`` and a 0/1 ``label``)."""
    n = train.count()
    train = fit_partitions(train, n)
    stages = fit_featurizer(train, stop_words, text_col)
    features = PipelineModel(stages=stages).transform(train)
    clf = classifier(n, c).fit(features)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=LABELS)
    return PipelineModel(stages=stages + [clf, decode])


#: Rows of a file of term weights.
ROWS_PER_FILE = 50_000


def term_weights(rows: DataFrame, stop_words) -> tuple[DataFrame, list[str]]:
    """``rows`` of ``training_frame`` with their ``terms`` and weights in ``steps``, and the vocabulary of the train rows.

    ``key`` differs between rows and depends on their values alone.
    """
    spark = rows.sparkSession
    stages = fit_featurizer(rows.where("split = 'train'"), stop_words, by_name=True)
    copy = F.row_number().over(Window.partitionBy("post_id", "text").orderBy("label"))
    files = max(spark.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_FILE))
    keyed = rows.withColumn("key", F.xxhash64("post_id", "text", copy)).repartition(files, "key")
    vector = F.unwrap_udt("features")
    weights = PipelineModel(stages=stages).transform(keyed).select(
        "post_id", "sentiment_description", "split", "key", F.col("label").cast("int").alias("label"),
        vector["indices"].alias("terms"), F.transform(vector["values"], lambda x: F.ceil(x * TT.STEPS).cast("int")).alias("steps"))
    return write_table(weights, work_path(spark, "term_weights")), next(x.vocabulary for x in stages if hasattr(x, "vocabulary"))


def fit_trees(train: DataFrame, terms: int, name: str, forest_depth: int = 12) -> tuple[TT.Trees, list[float], float]:
    """Trees on ``term_weights``, the weight of each, and the score above which a row is positive."""
    train, trees = train.select("key", "label", "terms", "steps"), TT.Trees()
    if name == "tree":
        TT.grow(train, trees, 1, depth=30)
        return trees, [1.0], 0.5
    if name == "forest":
        TT.grow(train, trees, 100, forest_depth, terms=terms, seed=SEED)
        return trees, [0.01] * 100, 0.5
    if name == "boosted":
        return *TT.boost(train, rounds=100, depth=3, rate=0.3), 0.0
    raise ValueError(f"unknown classifier {name}")


def cross_validate(rows: DataFrame, stop_words, candidates: list[float], folds: int = 5) -> list[tuple[float, int, int]]:
    """Rows predicted and rows predicted rightly over all folds, for each loss factor of the logistic classifier.

    ``rows`` need a cleaned ``text`` and a 0/1 ``label``. Equal texts share a fold, so none is both
    trained on and tested. Each fold's vocabulary and weights come from the other folds and
    serve all candidates, which are fitted side by side.
    """
    fold = F.pmod(hash_bucket("text", SEED), F.lit(folds))
    right, total = dict.fromkeys(candidates, 0), dict.fromkeys(candidates, 0)
    for k in range(folds):
        train, test = rows.where(fold != k), rows.where(fold == k)
        n = train.count()
        stages = PipelineModel(stages=fit_featurizer(fit_partitions(train, n), stop_words))
        seen = stages.transform(fit_partitions(train, n)).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
        unseen = stages.transform(test).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)

        def score(c: float):
            predicted = classifier(n, c).fit(seen).transform(unseen)
            return predicted.agg(F.count("*"), F.count_if(F.col("prediction") == F.col("label"))).first()

        with ThreadPoolExecutor(len(candidates)) as pool:
            for c, (tested, hit) in zip(candidates, pool.map(score, candidates)):
                total[c] += tested
                right[c] += hit
        seen.unpersist()
        unseen.unpersist()
    return [(c, total[c], right[c]) for c in candidates]


def training_frame(split_rows: DataFrame) -> DataFrame:
    """Rows in the shape the model expects: post_id, text, label, split."""
    return split_rows.select("post_id", F.col("tweet_txt").alias("text"), "label",
                             "sentiment_description", "split")


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``predicted_label`` ('negative' or 'positive') for the ``text`` column."""
    return model.transform(df)


def accuracy_by_split(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """One row per split: row count and share of rows whose predicted label equals the target."""
    pred = predict(model, rows)
    return pred.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted_label") == F.col("sentiment_description")).cast("double")).alias("accuracy"),
    )


def vocabulary_terms(model: PipelineModel) -> list[str]:
    for st in model.stages:
        if hasattr(st, "vocabulary"):
            return list(st.vocabulary)
    raise ValueError("model has no vocabulary stage")
