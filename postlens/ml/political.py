"""Classifiers of the political label on five author-activity features.

Features are assembled unscaled; the label is the political flag itself (1
positive). Each model is fitted on the train side of the id-hash split and
predicts the test side. The feature table is persisted once so the iterative
fits do not rescan and re-parse the archive.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.ml import metrics as M
from postlens.ml.split import fit_partitions, settled, train_test_split
from postlens.operators.political import FEATURE_COLUMNS

SEED = 42


def assemble(features: DataFrame) -> DataFrame:
    """Usable rows (non-null tweets_per_day) with ``features`` vector and double ``label``."""
    usable = features.where(F.col("tweets_per_day").isNotNull())
    vec = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    return vec.transform(usable).select(
        "id", F.col("political").cast("double").alias("label"), "features", *FEATURE_COLUMNS
    )


def split(assembled: DataFrame, test: float = 0.3, seed: int = SEED):
    """(train, test) by the id-hash rule."""
    with_split = train_test_split(assembled, "id", test, seed)
    return with_split.where("split = 'train'"), with_split.where("split = 'test'")


def estimators() -> dict:
    """The five classifiers with their settings, by model name."""
    return {
        "logistic": LogisticRegression(maxIter=100, regParam=0.0, elasticNetParam=0.0,
                                       fitIntercept=True, standardization=True),
        "tree": DecisionTreeClassifier(maxDepth=5, maxBins=32, minInstancesPerNode=1,
                                       impurity="gini", seed=SEED),
        "forest": RandomForestClassifier(numTrees=20, maxDepth=5, maxBins=32, impurity="gini",
                                         featureSubsetStrategy="auto", seed=SEED),
        "naive_bayes": NaiveBayes(smoothing=1.0, modelType="multinomial"),
        "boosted": GBTClassifier(maxIter=20, stepSize=0.1, maxDepth=5, maxBins=32,
                                 lossType="logistic", seed=SEED),
    }


def non_negative(df: DataFrame) -> DataFrame:
    """Rows whose features are all >= 0 (multinomial naive Bayes rejects negatives)."""
    cond = None
    for c in FEATURE_COLUMNS:
        x = F.col(c) >= 0
        cond = x if cond is None else cond & x
    return df.where(cond)


def fit_predict(name: str, train: DataFrame, test: DataFrame) -> DataFrame:
    """Hold-out predictions of one model: id, label, prediction, probability of class 1."""
    if name == "naive_bayes":
        train, test = non_negative(train), non_negative(test)
    if name == "forest":
        train = settled(train, ["id", "label", *FEATURE_COLUMNS])
    else:
        train = fit_partitions(train, train.count())
    model = estimators()[name].fit(train)
    pred = model.transform(test)
    return pred.select(
        "id",
        "label",
        "prediction",
        vector_to_array("probability")[1].alias("probability"),
    )


def evaluate_all(train: DataFrame, test: DataFrame, parallel: int = 5) -> DataFrame:
    """One row per model: confusion counts, metrics and AUC of hard predictions.

    Train and test rows are persisted (memory, spilling to disk) for the five
    fits; a lost block is recomputed from the written feature table. The fits
    are submitted from ``parallel`` driver threads: each is a chain of small
    jobs, and concurrent jobs let the scheduler fill idle cores between them.
    """
    train = fit_partitions(train, train.count()).persist(StorageLevel.MEMORY_AND_DISK)
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    names = list(estimators())
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        preds = list(pool.map(lambda name: fit_predict(name, train, test), names))
    rows = None
    for name, pred in zip(names, preds):
        # With 0/1 predictions the ROC curve has one inner point, so its area is
        # the mean of sensitivity and specificity (null when a class is absent).
        m = M.binary_metrics(pred).withColumn(
            "auc", (F.col("sensitivity") + F.col("specificity")) / F.lit(2.0)
        )
        m = m.select(F.lit(name).alias("model"), "*")
        rows = m if rows is None else rows.unionByName(m)
    return rows
