"""The saved logistic sentiment model as a SQL-callable function.

The model is loaded once on the driver; its vocabulary, term weights (IDF + 1),
stop words, coefficients and intercept are broadcast once to the executors, and
an Arrow-batched pandas UDF scores whole batches of texts. The arithmetic runs
in the same order as the model's own stages (weigh, L2-normalise, dot product,
plus intercept), so both give the same label for every text.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, StopWordsRemover
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf

# Broadcast payloads above this many vocabulary terms are refused.
MAX_BROADCAST_TERMS = 5_000_000

_NON_LETTERS = re.compile(r"[^A-Za-z]+")
_TERMS = re.compile(r"\w{2,}", re.ASCII)


def model_weights(model: PipelineModel) -> dict:
    vocab = scale = coef = None
    stops: set[str] = set()
    intercept = 0.0
    for st in model.stages:
        if isinstance(st, CountVectorizerModel):
            vocab = list(st.vocabulary)
        elif isinstance(st, ElementwiseProduct):
            scale = st.getScalingVec().toArray().tolist()
        elif isinstance(st, StopWordsRemover):
            stops = set(st.getStopWords())
        elif isinstance(st, LogisticRegressionModel):
            coef = st.coefficients.toArray().tolist()
            intercept = float(st.intercept)
    if vocab is None or scale is None or coef is None:
        raise ValueError("not a TF-IDF logistic sentiment model")
    if len(vocab) > MAX_BROADCAST_TERMS:
        raise ValueError(f"vocabulary of {len(vocab)} terms is too large to broadcast")
    kept = [i for i, term in enumerate(vocab) if term not in stops]
    return {
        "terms": pd.Index([vocab[i] for i in kept], dtype=object),
        "scale": np.array(scale)[kept],
        "coef": np.array(coef)[kept],
        "intercept": intercept,
    }


def label_texts(texts: pd.Series, w: dict) -> pd.Series:
    """'negative' or 'positive' for each raw text; None for None."""
    cleaned = texts.fillna("").astype(object).reset_index(drop=True).str.replace(_NON_LETTERS, " ", regex=True).str.lower()
    found = cleaned.str.findall(_TERMS).explode()
    term = w["terms"].get_indexer(found)
    known = term >= 0
    width = max(len(w["terms"]), 1)
    cell, count = np.unique(found.index.to_numpy()[known] * width + term[known], return_counts=True)
    row, term = cell // width, cell % width
    value = count * w["scale"][term]
    norm = np.sqrt(np.bincount(row, value * value, len(texts)))
    value /= np.where(norm > 0, norm, 1.0)[row]
    margin = np.bincount(row, value * w["coef"][term], len(texts)) + w["intercept"]
    labels = pd.Series(np.where(margin > 0, "positive", "negative"), dtype=object)
    return labels.where(texts.notna().to_numpy(), None)


def register_predict_sentiment(spark: SparkSession, model_path: str, name: str = "predict_sentiment") -> str:
    """Register ``name(text) -> label`` for SQL, backed by the model saved at ``model_path``."""
    weights = spark.sparkContext.broadcast(model_weights(PipelineModel.load(model_path)))

    @pandas_udf("string")
    def predict(texts: pd.Series) -> pd.Series:
        return label_texts(texts, weights.value)

    spark.udf.register(name, predict)
    return name
