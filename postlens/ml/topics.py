"""Topics of short posts by latent Dirichlet allocation."""

from __future__ import annotations

from math import ceil

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.session import work_path
from postlens.sources.writers import write_table

SEED = 2020
#: Words whose weights are learned, the most frequent ones first; the driver holds a weight for each topic and word.
MAX_WORDS = 1 << 18
#: Posts of a part; a step makes a weight for each topic and word in every part, so more posts make larger parts, not more of them.
ROWS_PER_PARTITION = 10_000
MANY_PARTS, MOST_ROWS = 64, 1_000_000
#: Passes over small samples of the posts, each large enough to see every topic.
STEPS = 20
SAMPLE = 0.1
#: Steps whose samples weigh about the same; the default of 1,024 suits far longer training.
WARM_UP = 10


def parts_of(posts: int) -> int:
    """Parts to deal out this many posts to."""
    return max(min(ceil(posts / ROWS_PER_PARTITION), MANY_PARTS), ceil(posts / MOST_ROWS))


def post_topics(posts: DataFrame, stop_words: DataFrame, topics: int = 10, terms: int = 10, seed: int = SEED) -> DataFrame:
    """The ``terms`` weightiest words of each of ``topics`` topics of ``posts(id, full_text)``.

    A post's words are its lower-case words of two or more letters that are no stop words.

    Returns ``topic``, ``rank``, ``term`` and ``weight``, the word's share of the topic. Posts
    are dealt out and ordered by their content alone, so equal data and seed give equal
    topics on any cluster; the number of parts grows with the posts. Without any words there
    are no rows.
    """
    spark = posts.sparkSession
    words = F.filter(T.valence_tokens("full_text"), lambda word: F.length(word) > 1)
    documents = write_table(posts.select("id", words.alias("words")).where(F.size("words") > 0), work_path(spark, "topic_words"))
    counts = documents.select(F.explode("words").alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    counts = counts.join(stop_words.select("term").distinct(), "term", "left_anti")
    vocabulary = sorted(row.term for row in counts.orderBy(F.desc("n"), "term").limit(MAX_WORDS).select("term").collect())
    schema = "topic int, rank int, term string, weight double"
    if not vocabulary:
        return spark.createDataFrame([], schema)
    # Words outside the vocabulary, stop words above all, are not counted.
    parts = parts_of(documents.count())
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, "words", "features").transform(
        documents.repartition(parts, F.xxhash64("id", "words")).sortWithinPartitions("id", "words")
    ).select("features").persist()
    try:
        model = LDA(k=topics, seed=seed, maxIter=STEPS, subsamplingRate=SAMPLE, learningOffset=WARM_UP, optimizer="online").fit(vectors)
    finally:
        vectors.unpersist()
    weights = model.describeTopics(min(terms, len(vocabulary)))
    found = weights.select("topic", F.explode(F.arrays_zip("termIndices", "termWeights")).alias("at"))
    names = spark.createDataFrame(list(enumerate(vocabulary)), "at_index int, term string")
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("weight"), "term"))
    return (
        found.select("topic", F.col("at.termIndices").alias("at_index"), F.col("at.termWeights").alias("weight"))
        .join(names, "at_index").withColumn("rank", rank).select("topic", "rank", "term", "weight")
    )
