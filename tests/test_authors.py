"""Author retention, author backgrounds, trigger audit and model tuning on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from postlens.ml import sentiment as MS
from postlens.ml.split import hash_bucket
from postlens.operators import authors as A
from postlens.operators import political as P
from postlens.plans import sentiment_model as jobs
from postlens.sources.writers import write_table
from postlens.streaming import relay as RL

POSTS = "id long, created_at string, user struct<id_str: string, verified: boolean, followers_count: long>"


def test_retention_has_every_week_and_counts_authors_once(spark):
    # Monday 2 March opens a week; 1 March is the Sunday before it.
    rows = [
        (1, "Sun Mar 01 23:59:59 +0000 2020", ("a", None, 1)), (1, "Sun Mar 01 23:59:59 +0000 2020", ("a", None, 1)),
        (2, "Mon Mar 02 00:00:00 +0000 2020", ("b", None, 1)), (3, "Wed Mar 18 10:00:00 +0000 2020", ("a", None, 1)),
        (4, "2020-03-25T10:00:00Z", ("b", None, 1)), (5, "Wed Mar 25 10:00:00 +0000 2020", (None, None, 1)), (6, None, None),
    ]
    found = {(x.first_week.isoformat(), x.week.isoformat()): x.authors for x in A.author_retention(spark.createDataFrame(rows, POSTS)).collect()}
    assert found == {
        ("2020-02-24", "2020-02-24"): 1, ("2020-02-24", "2020-03-02"): 0, ("2020-02-24", "2020-03-09"): 0, ("2020-02-24", "2020-03-16"): 1,
        ("2020-03-02", "2020-03-02"): 1, ("2020-03-02", "2020-03-09"): 0, ("2020-03-02", "2020-03-16"): 0,
    }
    assert A.author_retention(spark.createDataFrame([], POSTS)).count() == 0


def test_backgrounds_of_known_and_unknown_authors(spark, scratch_dir):
    rows = [(5, None, ("01", None, 7)), (5, None, ("01", True, 9)), (8, None, ("01", False, None)), (3, None, ("01", None, 100)), (4, None, ("1", None, None))]
    profiles = A.author_profiles(spark.createDataFrame(rows, POSTS))
    at = dt.datetime(2020, 4, 15, 14)
    values = ["a ~@ b ~@ c ~@ 01 ", "a ~@ b ~@ x ~@ c ~@ 1", "t ~@ l ~@ s ~@ 77", "t ~@ l ~@ None ~@ None", "t ~@ l ~@ 01", None, "a ~@ b ~@ c ~@ 01 "]
    lines = f"{scratch_dir}/lines"

    def send(first: int, some: list) -> dict:
        spark.createDataFrame([(first + k, at, x) for k, x in enumerate(some)], RL.WIRE_SCHEMA).write.mode("append").parquet(lines)
        RL.start_backgrounds(RL.wire_stream(spark, lines), profiles, f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint", live=False)
        return {x[0]: tuple(x[1:]) for x in spark.read.parquet(f"{scratch_dir}/sink").collect()}

    known = ("01", 3, True, 9)
    assert send(0, values) == {0: known, 1: ("1", 1, False, None), 2: ("77", 0, False, None), 6: known}
    assert len(send(10, values[:1])) == 5


def test_triggers_inside_words_and_alone(spark):
    texts = ["Sense of SEN-ate", "the sen. spoke", "ésen and sen_", "a.b vote", "devoted, vote", None, ""]
    rows = spark.createDataFrame([(x,) for x in texts], "full_text string")
    found = {x.term: tuple(x[1:]) for x in P.trigger_audit(rows, ["sen", "senate", "vote", "(", "\\E"]).collect()}
    assert found == {"sen": (3, 2, 2), "senate": (1, 0, 0), "vote": (2, 0, 2), "(": (0, 0, 0), "\\E": (0, 0, 0)}
    assert P.trigger_audit(rows, []).count() == 0


def test_vocabulary_scores(spark):
    rows = spark.createDataFrame([("Vote now now",), ("vote all",), ("all day",), (None,), ("",)], "full_text string")
    found = {x.word: tuple(x[1:]) for x in P.political_vocabulary(rows, ["vote"]).collect()}
    assert set(found) == {"now", "all", "day"} and found["now"][:2] == (1, 0) and found["all"][:2] == (1, 1)
    assert abs(found["now"][2] - 2 / (2 * 2 * 1 * 3 / 4) ** 0.5) < 1e-12 and found["all"][2] == 0 and found["day"][2] < 0
    assert P.political_vocabulary(rows.where("false"), ["vote"]).count() == 0


def test_tuning_counts_every_row_and_saves_the_best_model(spark, sf0001, scratch_dir):
    path = f"{scratch_dir}/model"
    rows = jobs.sentiment_model_tuning(spark, sf0001, (5.0, 0.001), path).collect()
    labelled = jobs.labelled_corpus(spark, sf0001)
    assert [x.c for x in rows] == [0.001, 5.0] and {x["rows"] for x in rows} == {labelled.count()}
    best = max(rows, key=lambda x: (x.accuracy, -x.c))
    assert [x.c for x in rows if x.best] == [best.c]
    model = PipelineModel.load(path)
    assert abs(model.stages[-2].getRegParam() * best.c * labelled.count() - 1) < 1e-9
    # The same folds, each with a model of its own from start to end.
    right = 0
    data = labelled.select(F.col("tweet_txt").alias("text"), "sentiment_description", (F.col("sentiment_description") == "positive").cast("double").alias("label"))
    data = write_table(data, f"{scratch_dir}/rows")
    for k in range(5):
        inside = hash_bucket("text", MS.SEED) % 5 == k
        fitted = MS.fit_model(data.where(~inside), jobs.load_stop_words(spark, sf0001), c=5.0)
        right += MS.predict(fitted, data.where(inside)).where("predicted_label = sentiment_description").count()
    assert abs(right / labelled.count() - rows[1].accuracy) < 0.005
