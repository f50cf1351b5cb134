"""Hand-made rows for the edge cases of each operator. All input here is made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from postlens.functions import lexicon as LX
from postlens.functions import text as T
from postlens.functions import time as TM
from postlens.ml import metrics as M
from postlens.operators import filters as FL
from postlens.operators import political as P
from postlens.operators import reports as R
from postlens.operators import sentiment as S
from postlens.sources.json_archive import parse_tweet_lines

TWEET_SCHEMA = (
    "id bigint, created_at string, full_text string, lang string, source string, retweet_count bigint, "
    "place struct<country_code:string>, entities struct<hashtags:array<struct<text:string>>>, "
    "user struct<id_str:string, screen_name:string, location:string, verified:boolean, "
    "followers_count:bigint, friends_count:bigint, listed_count:bigint, statuses_count:bigint, created_at:string>"
)


def tweet(i, text=None, created="Sun Mar 01 06:33:35 +0000 2020", tags=None, user=None, source=None, lang="en"):
    ents = None if tags is None else {"hashtags": [{"text": t} for t in tags]}
    return (i, created, text, lang, source, 0, None, ents, user)


def user(uid="1", loc=None, verified=False, friends=1, created="Sun Mar 01 00:00:00 +0000 2015"):
    return {"id_str": uid, "screen_name": f"u{uid}", "location": loc, "verified": verified,
            "followers_count": 1, "friends_count": friends, "listed_count": 1,
            "statuses_count": 10, "created_at": created}


def col(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_strip_punctuation(spark):
    assert col(spark, ["#COVID-19 isn't @Home!"], T.strip_punctuation("s")) == ["covid isnt @home"]


def test_political_flag(spark):
    got = col(spark, ["makes sense", "Mar-a-Lago", "hello", None, ""],
              LX.political_flag("s", ["sen", "maralago"]))
    assert got == [1, 1, 0, 0, 0]


def test_clean_post_text_keeps_leading_letters(spark):
    assert col(spark, ["Terrible day", "RT @a_b: hi http://x.co/a b"], T.clean_post_text("s")) == [
        "Terrible day", "  hi  b"]


def test_letters_only(spark):
    assert col(spark, ["Café  No.1!", "123", None], T.letters_only("s")) == ["caf no", "", None]


def test_source_label_and_device(spark):
    src = ['<a href="x">Twitter for iPhone</a>', "web", "<a>iPad Android</a>", "<a></a>"]
    assert col(spark, src, T.source_label("s")) == ["Twitter for iPhone", None, "iPad Android", None]
    assert col(spark, src, T.device_family("s")) == ["iPhone", None, "iPad", None]


def test_first_url(spark):
    assert col(spark, ["see HTTP://x and http://y/z, ok", "https:// x", None], T.first_url("s")) == [
        "http://y/z,", "https://", None]


def test_post_time_forms(spark):
    got = col(spark, ["Sun Mar 01 06:33:35 +0000 2020", "2020-03-02T13:45:07Z",
                      "Xyz Mar 01 06:33:35 +0000 2020", "Sun Mar 01 06:33:35 +0100 2020", None],
              TM.parse_post_time("s"))
    assert got[0] == dt.datetime(2020, 3, 1, 6, 33, 35)
    assert got[1:] == [None, None, None, None]


def test_account_age_zero_gives_null_rate(spark):
    rows = [tweet(1, "a", created="Sun Mar 01 23:59:00 +0000 2020",
                  user=user(created="Sun Mar 01 00:00:01 +0000 2020")),
            tweet(2, "b", created="Sun Mar 01 00:00:00 +0000 2020",
                  user=user(created="Mon Mar 02 00:00:00 +0000 2020"))]
    out = P.account_activity(spark.createDataFrame(rows, TWEET_SCHEMA)).orderBy("id").collect()
    assert (out[0].days_since_started, out[0].tweets_per_day) == (0, None)
    assert (out[1].days_since_started, out[1].tweets_per_day) == (-1, -10.0)


def test_latest_post_per_user_compares_times(spark):
    rows = [tweet(1, "a", created="Wed Jan 03 10:00:00 +0000 2024", user=user()),
            tweet(2, "b", created="Fri Jan 05 10:00:00 +0000 2024", user=user()),
            tweet(3, "c", created="Fri Jan 05 10:00:00 +0000 2024", user=user())]
    df = spark.createDataFrame(rows, TWEET_SCHEMA)
    assert sorted(r.id for r in R.latest_post_per_user(df).collect()) == [2, 3]
    assert sorted(r.id for r in R.latest_post_per_user(df, order="lexical").collect()) == [1]


def test_location_and_hashtag_counts(spark):
    rows = [tweet(1, tags=["A", "a", "A"], user=user(loc="Ohio, USA")),
            tweet(2, tags=[], user=user(loc="florida usa")),
            tweet(3, tags=None, user=None)]
    df = spark.createDataFrame(rows, TWEET_SCHEMA)
    assert {r.location: r["count"] for r in R.location_counts(df).collect()} == {"Ohio, USA": 1}
    assert {r.hashtag: r["count"] for r in R.hashtag_counts(df).collect()} == {"A": 2, "a": 1}


def test_minutes_pool_dates(spark):
    times = ["Sun Mar 01 10:30:00 +0000 2020", "Mon Mar 02 10:30:59 +0000 2020",
             "Tue Mar 03 10:30:01 +0000 2020", "Sun Mar 01 10:31:00 +0000 2020",
             "Mon Mar 02 10:31:00 +0000 2020"]
    df = spark.createDataFrame([tweet(i, created=t) for i, t in enumerate(times)], TWEET_SCHEMA)
    assert [tuple(r) for r in R.posts_per_minute(df).collect()] == [("10:30", 10.5, 3)]


def test_verified_groups(spark):
    rows = [tweet(1, user=user(verified=True)), tweet(2, user=user(verified=False)), tweet(3)]
    df = spark.createDataFrame(rows, TWEET_SCHEMA)
    assert {r.verified: r["count"] for r in R.verified_counts(df).collect()} == {True: 1, False: 1, None: 1}


def test_encode_and_decode_wire(spark):
    rows = [tweet(1, "a\nb", user=user(loc=None), source="s"), tweet(2, "x", user=None, source="s")]
    enc = FL.encode_wire_records(spark.createDataFrame(rows, TWEET_SCHEMA)).collect()
    assert [(r.id, r.value) for r in enc] == [(1, "ab ~@ None ~@ s")]
    lines = spark.createDataFrame([("only text",), ("a ~@  ~@ c ~@ d",), (None,)], "value string")
    dec = [(r.text, r.location, r.source) for r in FL.decode_wire_records(lines).collect()]
    assert dec == [("only text", None, None), ("a", "", "c"), (None, None, None)]


def test_track_keywords_whole_terms(spark):
    rows = [tweet(1, "#covid19 now"), tweet(2, "COVID-19, again"), tweet(3, "covid19x"), tweet(4, None)]
    df = spark.createDataFrame(rows, TWEET_SCHEMA)
    assert sorted(r.id for r in FL.track_keywords(df).collect()) == [1, 2]


def test_keyword_sentiment_counts_distinct_lines(spark):
    df = spark.createDataFrame([("sad but hope",), ("Sad, but HOPE",), (None,)], "tweet_txt string")
    got = {r.tag: r.ct for r in S.keyword_sentiment_counts(df).collect()}
    assert got == {"negative": 1, "positive": 1}


def test_valence_counts_three_rows(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (-1,), (2,)], "score long")
    got = {r.sentiment: r["count"] for r in S.valence_counts(df).collect()}
    assert got == {"Neutral": 3, "Negative": 1, "Positive": 1}


def test_valence_scores_count_repeats(spark):
    lex = LX.ValenceLexicon(("bad", "good"), (-3, 3))
    rows = [tweet(1, "RT @x: Good good BAD http://t.co/good"), tweet(2, None), tweet(3, "Goodness")]
    out = S.valence_scores(spark.createDataFrame(rows, TWEET_SCHEMA), lex).orderBy("id").collect()
    assert [r.score for r in out] == [3, 0, 0]


def test_polarity_label_neutral_is_negative(spark):
    lex = LX.PolarityLexicon(("good",), (0.7,), ("very",), (1.3,))
    df = spark.createDataFrame([(1, "nothing here"), (2, "not very good"), (3, "Good!")], "post_id long, tweet_txt string")
    out = S.label_corpus(df, lex).orderBy("post_id").collect()
    assert [(r.sentiment_score, r.sentiment_description) for r in out] == [
        (1, "negative"), (1, "negative"), (0, "positive")]
    assert out[1].sentiment_value == pytest.approx(-0.455)


def test_binary_metrics_and_auc(spark):
    pairs = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 4
    df = spark.createDataFrame(pairs, "label double, prediction double")
    m = M.binary_metrics(df).first()
    assert (m.tp, m.fn, m.fp, m.tn) == (3, 1, 2, 4)
    assert m.accuracy == pytest.approx(0.7)
    assert m.precision == pytest.approx(0.6)
    assert m.sensitivity == pytest.approx(0.75)
    assert m.specificity == pytest.approx(0.666667, abs=1e-6)
    assert m.f1 == pytest.approx(0.666667, abs=1e-6)
    assert M.roc_auc(df).first().auc == pytest.approx(0.708333, abs=1e-6)


def test_no_positive_prediction_gives_null_precision(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    m = M.binary_metrics(df).first()
    assert m.precision is None and m.f1 is None


def test_confusion_matrix_has_zero_cells(spark):
    df = spark.createDataFrame([("negative", "negative")], "label string, prediction string")
    got = {(r.label, r.prediction): (r["count"], r.accuracy)
           for r in M.confusion_matrix(df, ["negative", "positive"]).collect()}
    assert len(got) == 4 and got[("negative", "negative")] == (1, 1.0)
    assert got[("positive", "negative")] == (0, 1.0)


def test_json_lines_parse_rules(spark):
    lines = ['{"id": 1, "full_text": "a", "user": {"id_str": " 5 "}}', "not json", "[1]", "",
             "   ", "null", "42", '"text only"', "{}", '{"id": 3, "full_text": "cut',
             '{"id": "7", "full_text": "typed"}', '{"id": 8} trailing', ' {"id": 9} ',
             '{"id": 10, "full_text": 12, "user": {"id_str": 5}, "entities": {"hashtags": [{"text": 1}, {"text": "ok"}]}}']
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    out = {r.line_id: r for r in parse_tweet_lines(df).collect()}
    assert sorted(out) == [0, 8, 10, 12, 13]
    assert out[0].user_id_str == " 5 " and out[10].id is None and out[10].full_text == "typed"
    # A number in a string field is a field of unfitting type: null, the rest kept.
    assert (out[13].id, out[13].full_text, out[13].user_id_str, out[13].hashtags) == (10, None, None, [None, "ok"])
