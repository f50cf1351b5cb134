"""Property checks over generated text (made up for the test) and over the tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.operators import filters as FL
from postlens.operators import reports as R
from postlens.sources import tables

ALPHABET = st.sampled_from(list("aZ é9#@,.:'\"$-!?|()~ \t\nRT/ş😀"))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=60)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(TEXTS)
def test_cleaning_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    once = df.select(T.strip_punctuation("s").alias("a"), T.letters_only("s").alias("b"))
    twice = once.select(T.strip_punctuation("a").alias("a2"), T.letters_only("b").alias("b2"), "a", "b")
    assert twice.where("a <> a2 OR b <> b2").count() == 0


@SETTINGS
@given(TEXTS)
def test_decode_undoes_encode(spark, texts):
    # Line feeds are deleted from a record's text, which must not leave a separator behind.
    texts = [t for t in texts if "~@" not in t.replace("\n", "")]
    rows = [(i, t, f"loc{i % 3}", f"src{i}") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, full_text string, location string, source string")
    posts = df.select("id", "full_text", "source", F.struct(F.col("location").alias("location")).alias("user"))
    wire = FL.encode_wire_records(posts)
    given_rows = df.select("id", F.col("full_text").alias("t0"), F.col("location").alias("l0"),
                           F.col("source").alias("s0"))
    back = FL.decode_wire_records(wire).join(given_rows, "id")
    expect_text = F.trim(F.replace(F.col("t0"), F.lit("\n"), F.lit("")))
    bad = back.where(
        (F.col("text") != expect_text) | (F.col("location") != F.trim("l0"))
        | (F.col("source") != F.trim("s0"))
    )
    assert bad.count() == 0


def test_counts_add_up_and_ignore_partitioning(spark, sf001):
    tw = tables.tweets(spark, sf001)
    total = tw.count()
    assert R.verified_counts(tw).agg(F.sum("count")).first()[0] == total
    with_uid = tw.where(F.col("user.id_str").isNotNull()).count()
    assert R.user_post_counts(tw).agg(F.sum("count")).first()[0] == with_uid
    for report in (R.hashtag_counts, R.word_counts, R.source_counts):
        a = report(tw.repartition(1))
        b = report(tw.repartition(7, "id"))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


# A made-up lexicon for the brute-force polarity check.
_WORDS = {"good": 0.7, "bad": -0.7, "great": 0.8, "awful": -1.0, "fine": 0.4}
_BOOST = {"very": 1.3, "so": 1.5, "too": 1.1}
_VOCAB = list(_WORDS) + list(_BOOST) + ["no", "not", "never", "the", "day", "x"]


def _polarity_by_hand(tokens):
    values = []
    for i, t in enumerate(tokens):
        if t not in _WORDS:
            continue
        prev = tokens[i - 1] if i >= 1 else None
        prev2 = tokens[i - 2] if i >= 2 else None
        v = _WORDS[t] * _BOOST.get(prev, 1.0)
        negs = ("no", "not", "never")
        if prev in negs or (prev in _BOOST and prev2 in negs):
            v *= -0.5
        values.append(max(-1.0, min(1.0, v)))
    return sum(values) / len(values) if values else 0.0


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(_VOCAB), max_size=12), min_size=1, max_size=40))
def test_polarity_matches_brute_force(spark, sentences):
    from postlens.functions import lexicon as LX

    lex = LX.PolarityLexicon(tuple(_WORDS), tuple(_WORDS.values()), tuple(_BOOST), tuple(_BOOST.values()))
    rows = [(i, " ".join(s)) for i, s in enumerate(sentences)]
    df = spark.createDataFrame(rows, "i int, t string")
    got = {r.i: r.v for r in df.select("i", F.expr(LX.polarity_of_text_sql("t", lex)).alias("v")).collect()}
    for i, s in enumerate(sentences):
        assert abs(got[i] - _polarity_by_hand(s)) < 1e-9, (s, got[i])


# Made-up triggers, some with characters that are special in regular expressions.
_TRIGGERS = ["sen", "@vp", "gov.t", "a+b", "trump’s", "x|y", "(c)", "\\q"]
_PIECES = ["sen", "SEN", "@VP", "gov", ".t", "govt", "a+b", "ab", "trump’s", "x|y", "(c)", "\\q", " ", "#", "1", "'", "-"]


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(_PIECES), max_size=8), min_size=1, max_size=40))
def test_political_flag_matches_brute_force(spark, texts):
    from postlens.functions import lexicon as LX
    from postlens.functions.text import PUNCTUATION_DELETED

    rows = [(i, "".join(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "i int, s string")
    got = {r.i: r.p for r in df.select("i", LX.political_flag("s", _TRIGGERS).alias("p")).collect()}
    table = str.maketrans("", "", PUNCTUATION_DELETED)
    for i, s in rows:
        cleaned = s.lower().translate(table)
        assert got[i] == int(any(t in cleaned for t in _TRIGGERS)), (s, got[i])


# A made-up valence lexicon for the brute-force check.
_VALENCE = {"good": 3, "bad": -3, "rt": 5, "hope": 2, "co": 1}
_VPIECES = ["RT ", "RT", "Good", "bad", "@user_1: ", "http://t.co/good ", "https://x.y/Bad", "hope", "HOPE!", " ",
            "9", "é", "#good", "rtx", "co"]


def _valence_by_hand(text):
    import re

    x = re.sub(r"@[A-Za-z0-9_:]+", "", text)
    x = re.sub(r"^RT(?![A-Za-z0-9_])", "", x)
    x = re.sub(r"https?://[A-Za-z0-9./]+", "", x)
    x = re.sub(r"[^A-Za-z]", " ", x).lower()
    return sum(_VALENCE.get(t, 0) for t in x.split())


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(_VPIECES), max_size=8), min_size=1, max_size=40))
def test_valence_matches_brute_force(spark, texts):
    from postlens.functions import lexicon as LX
    from postlens.operators import sentiment as S

    lex = LX.ValenceLexicon(tuple(_VALENCE), tuple(_VALENCE.values()))
    rows = [(i, "".join(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id int, full_text string")
    got = {r.id: r.score for r in S.valence_scores(df, lex).collect()}
    for i, s in rows:
        assert got[i] == _valence_by_hand(s), (s, got[i])
