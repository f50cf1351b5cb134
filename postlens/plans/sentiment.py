"""Lexicon sentiment jobs: valence of posts, polarity of captured lines and relay
lines, keyword sentiment, word lists per class, and the SQL-callable functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.functions import lexicon as LX
from postlens.functions import sql as SQLF
from postlens.functions import text as T
from postlens.operators import political as P
from postlens.plans import reports as PR
from postlens.plans.reports import POST_TIME_EXPR
from postlens.ml import topics as TP
from postlens.operators import reports as R
from postlens.operators import sentiment as S
from postlens.session import ensure_utc, work_path
from postlens.sources import tables


def _valence_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    lexicon = tables.valence_lexicon(spark, data_dir)
    posts = tables.spread(tables.tweets(spark, data_dir))
    try:
        lex = LX.ValenceLexicon.load(lexicon)
    except LX.LexiconTooLarge:
        return S.valence_scores_by_join(posts, lexicon)
    return S.valence_scores(posts, lex)


def _triggers(spark: SparkSession, data_dir: str) -> list[str]:
    return LX.load_triggers(tables.term_list(spark, data_dir, "political"))


def flag_political(spark: SparkSession, data_dir: str, posts: DataFrame) -> DataFrame:
    """Adds ``political``: inline trigger alternation, or the substring join beyond the inline bound."""
    triggers = tables.term_list(spark, data_dir, "political")
    try:
        return P.political_flags(posts, LX.load_triggers(triggers))
    except LX.LexiconTooLarge:
        return P.political_flags_by_join(posts, triggers)


def load_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    rows = LX.collect_bounded(tables.term_list(spark, data_dir, "stop"), what="stop list")
    return sorted({r.term for r in rows if r.term is not None})


def _polarity_lexicon(spark: SparkSession, data_dir: str) -> LX.PolarityLexicon:
    return LX.PolarityLexicon.load(tables.polarity_lexicon(spark, data_dir))


def _polarity_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = tables.spread(tables.corpus_posts(spark, data_dir))
    lexicon = tables.polarity_lexicon(spark, data_dir)
    try:
        lex = LX.PolarityLexicon.load(lexicon)
    except LX.LexiconTooLarge:
        return S.polarity_scores_by_join(corpus, lexicon)
    return S.polarity_scores(corpus, lex)


def labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lexicon-labelled corpus (not written)."""
    return S.labels_of_scored(_polarity_scored(spark, data_dir))


# ------------------------------------------------------------------ valence

# Post text cleaned for valence scoring, then split into lower-case words.
_VALENCE_TOKENS_SQL = """string_split_regex(lower(
  regexp_replace(
    regexp_replace(
      regexp_replace(
        regexp_replace(full_text, '@[A-Za-z0-9_:]+', '', 'g'),
        '^RT([^A-Za-z0-9_]|$)', '\\1'),
      'https?://[A-Za-z0-9./]+', '', 'g'),
    '[^A-Za-z]', ' ', 'g')), ' +')"""

_VALENCE_ROWS_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, * FROM tweets),
tok AS (SELECT rid, unnest({_VALENCE_TOKENS_SQL}) AS w FROM t),
s AS (SELECT rid, sum(v.valence) AS score FROM tok JOIN valence_lexicon v ON v.term = tok.w GROUP BY rid)
SELECT t.*, CAST(coalesce(s.score, 0) AS BIGINT) AS score FROM t LEFT JOIN s USING (rid)
"""

VALENCE_SCORES_SQL = f"SELECT id, score FROM ({_VALENCE_ROWS_SQL})"


def valence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed word valence of each post."""
    return _valence_scored(spark, data_dir).select("id", "score")


VALENCE_COUNTS_SQL = f"""
SELECT 'Positive' AS sentiment, count(*) FILTER (WHERE score > 0) AS count FROM ({_VALENCE_ROWS_SQL})
UNION ALL SELECT 'Negative', count(*) FILTER (WHERE score < 0) FROM ({_VALENCE_ROWS_SQL})
UNION ALL SELECT 'Neutral', count(*) FILTER (WHERE score = 0) FROM ({_VALENCE_ROWS_SQL})
"""


def valence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with positive, negative and neutral valence."""
    return S.valence_counts(_valence_scored(spark, data_dir))


_SIMPLE_REPORTS = {
    "langs": PR.LANGUAGE_COUNTS_SQL, "country": PR.COUNTRY_COUNTS_SQL, "usa": PR.LOCATION_COUNTS_SQL, "authors": PR.USER_POST_COUNTS_SQL,
    "hashtags": PR.HASHTAG_COUNTS_SQL, "verified": PR.VERIFIED_COUNTS_SQL, "sentiment": VALENCE_COUNTS_SQL,
    "devices": "SELECT source, count(*) FROM tweets WHERE source IS NOT NULL GROUP BY 1",
    "minutes": "SELECT substr(created_at, 12, 5), count(*) FROM tweets GROUP BY 1 HAVING count(*) >= 3",
    "friends": f"""WITH r AS (SELECT "user".id_str AS id, "user".friends_count AS friends, {POST_TIME_EXPR.format(c='created_at')} AS t FROM tweets),
                   m AS (SELECT id, max(t) AS t FROM r GROUP BY id)
                   SELECT r.id, max(r.friends) FROM r JOIN m ON r.id = m.id AND r.t = m.t GROUP BY r.id""",
}

ARCHIVE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, CAST(item AS VARCHAR) AS item, count FROM ({sql}) r(item, count)" for name, sql in _SIMPLE_REPORTS.items()
)


def archive_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """All descriptive reports of the post archive, each saved whole in a folder of its own under ``path``."""
    path = path or work_path(spark, "archive_report")
    reports = R.all_reports(_valence_scored(spark, data_dir))
    reports.write.partitionBy("report").parquet(path)
    return spark.read.schema(reports.schema).parquet(path).select("report", "item", "count")


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten topics of the English posts, each with its ten weightiest words."""
    posts = tables.tweets(spark, data_dir).where("lang = 'en'")
    return TP.post_topics(posts, tables.term_list(spark, data_dir, "stop"))


HASHTAG_VALENCE_SUMMARY_SQL = f"""
WITH r AS ({_VALENCE_ROWS_SQL}),
h AS (SELECT DISTINCT rid, unnest(list_transform(entities.hashtags, lambda x: x.text)) AS hashtag, score FROM r)
SELECT hashtag, count(*) AS posts, avg(score) AS mean_score FROM h WHERE hashtag IS NOT NULL GROUP BY hashtag
"""


def hashtag_valence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per hashtag and their mean valence."""
    return S.hashtag_valence_summary(_valence_scored(spark, data_dir))


POLITICAL_EXPR = """CAST(coalesce((SELECT bool_or(contains(
    translate(lower({c}), '0123456789,.|():''?-!;#"$', ''), p.term))
  FROM term_lists p WHERE p.list_name = 'political'), false) AS INTEGER)"""

POLITICAL_FLAGS_SQL = f"""
SELECT id, {POLITICAL_EXPR.format(c='t.full_text')} AS political FROM tweets t
"""


def political_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Political flag of each post."""
    ensure_utc(spark)
    return flag_political(spark, data_dir, tables.spread(tables.tweets(spark, data_dir))).select(
        "id", "political"
    )


POLITICAL_SENTIMENT_CROSSTAB_SQL = f"""
WITH r AS (SELECT {POLITICAL_EXPR.format(c='v.full_text')} AS political,
                  CASE WHEN score > 0 THEN 'Positive' WHEN score < 0 THEN 'Negative' ELSE 'Neutral' END AS sentiment
           FROM ({_VALENCE_ROWS_SQL}) v),
g AS (SELECT * FROM (VALUES (0), (1)) p(political),
               (VALUES ('Positive'), ('Negative'), ('Neutral')) s(sentiment))
SELECT g.political, g.sentiment, count(r.political) AS count
FROM g LEFT JOIN r ON r.political = g.political AND r.sentiment = g.sentiment
GROUP BY g.political, g.sentiment
"""


def political_sentiment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts by political flag and valence class, all six pairs."""
    flagged = flag_political(spark, data_dir, _valence_scored(spark, data_dir))
    return S.political_sentiment_crosstab(flagged)


SQL_IS_POLITICAL_SQL = POLITICAL_FLAGS_SQL


def sql_is_political(spark: SparkSession, data_dir: str) -> DataFrame:
    """The political flag through a SQL-registered function."""
    ensure_utc(spark)
    name = SQLF.register_is_political(spark, _triggers(spark, data_dir))
    tables.tweets(spark, data_dir).createOrReplaceTempView("postlens_tweets")
    return spark.sql(f"SELECT id, {name}(full_text) AS political FROM postlens_tweets")


# ------------------------------------------------------------------ corpus

LETTERS_ONLY_TEXT_SQL = """
SELECT post_id, trim(lower(regexp_replace(tweet_txt, '[^A-Za-z]+', ' ', 'g'))) AS cleaned FROM corpus_posts
"""


def letters_only_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured lines reduced to lower-case ASCII words."""
    return tables.corpus_posts(spark, data_dir).select(
        "post_id", T.letters_only("tweet_txt").alias("cleaned")
    )


SQL_LETTERS_ONLY_SQL = LETTERS_ONLY_TEXT_SQL


def sql_letters_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letters-only cleaning through a SQL-registered function."""
    name = SQLF.register_letters_only(spark)
    tables.corpus_posts(spark, data_dir).createOrReplaceTempView("postlens_corpus_posts")
    return spark.sql(f"SELECT post_id, {name}(tweet_txt) AS cleaned FROM postlens_corpus_posts")


LETTERLESS_SHARE_SQL = """
SELECT 100.0 * count(*) FILTER (WHERE NOT regexp_matches(tweet_txt, '[A-Za-z]'))
       / nullif(count(tweet_txt), 0)::DOUBLE AS pct
FROM corpus_posts WHERE tweet_txt IS NOT NULL
"""


def letterless_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of captured lines without any ASCII letter."""
    return S.letterless_share(tables.corpus_posts(spark, data_dir))


_NEG_SQL = " OR ".join(f"contains(line, '{w}')" for w in S.NEGATIVE_KEYWORDS)
_POS_SQL = " OR ".join(f"contains(line, '{w}')" for w in S.POSITIVE_KEYWORDS)

KEYWORD_SENTIMENT_COUNTS_SQL = f"""
WITH l AS (SELECT DISTINCT lower(replace(tweet_txt, ',', '')) AS line FROM corpus_posts WHERE tweet_txt IS NOT NULL)
SELECT 'negative' AS tag, count(*) FILTER (WHERE {_NEG_SQL}) AS ct FROM l
UNION ALL SELECT 'positive', count(*) FILTER (WHERE {_POS_SQL}) FROM l
"""


def keyword_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct captured lines with negative and positive keywords."""
    return S.keyword_sentiment_counts(tables.corpus_posts(spark, data_dir))


# Polarity of the cleaned corpus, token by token with the two tokens before.
_POLARITY_ROWS_SQL = """
WITH c AS (SELECT post_id, trim(lower(regexp_replace(tweet_txt, '[^A-Za-z]+', ' ', 'g'))) AS cleaned
           FROM corpus_posts WHERE tweet_txt IS NOT NULL),
tok AS (SELECT post_id, unnest(string_split(cleaned, ' ')) AS w,
               generate_subscripts(string_split(cleaned, ' '), 1) AS pos FROM c),
ctx AS (SELECT post_id, pos, w,
               lag(w, 1) OVER (PARTITION BY post_id ORDER BY pos) AS p1,
               lag(w, 2) OVER (PARTITION BY post_id ORDER BY pos) AS p2 FROM tok),
val AS (SELECT ctx.post_id,
               greatest(-1.0, least(1.0, lw.polarity * coalesce(li.intensity, 1.0) *
                 CASE WHEN ctx.p1 IN ('no', 'not', 'never')
                        OR (li.term IS NOT NULL AND ctx.p2 IN ('no', 'not', 'never'))
                      THEN -0.5 ELSE 1.0 END)) AS v
        FROM ctx JOIN polarity_lexicon lw ON lw.term = ctx.w AND lw.polarity IS NOT NULL
        LEFT JOIN polarity_lexicon li ON li.term = ctx.p1 AND li.polarity IS NULL),
m AS (SELECT post_id, avg(v) AS v FROM val GROUP BY post_id)
SELECT c.post_id, c.cleaned, CAST(coalesce(m.v, 0.0) AS DOUBLE) AS sentiment_value
FROM c LEFT JOIN m USING (post_id)
"""

POLARITY_SCORES_SQL = f"SELECT post_id, sentiment_value FROM ({_POLARITY_ROWS_SQL})"

LABELLED_CORPUS_QUERY = f"""
SELECT post_id, cleaned AS tweet_txt, sentiment_value,
       CAST(CASE WHEN sentiment_value <= 0 THEN 1 ELSE 0 END AS INTEGER) AS sentiment_score,
       CASE WHEN sentiment_value <= 0 THEN 'negative' ELSE 'positive' END AS sentiment_description
FROM ({_POLARITY_ROWS_SQL})
"""


def polarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lexicon polarity of each captured line."""
    return _polarity_scored(spark, data_dir).select("post_id", "sentiment_value")


POLARITY_LABELS_SQL = f"SELECT post_id, sentiment_score, sentiment_description FROM ({LABELLED_CORPUS_QUERY})"


def polarity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative/positive label of each captured line."""
    return labelled_corpus(spark, data_dir).select(
        "post_id", "sentiment_score", "sentiment_description"
    )


POLARITY_COUNTS_SQL = f"""
SELECT sentiment_score, sentiment_description, count(*) AS count FROM ({LABELLED_CORPUS_QUERY}) GROUP BY 1, 2
"""


def polarity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of the labelled corpus."""
    return S.polarity_counts(labelled_corpus(spark, data_dir))


SENTIMENT_CORPUS_LABELLING_SQL = LABELLED_CORPUS_QUERY


def sentiment_corpus_labelling(spark: SparkSession, data_dir: str, balance_path: str | None = None) -> DataFrame:
    """Label the corpus, write it as a parquet table and return the written table.

    The rows per label are reported as JSON lines in ``balance_path``.
    """
    from postlens.sources.writers import write_report_json, write_table

    written = write_table(labelled_corpus(spark, data_dir), work_path(spark, "labelled_corpus"))
    balance = S.polarity_counts(written)
    write_report_json(balance, balance_path or work_path(spark, "class_balance"), ["sentiment_score"], single_file=True)
    return written


TERMS_BY_SENTIMENT_SQL = f"""
WITH l AS ({LABELLED_CORPUS_QUERY}),
w AS (SELECT sentiment_description AS label, unnest(string_split(tweet_txt, ' ')) AS word FROM l),
c AS (SELECT label, word, count(*) AS count FROM w
      WHERE word <> '' AND word NOT IN (SELECT term FROM term_lists WHERE list_name = 'stop')
      GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY label ORDER BY count DESC, word) AS INTEGER) AS rank FROM c)
SELECT label, word, count, rank FROM r WHERE rank <= 200
"""


def terms_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 200 non-stop words of each sentiment class."""
    return S.terms_by_sentiment(labelled_corpus(spark, data_dir), tables.term_list(spark, data_dir, "stop"))


# ------------------------------------------------------------------ relay lines

NORMALIZE_LINES_SQL = "SELECT wire_seq, lower(replace(value, ',', '')) AS line FROM wire_lines"


def normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay lines without commas, lower-cased."""
    return tables.wire_lines(spark, data_dir).select(
        "wire_seq", T.normalize_line("value").alias("line")
    )


DECODE_WIRE_RECORDS_SQL = """
SELECT wire_seq,
       trim(string_split(value, '~@')[1], ' ') AS text,
       trim(string_split(value, '~@')[2], ' ') AS location,
       trim(string_split(value, '~@')[3], ' ') AS source
FROM wire_lines
"""


def decode_wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay records split into text, location and source."""
    from postlens.operators.filters import decode_wire_records as decode

    return decode(tables.wire_lines(spark, data_dir)).select("wire_seq", "text", "location", "source")


_WIRE_POLARITY_SQL = _POLARITY_ROWS_SQL.replace(
    "SELECT post_id, trim(lower(regexp_replace(tweet_txt, '[^A-Za-z]+', ' ', 'g'))) AS cleaned\n"
    "           FROM corpus_posts WHERE tweet_txt IS NOT NULL",
    "SELECT wire_seq AS post_id, trim(lower(regexp_replace(lower(replace(value, ',', '')), "
    "'[^A-Za-z]+', ' ', 'g'))) AS cleaned\n           FROM wire_lines WHERE value IS NOT NULL",
)

SQL_POLARITY_LABEL_SQL = f"""
SELECT w.wire_seq, CASE WHEN p.sentiment_value <= 0 THEN 'negative' WHEN p.sentiment_value > 0 THEN 'positive' END AS label
FROM wire_lines w LEFT JOIN ({_WIRE_POLARITY_SQL}) p ON p.post_id = w.wire_seq
"""


def sql_polarity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon polarity label of each normalised relay line through a SQL function."""
    name = SQLF.register_polarity_label(spark, _polarity_lexicon(spark, data_dir))
    tables.wire_lines(spark, data_dir).createOrReplaceTempView("postlens_wire_lines")
    return spark.sql(
        f"SELECT wire_seq, {name}(lower(replace(value, ',', ''))) AS label FROM postlens_wire_lines"
    )


POLITICAL_SHARE_BY_DAY_SQL = f"""
WITH d AS (
  SELECT CAST({POST_TIME_EXPR.format(c='t.created_at')} AS DATE) AS day,
         {POLITICAL_EXPR.format(c='t.full_text')} AS political FROM tweets t)
SELECT day, count(*) AS posts, CAST(sum(political) AS BIGINT) AS political_posts,
       100.0 * sum(political) / count(*) AS pct
FROM d WHERE day IS NOT NULL GROUP BY day
"""


def political_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, political posts and their percentage per UTC post day."""
    ensure_utc(spark)
    flagged = flag_political(spark, data_dir, tables.spread(tables.tweets(spark, data_dir)))
    return P.political_share_by_day(flagged)


DAILY_MOOD_SQL = f"""
WITH s AS (SELECT CAST({POST_TIME_EXPR.format(c='t.created_at')} AS DATE) AS day, score FROM ({_VALENCE_ROWS_SQL}) t),
d AS (SELECT day, count(*) AS posts, sum(score) AS total FROM s WHERE day IS NOT NULL GROUP BY day),
c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
w AS (SELECT c.day, sum(d.total) / sum(d.posts) AS week_score
      FROM c LEFT JOIN d ON d.day BETWEEN c.day - 6 AND c.day GROUP BY c.day)
SELECT w.day, coalesce(d.posts, 0) AS posts, d.total / d.posts AS mean_score, w.week_score
FROM w LEFT JOIN d USING (day)
"""


def daily_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valence of each calendar day's posts, and over the week that ends with it."""
    ensure_utc(spark)
    return S.daily_mood(_valence_scored(spark, data_dir))
