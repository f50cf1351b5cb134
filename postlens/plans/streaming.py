"""Relay stream jobs. Each replays the relay lines of a data folder through a real
Structured Streaming query (checkpointed under the shared folder), then reads
the query's sink back as a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import lexicon as LX
from postlens.plans.sentiment_model import saved_model
from postlens.session import ensure_utc, work_path
from postlens.sources import tables
from postlens.streaming import boards as BD
from postlens.streaming import relay as RL

LATEST_WINDOW_VIEW = "latest_hashtag_window"

# Window start of a line in SQL: arrival time floored to a multiple of 20 seconds since the epoch.
_WS = "to_timestamp(floor(epoch(arrival_ts) / 20) * 20)"

_TOKENS_SQL = f"""
SELECT {_WS} AS window_start, unnest(string_split(value, ' ')) AS tok FROM wire_lines WHERE value IS NOT NULL
"""


def _top_sql(key: str, count: str, prefix: str) -> str:
    return f"""
WITH c AS (SELECT window_start, lower(tok) AS {key}, count(*) AS {count} FROM ({_TOKENS_SQL})
           WHERE starts_with(tok, '{prefix}') GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY {count} DESC, {key}) AS r FROM c)
SELECT window_start, {key}, {count} FROM r WHERE r <= 10
"""


STREAM_WIRE_INGEST_SQL = "SELECT wire_seq, arrival_ts, value FROM wire_lines"

STREAM_WINDOW_COUNTS_SQL = f"SELECT {_WS} AS window_start, count(*) AS lines FROM wire_lines GROUP BY 1"

STREAM_TOP_HASHTAGS_SQL = _top_sql("tag", "count", "#")

STREAM_URL_COUNTS_SQL = _top_sql("url", "ct", "http")

STREAM_LATEST_WINDOW_SQL = f"""
WITH t AS ({STREAM_TOP_HASHTAGS_SQL})
SELECT * FROM t WHERE window_start = (SELECT max(window_start) FROM t)
"""

_NEG = " OR ".join(f"contains(line, '{w}')" for w in ("suffered", "killed", "deaths", "disappoi", "sad", "concern", "bad", "fail"))
_POS = " OR ".join(f"contains(line, '{w}')" for w in ("survived", "happy", "wonderful", "bliss", "hope", "win"))

STREAM_KEYWORD_SENTIMENT_SQL = f"""
WITH l AS (SELECT DISTINCT {_WS} AS window_start, lower(replace(value, ',', '')) AS line
           FROM wire_lines WHERE value IS NOT NULL)
SELECT window_start, 'negative' AS tag, count(*) FILTER (WHERE {_NEG}) AS ct FROM l GROUP BY 1
UNION ALL
SELECT window_start, 'positive' AS tag, count(*) FILTER (WHERE {_POS}) AS ct FROM l GROUP BY 1
"""

STREAM_DEVICE_COUNTS_SQL = f"""
SELECT window_start, source, count(*) AS count FROM (
  SELECT {_WS} AS window_start,
         nullif(regexp_extract(trim(string_split(value, '~@')[3], ' '),
           'Android|Twitter Web App|iPhone|Facebook|HubSpot|iPad|EcoInternet3|Echofon', 0), '') AS source
  FROM wire_lines)
WHERE source IS NOT NULL GROUP BY 1, 2
"""

STREAM_LOCATION_COUNTS_SQL = f"""
SELECT window_start, location, count(*) AS count FROM (
  SELECT {_WS} AS window_start, trim(string_split(value, '~@')[2], ' ') AS location FROM wire_lines)
WHERE location IS NOT NULL AND location <> '' AND NOT contains(location, 'None') GROUP BY 1, 2
"""

STREAM_PREVIEW_SQL = f"""
SELECT window_start, CAST(position AS INTEGER) AS position, wire_seq, value FROM (
  SELECT {_WS} AS window_start, wire_seq, value,
         row_number() OVER (PARTITION BY {_WS} ORDER BY arrival_ts, value NULLS LAST, wire_seq) AS position
  FROM wire_lines)
WHERE position <= 10
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return RL.wire_stream(spark, tables.stream_path(data_dir, "wire_lines"))


# Snapshot the newest counts every this many micro-batches (about 17 minutes at 10 s).
COMPACT_EVERY = 100


def _run_versioned(spark, data_dir, name, shape, keys, values, after=None):
    base = work_path(spark, name)
    q = RL.start_versioned(shape(_lines(spark, data_dir)), f"{base}/sink", f"{base}/checkpoint",
                           after=after, keys=keys, values=values, compact_every=COMPACT_EVERY)
    q.awaitTermination()
    return f"{base}/sink"


def stream_wire_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay lines appended to a durable parquet sink in 10-second micro-batches."""
    base = work_path(spark, "wire_ingest")
    q = RL.start_ingest(_lines(spark, data_dir), f"{base}/sink", f"{base}/checkpoint", live=True)
    q.processAllAvailable()
    q.stop()
    return spark.read.parquet(f"{base}/sink")


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per 20-second window."""
    sink = _run_versioned(spark, data_dir, "window_counts", RL.window_counts, ["window_start"], ["lines"])
    return RL.latest_versions(spark, sink, ["window_start"], ["lines"])


STREAM_SLIDING_COUNTS_SQL = """
WITH b AS (SELECT floor(epoch(arrival_ts) / 20) * 20 AS s FROM wire_lines),
w AS (SELECT s - 20 * k AS start FROM b, (VALUES (0), (1), (2)) o(k))
SELECT to_timestamp(start) AS window_start, to_timestamp(start + 60) AS window_end, count(*) AS lines
FROM w GROUP BY start
"""


def stream_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per 60-second window sliding every 20 seconds."""
    sink = _run_versioned(spark, data_dir, "sliding_counts", RL.sliding_counts,
                          ["window_start", "window_end"], ["lines"])
    return RL.latest_versions(spark, sink, ["window_start", "window_end"], ["lines"])


def stream_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten hashtag tokens per window."""
    sink = _run_versioned(spark, data_dir, "hashtag_windows", RL.hashtag_counts,
                          ["window_start", "tag"], ["count"])
    counts = RL.latest_versions(spark, sink, ["window_start", "tag"], ["count"])
    return RL.top_per_window(counts, "tag", "count", 10)


STREAM_NEW_HASHTAGS_SQL = f"""
WITH c AS (SELECT window_start, lower(tok) AS tag, count(*) AS count FROM ({_TOKENS_SQL})
           WHERE starts_with(tok, '#') GROUP BY 1, 2),
p AS (SELECT *, lag(window_start) OVER (PARTITION BY tag ORDER BY window_start) AS prev FROM c)
SELECT window_start, tag, count FROM p WHERE prev IS NULL OR prev < window_start - INTERVAL 1 HOUR
"""


def stream_new_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags of each window that no window of the hour before it used."""
    sink = _run_versioned(spark, data_dir, "new_hashtags", RL.hashtag_counts,
                          ["window_start", "tag"], ["count"])
    return RL.new_tags(RL.latest_versions(spark, sink, ["window_start", "tag"], ["count"]))


STREAM_HASHTAG_VELOCITY_SQL = f"""
WITH c AS (SELECT window_start, lower(tok) AS tag, count(*) AS count FROM ({_TOKENS_SQL})
           WHERE starts_with(tok, '#') GROUP BY 1, 2),
p AS (SELECT *, coalesce(sum(count) OVER (PARTITION BY tag ORDER BY epoch(window_start)
                 RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING), 0) / 180.0 AS prior_mean FROM c)
SELECT window_start, tag, count, prior_mean, count / nullif(prior_mean, 0) AS velocity FROM p
"""


def stream_hashtag_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and hashtag: count against its mean per window over the hour before."""
    sink = _run_versioned(spark, data_dir, "hashtag_velocity", RL.hashtag_counts,
                          ["window_start", "tag"], ["count"])
    return RL.tag_velocity(RL.latest_versions(spark, sink, ["window_start", "tag"], ["count"]))


def stream_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent link tokens per window."""
    sink = _run_versioned(spark, data_dir, "url_windows", RL.url_counts, ["window_start", "url"], ["ct"])
    counts = RL.latest_versions(spark, sink, ["window_start", "url"], ["ct"])
    return RL.top_per_window(counts, "url", "ct", 10)


def stream_keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines with negative and positive keywords per window."""
    sink = _run_versioned(spark, data_dir, "keyword_windows", RL.keyword_lines,
                          ["window_start", "line", "neg", "pos"], ["n"])
    lines = RL.latest_versions(spark, sink, ["window_start", "line", "neg", "pos"], ["n"])
    return RL.keyword_sentiment_from(lines)


def stream_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per client family per window."""
    sink = _run_versioned(spark, data_dir, "device_windows", RL.device_counts,
                          ["window_start", "source"], ["count"])
    return RL.latest_versions(spark, sink, ["window_start", "source"], ["count"])


def stream_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per stated location per window."""
    sink = _run_versioned(spark, data_dir, "location_windows", RL.location_counts,
                          ["window_start", "location"], ["count"])
    return RL.latest_versions(spark, sink, ["window_start", "location"], ["count"])


def _publish_latest(session: SparkSession, sink: str) -> None:
    tags = BD.read_boards(session, sink).select("window_start", F.col("item").alias("tag"), "count")
    RL.latest_window_ranking(tags).createOrReplaceGlobalTempView(LATEST_WINDOW_VIEW)


def stream_latest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest completed window's hashtag ranking, read through its fixed SQL name."""
    ensure_utc(spark)
    BD.replay_boards(spark, tables.stream_path(data_dir, "wire_lines"), BD.hashtag_items(),
                     lambda counts: BD.rank_boards(counts.where("board = 'hashtags'")), work_path(spark, "latest_window"), _publish_latest)
    return spark.table(f"global_temp.{LATEST_WINDOW_VIEW}")


LIVE_TREND_BOARDS_SQL = "\nUNION ALL\n".join(
    f"SELECT window_start, '{board}' AS board, item, count FROM ({sql}) r(window_start, item, count)"
    for board, sql in (("hashtags", STREAM_TOP_HASHTAGS_SQL), ("urls", STREAM_URL_COUNTS_SQL), ("mood", STREAM_KEYWORD_SENTIMENT_SQL),
                       ("devices", STREAM_DEVICE_COUNTS_SQL), ("locations", STREAM_LOCATION_COUNTS_SQL))
)


def live_trend_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All live boards of the relay from one stream, published window by window as they complete."""
    ensure_utc(spark)
    path = tables.stream_path(data_dir, "wire_lines")
    BD.replay_boards(spark, path, BD.board_items(), BD.rank_boards, work_path(spark, "trend_boards"), BD.publish_boards)
    boards = [spark.table(f"global_temp.{BD.VIEW_PREFIX}{name}").withColumn("board", F.lit(name)) for name in BD.BOARDS]
    return reduce(DataFrame.unionByName, boards).select("window_start", "board", "item", "count")


STREAM_AUTHOR_BURSTS_SQL = f"""
WITH p AS (SELECT {_WS} AS window_start, string_split(value, '~@') AS pieces FROM author_lines),
a AS (SELECT window_start, trim(pieces[len(pieces)], ' ') AS author_id FROM p WHERE len(pieces) >= 4)
SELECT window_start, author_id, count(*) AS lines FROM a
WHERE regexp_full_match(author_id, '[0-9]+') GROUP BY 1, 2 HAVING count(*) >= 5
"""


def stream_author_bursts(spark: SparkSession, data_dir: str, least: int = 5) -> DataFrame:
    """Authors with ``least`` or more lines in one 20-second window, reported when the window is complete."""
    ensure_utc(spark)
    found = BD.replay_boards(spark, tables.stream_path(data_dir, "author_lines"), BD.author_items(),
                             lambda counts: BD.bursts(counts, least), work_path(spark, "author_bursts"))
    return found.select("window_start", F.col("item").alias("author_id"), F.col("count").alias("lines"))


def stream_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten lines of each window."""
    base = work_path(spark, "preview")
    q = RL.start_preview(_lines(spark, data_dir), f"{base}/sink", f"{base}/checkpoint")
    q.awaitTermination()
    return RL.read_preview(spark, f"{base}/sink")


def stream_score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and lexicon labels of each relay line, scored as the lines stream in."""
    _, model = saved_model(spark, data_dir)
    lex = LX.PolarityLexicon.load(tables.polarity_lexicon(spark, data_dir))
    base = work_path(spark, "scored_lines")
    q = RL.start_scoring(_lines(spark, data_dir), model, lex, f"{base}/sink", f"{base}/checkpoint",
                         live=False)
    q.awaitTermination()
    return spark.read.parquet(f"{base}/sink")
