"""Boards of completed relay windows: counts that are published once and never change.

A window is complete when the watermark has passed it, 20 minutes after its end. Its counts
then leave the stream's state and are handed to the sink together, so a board can be ranked
as soon as it arrives. The relay's heartbeats are lines without a value in a folder of their
own: they move the watermark on when the relay is quiet, and close the last windows of a
finished session.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions import text as T
from postlens.operators.network import line_author
from postlens.operators.sentiment import NEGATIVE_KEYWORDS, POSITIVE_KEYWORDS, any_substring
from postlens.streaming import relay as RL

#: Fixed SQL names of the live boards are these with the board's name behind.
VIEW_PREFIX = "live_"
BOARDS = ("hashtags", "urls", "mood", "devices", "locations")
RANKED = ("hashtags", "urls")
#: Time between a heartbeat and the newest line that closes the line's window.
CLOSING_TIME = timedelta(minutes=21)
_COUNTS = "window_start timestamp, board string, item string, count bigint"


def _item(board: str, item: Column) -> Column:
    return F.struct(F.lit(board).alias("board"), item.alias("item"))


def _tokens(board: str, start: str) -> Column:
    return F.transform(F.filter(T.space_tokens("value"), lambda x: x.startswith(start)), lambda x: _item(board, F.lower(x)))


def board_items(value: str = "value") -> Column:
    """What a relay line counts for on the live boards, as ``board`` and ``item``; null for a null line.

    A line with a keyword counts for ``negative`` or ``positive`` under its digest, so that
    repeated lines can be told; every line counts for ``mood`` once.
    """
    line, location, device = T.normalize_line(value), T.wire_field(value, 1), T.device_family(T.wire_field(value, 2))
    digest = F.sha2(line, 256)
    single = F.array_compact(F.array(
        _item("mood", F.lit("")),
        F.when(any_substring(line, NEGATIVE_KEYWORDS), _item("negative", digest)),
        F.when(any_substring(line, POSITIVE_KEYWORDS), _item("positive", digest)),
        F.when((location != "") & ~location.contains("None"), _item("locations", location)),
        F.when(device.isNotNull(), _item("devices", device)),
    ))
    return F.when(F.col(value).isNotNull(), F.concat(single, _tokens("hashtags", "#"), _tokens("urls", "http")))


def hashtag_items() -> Column:
    """The hashtag tokens of a line alone."""
    return _tokens("hashtags", "#")


def author_items() -> Column:
    """The author of a line that names one."""
    author = line_author("value")
    return F.when(author.isNotNull(), F.array(_item("authors", author)))


def window_items(lines: DataFrame, items: Column) -> DataFrame:
    """Occurrences of the items of ``lines`` by window, for append mode.

    Every line, heartbeats included, also counts under the board ``lines``: were it left out
    here, the optimiser would drop it before the watermark sees its time.
    """
    marked = F.concat(F.array(_item("lines", F.lit(""))), F.coalesce(items, F.array()))
    rows = RL.windowed(lines).select("window", F.explode(marked).alias("at"))
    counts = rows.groupBy("window", "at.board", "at.item").agg(F.count("*").alias("count"))
    return counts.select(F.col("window.start").alias("window_start"), "board", "item", "count")


def rank_boards(counts: DataFrame, k: int = 10) -> DataFrame:
    """The boards of complete windows: the first ``k`` hashtags and links, all other items, and two rows of mood."""
    order = Window.partitionBy("window_start", "board").orderBy(F.desc("count"), "item")
    ranked = counts.where(F.col("board").isin(*RANKED)).withColumn("r", F.row_number().over(order)).where(F.col("r") <= k).drop("r")
    moods = (
        counts.where(F.col("board").isin("mood", "negative", "positive")).groupBy("window_start")
        .agg(*(F.count_if(F.col("board") == x).alias(x) for x in ("negative", "positive")))
        .unpivot("window_start", ["negative", "positive"], "item", "count")
        .select("window_start", F.lit("mood").alias("board"), "item", "count")
    )
    return ranked.unionByName(counts.where(F.col("board").isin("devices", "locations"))).unionByName(moods)


def bursts(counts: DataFrame, least: int = 5) -> DataFrame:
    """Authors with ``least`` or more lines in a complete window."""
    return counts.where((F.col("board") == "authors") & (F.col("count") >= least))


def read_boards(spark: SparkSession, sink: str) -> DataFrame:
    """All published rows; a batch repeated after a restart has replaced its own."""
    return spark.read.schema(f"{_COUNTS}, batch_id bigint").parquet(sink).drop("batch_id")


def publish_boards(spark: SparkSession, sink: str) -> None:
    """Make each board of the complete windows readable as ``global_temp.live_<board>``."""
    for board in BOARDS:
        found = read_boards(spark, sink).where(F.col("board") == board).drop("board")
        found.createOrReplaceGlobalTempView(VIEW_PREFIX + board)


def start_boards(lines: DataFrame, items: Column, shape: Callable[[DataFrame], DataFrame], base: str,
                 after: Callable[[SparkSession, str], None] | None = None, live: bool = True) -> StreamingQuery:
    """Publish ``shape`` of the items' counts for each completed window under ``base/sink``.

    ``after`` is called when a batch has published windows. The state holds the windows of the
    last 20 minutes only.
    """
    sink = f"{base}/sink"

    def write(batch: DataFrame, batch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        if after is not None:
            after(batch.sparkSession, sink)

    writer = window_items(lines, items).writeStream.outputMode("append").foreachBatch(write)
    return RL.start_stateful(writer.option("checkpointLocation", f"{base}/checkpoint"), lines.sparkSession, live)


def replay_boards(spark: SparkSession, path: str, items: Column, shape: Callable[[DataFrame], DataFrame], base: str,
                  after: Callable[[SparkSession, str], None] | None = None) -> DataFrame:
    """Run a finished relay session through ``start_boards`` and return all that was published."""
    beats = f"{base}/heartbeats"
    spark.createDataFrame([], RL.WIRE_SCHEMA).write.parquet(beats)
    lines = RL.wire_stream(spark, path).unionByName(RL.wire_stream(spark, beats))
    start_boards(lines, items, shape, base, after, live=False)
    newest = spark.read.schema(RL.WIRE_SCHEMA).parquet(path).agg(F.max("arrival_ts")).first()[0]
    if newest is not None:
        beat = spark.createDataFrame([(None, newest + CLOSING_TIME, None)], RL.WIRE_SCHEMA)
        beat.write.mode("append").parquet(beats)
        start_boards(lines, items, shape, base, after, live=False)
    return read_boards(spark, f"{base}/sink")
