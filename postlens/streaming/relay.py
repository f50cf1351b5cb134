"""Live trends over relay wire lines with Structured Streaming.

Lines arrive as files of ``(wire_seq, arrival_ts, value)`` rows. Windows are
20-second tumbling windows on ``arrival_ts`` aligned to the epoch, with a
20-minute watermark: late lines up to that bound still count in their window,
and aggregate state older than the watermark is dropped, so state stays bounded.

Windowed counts run in **update** mode into a *versioned sink*: every
micro-batch writes the rows it changed under ``batch_id=<n>`` (overwriting that
folder if the batch is replayed after a restart, so a replay never adds rows).
Readers take the newest version of each key. Per-window rankings (top tags,
top links, previews) are computed when reading, over the merged counts, never
on a partial micro-batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions import lexicon as LX
from postlens.functions import text as T
from postlens.operators.network import line_author
from postlens.operators.sentiment import NEGATIVE_KEYWORDS, POSITIVE_KEYWORDS, any_substring

WIRE_SCHEMA = "wire_seq bigint, arrival_ts timestamp, value string"
WINDOW = "20 seconds"
LATENESS = "20 minutes"
BATCH_INTERVAL = "10 seconds"


def wire_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of relay lines from the files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(WIRE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def windowed(lines: DataFrame) -> DataFrame:
    """Adds ``window`` (20 s tumbling, epoch aligned) under a 20-minute watermark."""
    return lines.withWatermark("arrival_ts", LATENESS).withColumn(
        "window", F.window("arrival_ts", WINDOW)
    )


def _trigger(writer, live: bool):
    if live:
        return writer.trigger(processingTime=BATCH_INTERVAL)
    return writer.trigger(availableNow=True)


def _finish(q: StreamingQuery, live: bool) -> StreamingQuery:
    if not live:
        q.awaitTermination()
    return q


# ------------------------------------------------------------------ versioned sink

def versioned_writer(sink: str, after=None, keys=None, values=None, compact_every: int = 0):
    """foreachBatch function writing each micro-batch's rows under ``sink/batch_id=<n>``.

    With ``compact_every > 0`` (and the sink's ``keys`` and ``values``), every
    that many batches the newest value of each key is written as a snapshot
    ``sink/_snapshot/at=<n>`` and recorded in ``sink/_snapshots``; readers then
    read that snapshot plus the batches after it, so a long-running stream is
    not re-read from its first batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{sink}/batch_id={batch_id}"
        )
        session = batch.sparkSession
        if compact_every and keys and (batch_id + 1) % compact_every == 0:
            latest = latest_versions(session, sink, keys, values)
            latest.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
                f"{sink}/_snapshot/at={batch_id}"
            )
            session.createDataFrame([(batch_id,)], "at bigint").write.mode("append").json(
                f"{sink}/_snapshots"
            )
        if after is not None:
            after(session, sink)

    return write


def _newest_snapshot(spark: SparkSession, sink: str):
    try:
        row = spark.read.schema("at bigint").json(f"{sink}/_snapshots").agg(F.max("at")).first()
    except AnalysisException:
        return None
    return None if row is None else row[0]


def _start_with_state_partitions(writer, spark: SparkSession, state_partitions: int | None) -> StreamingQuery:
    """Start a stateful query with its own number of state partitions.

    The count is fixed in the checkpoint when a query first starts. It defaults
    to the cluster's cores: relay state is bounded by the watermark, and a
    session-wide shuffle setting sized for batch jobs would open that many state
    stores per micro-batch. The session setting is restored once the query has
    taken its own copy.
    """
    n = state_partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def start_stateful(writer, spark: SparkSession, live: bool, state_partitions: int | None = None) -> StreamingQuery:
    """Start a stateful query: for good when ``live``, else over all that is there, waiting for its end."""
    return _finish(_start_with_state_partitions(_trigger(writer, live), spark, state_partitions), live)


def start_versioned(agg: DataFrame, sink: str, checkpoint: str, live: bool = False, after=None,
                    state_partitions: int | None = None, keys=None, values=None,
                    compact_every: int = 0) -> StreamingQuery:
    """Run an update-mode aggregation into a versioned sink (optionally compacted)."""
    writer = versioned_writer(sink, after, keys, values, compact_every)
    w = agg.writeStream.outputMode("update").foreachBatch(writer).option(
        "checkpointLocation", checkpoint
    )
    q = _start_with_state_partitions(_trigger(w, live), agg.sparkSession, state_partitions)
    return _finish(q, live)


def latest_versions(spark: SparkSession, sink: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest value columns of each key in a versioned sink.

    Reads the newest snapshot, if any, and only the batch folders after it
    (a partition filter on ``batch_id``).
    """
    cols = [*keys, *values, "batch_id"]
    rows = spark.read.parquet(sink).select(*cols)
    at = _newest_snapshot(spark, sink)
    if at is not None:
        rows = spark.read.parquet(f"{sink}/_snapshot/at={at}").select(*cols).unionByName(
            rows.where(F.col("batch_id") > at)
        )
    newest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id"))
    return rows.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


# ------------------------------------------------------------------ stream shapes

def window_counts(lines: DataFrame) -> DataFrame:
    """Lines per window (null values and repeats included)."""
    return windowed(lines).groupBy("window").agg(F.count(F.lit(1)).alias("lines")).select(
        F.col("window.start").alias("window_start"), "lines"
    )


def sliding_counts(lines: DataFrame, length: str = "60 seconds", slide: str = "20 seconds") -> DataFrame:
    """Lines per sliding window (``length`` long, starting every ``slide``, epoch aligned)."""
    w = lines.withWatermark("arrival_ts", LATENESS).withColumn("window", F.window("arrival_ts", length, slide))
    return w.groupBy("window").agg(F.count(F.lit(1)).alias("lines")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "lines"
    )


def _space_tokens(lines: DataFrame, keep: Column, token_name: str) -> DataFrame:
    w = windowed(lines)
    toks = w.select("window", F.explode(T.space_tokens("value")).alias("_tok"))
    return toks.where(keep(F.col("_tok"))).select("window", F.lower("_tok").alias(token_name))


def hashtag_counts(lines: DataFrame) -> DataFrame:
    """Per window and lower-cased '#' token: occurrences (tokens split on single spaces)."""
    tags = _space_tokens(lines, lambda t: t.startswith("#"), "tag")
    return tags.groupBy("window", "tag").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("window.start").alias("window_start"), "tag", "count"
    )


def url_counts(lines: DataFrame) -> DataFrame:
    """Per window and lower-cased token starting with lower-case 'http': occurrences."""
    urls = _space_tokens(lines, lambda t: t.startswith("http"), "url")
    return urls.groupBy("window", "url").agg(F.count(F.lit(1)).alias("ct")).select(
        F.col("window.start").alias("window_start"), "url", "ct"
    )


def keyword_lines(lines: DataFrame) -> DataFrame:
    """Distinct normalised lines per window with their negative/positive keyword flags."""
    w = windowed(lines.where(F.col("value").isNotNull()))
    line = T.normalize_line("value")
    flagged = w.select(
        "window",
        line.alias("line"),
        any_substring(line, NEGATIVE_KEYWORDS).alias("neg"),
        any_substring(line, POSITIVE_KEYWORDS).alias("pos"),
    )
    return flagged.groupBy("window", "line", "neg", "pos").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("window.start").alias("window_start"), "line", "neg", "pos", "n"
    )


def device_counts(lines: DataFrame) -> DataFrame:
    """Lines per client family (from the third wire field) per window."""
    w = windowed(lines)
    fam = T.device_family(T.wire_field("value", 2))
    return (
        w.select("window", fam.alias("source"))
        .where(F.col("source").isNotNull())
        .groupBy("window", "source")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("window.start").alias("window_start"), "source", "count")
    )


def location_counts(lines: DataFrame) -> DataFrame:
    """Lines per stated location per window; missing, empty and 'None'-holding locations left out."""
    w = windowed(lines)
    loc = T.wire_field("value", 1)
    return (
        w.select("window", loc.alias("location"))
        .where(F.col("location").isNotNull() & (F.col("location") != "") & ~F.col("location").contains("None"))
        .groupBy("window", "location")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("window.start").alias("window_start"), "location", "count")
    )


# ------------------------------------------------------------------ readers of the sinks

def top_per_window(counts: DataFrame, key: str, count: str, k: int = 10) -> DataFrame:
    """First ``k`` keys of each window by count descending, then key ascending."""
    w = Window.partitionBy("window_start").orderBy(F.desc(count), F.asc(key))
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def new_tags(counts: DataFrame, quiet: str = "1 hour") -> DataFrame:
    """Tags of each window not seen in any window that started within ``quiet`` before it.

    One ``lag`` per tag over its windows in time order: the tag is new when its
    previous window is missing or older than ``quiet``. Each tag's rows are
    its windows (bounded by the stream's length), and no window pairs are formed.
    """
    w = Window.partitionBy("tag").orderBy("window_start")
    prev = F.lag("window_start").over(w)
    fresh = prev.isNull() | (prev < F.col("window_start") - F.expr(f"INTERVAL {quiet}"))
    return counts.withColumn("_new", fresh).where("_new").drop("_new")


def tag_velocity(counts: DataFrame, history_seconds: int = 3600, window_seconds: int = 20) -> DataFrame:
    """Per window and tag: ``prior_mean``, the tag's mean count per window over the
    ``history_seconds`` before the window (windows without the tag count as zero),
    and ``velocity``, the window's count divided by that mean (null when the tag
    was absent).

    A range frame over each tag's windows in time order sums the earlier counts;
    a tag's rows are its windows, so no window pairs are formed.
    """
    t = F.unix_seconds("window_start")
    w = Window.partitionBy("tag").orderBy(t).rangeBetween(-history_seconds, -1)
    prior = F.coalesce(F.sum("count").over(w), F.lit(0)).cast("double")
    mean = prior / F.lit(history_seconds // window_seconds)
    return counts.withColumn("prior_mean", mean).withColumn(
        "velocity", F.try_divide(F.col("count").cast("double"), F.nullif(F.col("prior_mean"), F.lit(0.0)))
    )


def keyword_sentiment_from(lines: DataFrame) -> DataFrame:
    """Two rows per window: distinct lines with negative and positive keywords."""
    per_window = lines.groupBy("window_start").agg(
        F.count_if("neg").alias("negative"), F.count_if("pos").alias("positive")
    )
    return per_window.unpivot(["window_start"], ["negative", "positive"], "tag", "ct")


def latest_window_ranking(counts: DataFrame, k: int = 10) -> DataFrame:
    """The top-``k`` tag ranking of the newest window that holds any tag."""
    ranked = top_per_window(counts, "tag", "count", k)
    newest = counts.select(F.max("window_start")).scalar()
    return ranked.where(F.col("window_start") == newest)


# ------------------------------------------------------------------ preview

def preview_writer(sink: str, n: int = 10, console: bool = False):
    """foreachBatch function keeping each window's first ``n`` lines of the micro-batch.

    The first ``n`` lines of a window over all batches are among the union of
    the per-batch first ``n``, so the reader re-ranks that small union. With
    ``console=True`` the preview of every window is shown once, whole, when lines have
    arrived that are later than its end by the accepted lateness.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy("window_start").orderBy(
            F.asc("arrival_ts"), F.asc_nulls_last("value"), F.asc("wire_seq")
        )
        firsts = (
            batch.withColumn("window_start", F.window("arrival_ts", WINDOW).start)
            .withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= n)
            .select("window_start", "arrival_ts", "wire_seq", "value")
        )
        firsts.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        if console:
            closed = completed_previews(batch.sparkSession, sink, batch_id, n).orderBy("window_start", "position")
            closed.show(max(1, closed.count()), truncate=False)

    return write


def completed_previews(spark: SparkSession, sink: str, batch_id: int, n: int = 10) -> DataFrame:
    """Previews of the windows that batch ``batch_id`` completed."""
    newest = spark.read.parquet(sink).where(F.col("batch_id") <= batch_id).agg(
        F.max("arrival_ts").alias("now"), F.max(F.when(F.col("batch_id") < batch_id, F.col("arrival_ts"))).alias("before"))
    end = F.col("window_start") + F.expr(f"INTERVAL {WINDOW}") + F.expr(f"INTERVAL {LATENESS}")
    done = (end <= F.col("now")) & F.coalesce(end > F.col("before"), F.lit(True))
    return read_preview(spark, sink, n).join(F.broadcast(newest), done).drop("now", "before")


def start_preview(lines: DataFrame, sink: str, checkpoint: str, n: int = 10, live: bool = False,
                  console: bool = False) -> StreamingQuery:
    """Keep each window's first ``n`` lines; with ``console=True`` also print each completed window's preview."""
    w = lines.writeStream.foreachBatch(preview_writer(sink, n, console)).option("checkpointLocation", checkpoint)
    return _finish(_trigger(w, live).start(), live)


def read_preview(spark: SparkSession, sink: str, n: int = 10) -> DataFrame:
    """The first ``n`` lines of each window with their 1-based position, from a preview sink."""
    firsts = spark.read.parquet(sink)
    w = Window.partitionBy("window_start").orderBy(
        F.asc("arrival_ts"), F.asc_nulls_last("value"), F.asc("wire_seq")
    )
    return (
        firsts.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("window_start", "position", "wire_seq", "value")
    )


# ------------------------------------------------------------------ append sinks

def start_ingest(lines: DataFrame, sink: str, checkpoint: str, live: bool = True) -> StreamingQuery:
    """Append relay lines to a parquet sink; the checkpoint makes restarts exactly-once."""
    w = lines.select("wire_seq", "arrival_ts", "value").writeStream.format("parquet").outputMode(
        "append"
    ).option("path", sink).option("checkpointLocation", checkpoint)
    return _finish(_trigger(w, live).start(), live)


def scored_lines(lines: DataFrame, model: PipelineModel, lex: LX.PolarityLexicon) -> DataFrame:
    """Each non-null line with the saved model's label and the lexicon label (stateless)."""
    norm = lines.where(F.col("value").isNotNull()).withColumn(
        "line", T.letters_only(T.normalize_line("value"))
    )
    scored = model.transform(norm.withColumn("text", F.col("line")))
    return scored.withColumn(
        "lexicon_label", F.expr(LX.polarity_of_text_sql("line", lex, finish=LX.LABEL))
    ).select("wire_seq", "line", F.col("predicted_label").alias("model_label"), "lexicon_label")


def start_scoring(lines: DataFrame, model: PipelineModel, lex: LX.PolarityLexicon, sink: str,
                  checkpoint: str, live: bool = True) -> StreamingQuery:
    """Append scored lines to a parquet sink; the checkpoint keeps each line scored once."""
    w = scored_lines(lines, model, lex).writeStream.format("parquet").outputMode("append").option(
        "path", sink
    ).option("checkpointLocation", checkpoint)
    return _finish(_trigger(w, live).start(), live)


BACKGROUND_SCHEMA = "wire_seq bigint, author_id string, archived_posts bigint, verified boolean, followers bigint"


def lines_with_background(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Lines that name their author, with the author's row of ``profiles``; unknown authors have 0 archived posts.

    No state is kept, so a line is answered however late it comes.
    """
    named = lines.select("wire_seq", line_author("value").alias("author_id")).where("author_id is not null")
    return named.join(profiles, "author_id", "left").select(
        "wire_seq",
        "author_id",
        F.coalesce("archived_posts", F.lit(0)).alias("archived_posts"),
        F.coalesce("verified", F.lit(False)).alias("verified"),
        "followers",
    )


def start_backgrounds(lines: DataFrame, profiles: DataFrame, sink: str, checkpoint: str, live: bool = True) -> StreamingQuery:
    """Append lines with their author's background to a parquet sink; the checkpoint keeps each line answered once."""
    w = lines_with_background(lines, profiles).writeStream.format("parquet").outputMode("append")
    return _finish(_trigger(w.option("path", sink).option("checkpointLocation", checkpoint), live).start(), live)
