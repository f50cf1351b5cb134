"""Laws of the jobs whose results SQL cannot state: restarts, idempotence,
round trips, model agreement, and the shape of the physical plans."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from postlens.functions.model_udf import register_predict_sentiment
from postlens.ml import sentiment as MS
from postlens.operators import archive as A
from postlens.plans import archive as archive_jobs
from postlens.plans import reports as report_jobs
from postlens.plans import sentiment_model as model_jobs
from postlens.sources import tables
from postlens.sources import writers as W
from postlens.sources.capture_csv import read_capture_csv, write_capture_csv
from postlens.streaming import relay as RL


def _split_wire_files(spark, sf001, folder, parts=3):
    lines = tables.wire_lines(spark, sf001)
    n = lines.count()
    bounds = [n * i // parts for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part{i}")
        lines.where((F.col("wire_seq") >= bounds[i]) & (F.col("wire_seq") < bounds[i + 1])).coalesce(1) \
            .write.parquet(p)
        paths.append(p)
    return lines, paths


def test_ingest_restart_is_exactly_once(spark, sf001, scratch_dir):
    lines, parts = _split_wire_files(spark, sf001, os.path.join(scratch_dir, "staged"))
    src = os.path.join(scratch_dir, "incoming")
    os.makedirs(src)
    sink, ck = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck")
    for i, p in enumerate(parts):
        # Files land in the watched folder one at a time; the query restarts after each.
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(src, f"{i}-{f}"))
        RL.start_ingest(RL.wire_stream(spark, src), sink, ck, live=False)
    got = spark.read.parquet(sink)
    assert got.count() == lines.count()
    assert got.select("wire_seq").distinct().count() == lines.count()
    assert got.exceptAll(lines).count() == 0


def test_window_counts_across_restarts_equal_batch(spark, sf001, scratch_dir):
    lines, parts = _split_wire_files(spark, sf001, os.path.join(scratch_dir, "staged"))
    src = os.path.join(scratch_dir, "incoming")
    os.makedirs(src)
    sink, ck = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck")
    for i, p in enumerate(parts):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(src, f"{i}-{f}"))
        RL.start_versioned(RL.window_counts(RL.wire_stream(spark, src)), sink, ck)
    got = RL.latest_versions(spark, sink, ["window_start"], ["lines"])
    batch = lines.groupBy(F.window("arrival_ts", "20 seconds").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines"))
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_merge_is_idempotent(spark, sf001):
    tw = tables.tweets(spark, sf001)
    lines = tables.archive_lines(spark, sf001)
    v0 = A.merge_captures(tw.select("id", "retweet_count", "full_text", F.lit(1).cast("bigint").alias("weight")))
    v1, applied = archive_jobs.upsert_archive_lines(v0, None, lines)
    v1 = v1.cache()
    v2, again = archive_jobs.upsert_archive_lines(v1, applied, lines)
    assert again.count() == 0
    assert v2.exceptAll(v1).count() == 0 and v1.exceptAll(v2).count() == 0
    parsed = A.post_captures(lines.select("line_id", "line")).count()
    assert v1.agg(F.sum("captures")).first()[0] == tw.where(F.col("id").isNotNull()).count() + parsed
    assert v1.count() == v1.select("id").distinct().count()


def test_collector_resumes_without_repeats(spark, sf001, scratch_dir):
    lines = tables.archive_lines(spark, sf001)
    one = os.path.join(scratch_dir, "one")
    archive_jobs.collect_batch(spark, lines, one, rows_per_file=7)
    whole = archive_jobs.read_archive(spark, one)
    ids = sorted(r.id for r in whole.select("id").collect())
    assert ids and len(ids) == len(set(ids))
    mid = ids[len(ids) // 2]
    two = os.path.join(scratch_dir, "two")
    c1 = archive_jobs.collect_batch(spark, lines, two, rows_per_file=7, max_id=mid)
    assert c1 == mid
    c2 = archive_jobs.collect_batch(spark, lines, two, rows_per_file=7)
    c3 = archive_jobs.collect_batch(spark, lines, two, rows_per_file=7)
    assert c2 == c3 == ids[-1]
    split_ids = sorted(r.id for r in archive_jobs.read_archive(spark, two).select("id").collect())
    assert split_ids == ids
    # No file holds more than rows_per_file lines.
    per_file = spark.read.text(os.path.join(two, "batch_from=*")).groupBy(F.input_file_name()).count()
    assert per_file.agg(F.max("count")).first()[0] <= 7


def test_tsv_and_json_round_trips(spark, sf001, scratch_dir):
    counts = report_jobs.hashtag_counts(spark, sf001)
    tsv = os.path.join(scratch_dir, "tsv")
    W.write_counts_tsv(counts, tsv, key="hashtag", single_file=True)
    back = W.read_counts_tsv(spark, tsv, key="hashtag")
    assert back.exceptAll(counts).count() == 0 and counts.exceptAll(back).count() == 0
    values = [int(line.split("\t")[1]) for line in
              open([os.path.join(tsv, f) for f in os.listdir(tsv) if f.startswith("part-")][0])]
    assert values == sorted(values, reverse=True)
    rep = archive_jobs.write_report_json(spark, sf001)
    assert rep.exceptAll(report_jobs.country_counts(spark, sf001)).count() == 0


def test_capture_csv_round_trip(spark, scratch_dir):
    # Made-up capture lines with quotes, backslashes, padding and non-ASCII text.
    rows = [(1, "f1", 'say "hi" \\o/ '), (2, "f1", "  café ~@ none"), (3, "f2", ""), (4, "f2", None),
            (5, "f2", 'a,b "c"'), (6, "f2", "two\nlines"), (7, "f1", "a\rb\r\nc\n")]
    df = spark.createDataFrame(rows, "post_id long, capture_file string, tweet_txt string")
    path = os.path.join(scratch_dir, "csv")
    write_capture_csv(df, path, "tweet_txt", "capture_file")
    got = sorted(r.tweet_txt for r in read_capture_csv(spark, path).collect())
    assert got == sorted(r[2] for r in rows if r[2] is not None)


def test_saved_model_and_sql_function_agree(spark, sf001):
    path, rows = model_jobs.train_and_save(spark, sf001)
    model = PipelineModel.load(path)
    name = register_predict_sentiment(spark, path, "predict_sentiment_check")
    lines = tables.wire_lines(spark, sf001).select(
        "wire_seq", F.lower(F.translate("value", ",", "")).alias("text")).where("text IS NOT NULL")
    by_model = MS.predict(model, lines).select("wire_seq", F.col("predicted_label").alias("a"))
    by_sql = lines.select("wire_seq", F.expr(f"{name}(text)").alias("b"))
    joined = by_model.join(by_sql, "wire_seq")
    assert joined.count() == lines.count()
    assert joined.where("a <> b").count() == 0
    reloaded = model_jobs.save_load_sentiment_model(spark, sf001)
    assert reloaded.where("prediction <> reloaded_prediction").count() == 0


def test_vocabulary_comes_from_train_rows(spark, sf001):
    vocab = {r.term: r.doc_freq for r in model_jobs.tfidf_vocabulary(spark, sf001).collect()}
    path, rows = model_jobs.train_and_save(spark, sf001)
    model_terms = set(MS.vocabulary_terms(PipelineModel.load(path)))
    assert model_terms == set(vocab)
    assert all(t.isascii() and t.isalpha() and t.islower() and len(t) >= 2 for t in vocab)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm(spark, sf001):
    for job in (report_jobs.hashtag_counts, report_jobs.word_counts, report_jobs.latest_post_per_user,
                report_jobs.track_keywords):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_prune_columns_and_push_filters(spark, sf001):
    lang = report_jobs.language_counts(spark, sf001)
    plan = _plan(lang)
    assert "ReadSchema: struct<lang:string>" in plan
    search = _plan(report_jobs.search_hashtag_lang(spark, sf001))
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)]" in search


def test_top_k_is_not_a_global_sort(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(report_jobs.top_hashtags(spark, sf001))


def test_store_rerun_and_interrupted_version(spark, sf001, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    lines = tables.archive_lines(spark, sf001)
    seed = A.merge_captures(tables.tweets(spark, sf001).select(
        "id", "retweet_count", "full_text", F.lit(1).cast("bigint").alias("weight")))
    v0 = archive_jobs.upsert_into_store(spark, store, lines, seed).cache()
    # An interrupted attempt leaves files of version 1 without a commit record.
    v0.limit(3).write.parquet(os.path.join(store, "posts", "v=1"))
    assert archive_jobs.committed_version(spark, store) == 0
    v1 = archive_jobs.upsert_into_store(spark, store, lines)
    assert archive_jobs.committed_version(spark, store) == 1
    assert v1.exceptAll(v0).count() == 0 and v0.exceptAll(v1).count() == 0


def test_preview_console_and_query_view(spark, sf0001, scratch_dir, capsys):
    lines = RL.wire_stream(spark, tables.stream_path(sf0001, "wire_lines"))
    sink, ck = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck")
    RL.start_preview(lines, sink, ck, n=2, console=True)
    assert "position" in capsys.readouterr().out
    prev = RL.read_preview(spark, sink, 2)
    got = tables.query_view(prev, "preview_check",
                            "SELECT window_start, max(position) AS m FROM preview_check GROUP BY 1")
    assert got.where("m > 2").count() == 0 and got.count() > 0


def test_join_scorers_equal_inline_scorers(spark, sf001):
    from postlens.functions import lexicon as LX
    from postlens.operators import sentiment as S

    tw = tables.tweets(spark, sf001)
    vlex = tables.valence_lexicon(spark, sf001)
    inline = S.valence_scores(tw, LX.ValenceLexicon.load(vlex)).select("id", "full_text", "score")
    joined = S.valence_scores_by_join(tw, vlex).select("id", "full_text", "score")
    assert inline.exceptAll(joined).count() == 0 and joined.exceptAll(inline).count() == 0
    corpus = tables.corpus_posts(spark, sf001)
    plex = tables.polarity_lexicon(spark, sf001)
    a = S.polarity_scores(corpus, LX.PolarityLexicon.load(plex)).select(
        "post_id", F.round("sentiment_value", 9).alias("v"))
    b = S.polarity_scores_by_join(corpus, plex).select("post_id", F.round("sentiment_value", 9).alias("v"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_oversized_lexicon_is_refused_inline(spark, sf001):
    import pytest

    from postlens.functions import lexicon as LX

    with pytest.raises(LX.LexiconTooLarge):
        LX.collect_bounded(tables.valence_lexicon(spark, sf001), limit=10)


def test_trigger_join_equals_inline_flags(spark, sf001):
    from postlens.functions import lexicon as LX
    from postlens.operators import political as P

    tw = tables.tweets(spark, sf001)
    trig = tables.term_list(spark, sf001, "political")
    a = P.political_flags(tw, LX.load_triggers(trig)).select("id", "full_text", "political")
    b = P.political_flags_by_join(tw, trig).select("id", "full_text", "political")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rank_is_gap_free_under_many_partitions(spark, sf001):
    prev = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        rows = [tuple(r) for r in report_jobs.ranked_user_counts(spark, sf001).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", prev)
    rows.sort(key=lambda r: r[2])
    assert [r[2] for r in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda r: (-r[1], r[0]))


def test_compacted_sink_equals_uncompacted(spark, sf001, scratch_dir):
    lines, parts = _split_wire_files(spark, sf001, os.path.join(scratch_dir, "staged"), parts=4)
    src = os.path.join(scratch_dir, "incoming")
    os.makedirs(src)
    sink, ck = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck")
    for i, p in enumerate(parts):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(src, f"{i}-{f}"))
        RL.start_versioned(RL.hashtag_counts(RL.wire_stream(spark, src)), sink, ck,
                           keys=["window_start", "tag"], values=["count"], compact_every=2)
    assert os.path.isdir(os.path.join(sink, "_snapshot"))
    got = RL.latest_versions(spark, sink, ["window_start", "tag"], ["count"])
    # The same counts computed over the whole table as a batch.
    tokens = lines.select(F.window("arrival_ts", "20 seconds").start.alias("window_start"),
                          F.explode(F.split("value", " ")).alias("t")).where(F.col("t").startswith("#"))
    expect = tokens.groupBy("window_start", F.lower("t").alias("tag")).agg(F.count(F.lit(1)).alias("count"))
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0


def test_cursor_slices_partition_the_table(spark, sf001):
    from postlens.operators import filters as FL

    tw = tables.tweets(spark, sf001)
    ids = sorted(r.id for r in tw.select("id").distinct().collect())
    mid = ids[len(ids) // 3]
    first = FL.posts_since_id(tw, 0, mid)
    rest = FL.posts_since_id(tw, mid)
    assert first.select("next_cursor").distinct().collect()[0][0] == mid
    both = first.select("id", "retweet_count").unionByName(rest.select("id", "retweet_count"))
    whole = tw.where("id > 0").select("id", "retweet_count")
    assert both.exceptAll(whole).count() == 0 and whole.exceptAll(both).count() == 0
    assert FL.posts_since_id(tw, ids[-1]).count() == 0


def test_letter_case_of_search_terms_does_not_matter(spark, sf001):
    from postlens.operators import filters as FL

    tw = tables.tweets(spark, sf001)
    a = FL.search_hashtag_lang(tw, "coronavirus").select("id", "full_text")
    b = FL.search_hashtag_lang(tw, "CoronaVirus").select("id", "full_text")
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = FL.track_keywords(tw, ("COVID19", "Pandemic")).select("id")
    d = FL.track_keywords(tw, ("covid19", "pandemic")).select("id")
    assert c.count() > 0 and c.exceptAll(d).count() == 0 and d.exceptAll(c).count() == 0
    lines = tables.archive_lines(spark, sf001)
    e = A.qualifying_posts(lines, "CORONAVIRUS").select("id")
    f = A.qualifying_posts(lines, "coronavirus").select("id")
    assert e.exceptAll(f).count() == 0 and f.exceptAll(e).count() == 0


def test_late_lines_and_empty_restart(spark, scratch_dir):
    import datetime as dt

    # Made-up relay lines: two on time, then a late one within the 20-minute bound
    # together with a line that moves the watermark, then one far beyond the bound.
    t0 = dt.datetime(2020, 4, 15, 14, 0, 5)
    batches = [
        [(1, t0, "a"), (2, t0 + dt.timedelta(seconds=20), "b")],
        [(3, t0 + dt.timedelta(seconds=2), "late"), (4, t0 + dt.timedelta(minutes=30), "c")],
        [(5, t0 + dt.timedelta(seconds=3), "too late")],
    ]
    src = os.path.join(scratch_dir, "incoming")
    sink, ck = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck")
    for i, rows in enumerate(batches + [[]]):
        if rows:
            spark.createDataFrame(rows, RL.WIRE_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"b{i}"))
        RL.start_versioned(RL.window_counts(RL.wire_stream(spark, os.path.join(src, "*"))), sink, ck)
    got = {r.window_start: r.lines for r in RL.latest_versions(spark, sink, ["window_start"], ["lines"]).collect()}
    assert got[dt.datetime(2020, 4, 15, 14, 0, 0)] == 2      # on time plus the late line
    assert got[dt.datetime(2020, 4, 15, 14, 0, 20)] == 1
    assert got[dt.datetime(2020, 4, 15, 14, 30, 0)] == 1
    assert sum(got.values()) == 4                            # the line beyond the bound is dropped
