"""Files that jobs leave for other programs: relay records and the class balance."""

from __future__ import annotations

from postlens.plans.archive import keyword_relay_feed
from postlens.plans.sentiment import sentiment_corpus_labelling


def test_file_stream_reads_relay_records(spark, sf0001, scratch_dir):
    feed = f"{scratch_dir}/feed"
    records = keyword_relay_feed(spark, sf0001, feed)
    query = (
        spark.readStream.text(feed).writeStream.format("memory").queryName("relay_lines")
        .option("checkpointLocation", f"{scratch_dir}/progress").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert sorted(x.value for x in spark.table("relay_lines").collect()) == sorted(x.value for x in records.collect())
    assert records.count() > 0


def test_labelling_reports_rows_per_label(spark, sf0001, scratch_dir):
    balance = f"{scratch_dir}/balance"
    labelled = sentiment_corpus_labelling(spark, sf0001, balance)
    expected = {x.sentiment_description: x["count"] for x in labelled.groupBy("sentiment_description").count().collect()}
    assert {x.sentiment_description: x["count"] for x in spark.read.json(balance).collect()} == expected
