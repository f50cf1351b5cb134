"""Odd characters and malformed lines that the readers and filters must tell apart."""

from __future__ import annotations

from postlens.functions.text import normalize_line
from postlens.operators.filters import has_hashtag
from postlens.sources.json_archive import parse_tweet_lines
from postlens.sources.writers import read_counts_tsv, write_counts_tsv


def test_only_whole_json_objects_are_posts(spark):
    # Deliberately malformed lines, made up for the test.
    bad = ['{"id": 8} {"id": 9}', '{"id": 8}}', "{'id': 5}", '{"full_text": "a\tb"}', '{"id": 1}, {"id": 2}', "[1]", "null", ""]
    good = [' {"id": 1, "full_text": "a, ] [ b"} ', '{"id": 2, "id": 2}', '{"id": "x"}', "{}"]
    lines = spark.createDataFrame(list(enumerate(bad + good)), "line_id long, line string")
    assert sorted(x.line_id for x in parse_tweet_lines(lines).collect()) == list(range(len(bad), len(bad) + len(good)))


def test_count_files_keep_keys(spark, scratch_dir):
    keys = ["a\u0085b", "a b", "a\rb", "a b", '"q"']
    write_counts_tsv(spark.createDataFrame([(k, 1) for k in keys], "key string, count long"), f"{scratch_dir}/counts", "key")
    assert {x.key for x in read_counts_tsv(spark, f"{scratch_dir}/counts").collect()} == set(keys)


def test_hashtags_fold_case_and_lines_map_single_characters(spark):
    tags = "entities struct<hashtags: array<struct<text: string>>>"
    rows = [((([(t,)],)),) for t in ("CORONAVIRUS", "coronaviruſ", "coronavirus\n", "xcoronavirus")]
    assert [x[0] for x in spark.createDataFrame(rows, tags).select(has_hashtag("Coronavirus")).collect()] == [True, True, False, False]
    assert spark.createDataFrame([("ΟΔΟΣ, A",)], "t string").select(normalize_line("t")).first()[0] == "οδοσ a"
