"""Retweet influence and coordinated groups against plain Python."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from postlens.operators import graph as G
from postlens.operators import network as N
from postlens.plans import network as jobs
from tests.conftest import data_root


def lower(name: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), name)


def plain_influence(links: set[tuple]) -> dict:
    accounts = sorted({x for link in links for x in link})
    at = {x: k for k, x in enumerate(accounts)}
    source, target = (np.array([at[link[k]] for link in links]) for k in (0, 1))
    out, size = np.bincount(source, minlength=len(at)), len(at)
    rank = np.full(size, 1 / size)
    for _ in range(300):
        gains = np.bincount(target, rank[source] / out[source], minlength=size) + rank[out == 0].sum() / size
        rank = 0.15 / size + 0.85 * gains
    taken = np.bincount(target, minlength=size)
    return {x: (int(taken[k]), rank[k]) for x, k in at.items()}


def same_influence(rows, expected: dict) -> None:
    assert {x[0]: x[1] for x in rows} == {k: v[0] for k, v in expected.items()}
    assert all(abs(x[2] - expected[x[0]][1]) <= 2e-6 * expected[x[0]][1] for x in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_retweet_influence_equals_power_iteration(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    links = set()
    for row in pq.read_table(f"{data_dir}/tweets.parquet", columns=["full_text", "user"]).to_pylist():
        found = re.match("RT @([A-Za-z0-9_]+):", row["full_text"] or "")
        name = (row["user"] or {}).get("screen_name")
        if found and name is not None and lower(name) != lower(found[1]):
            links.add((lower(name), lower(found[1])))
    same_influence(jobs.retweet_influence(spark, data_dir).collect(), plain_influence(links))


def test_influence_of_cycles_and_dead_ends(spark):
    links = {("a", "b"), ("b", "c"), ("c", "a"), ("x", "a"), ("x", "dead"), ("y", "dead"), ("b", "dead")}
    same_influence(G.influence(spark.createDataFrame(sorted(links), "source string, target string")).collect(), plain_influence(links))
    assert G.influence(spark.createDataFrame([], "source string, target string")).count() == 0


def plain_groups(links: list[tuple]) -> dict:
    root: dict = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in list(root)}


def test_connected_groups_of_chains_and_random_links(spark):
    draw = random.Random(5)
    chain = draw.sample(range(1000, 1300), 300)
    links = [*zip(chain, chain[1:]), *((draw.randrange(400), draw.randrange(400)) for _ in range(250)), (2000, 2000)]
    found = {x.node: x.group for x in G.connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == plain_groups([x for x in links if x[0] != x[1]])
    assert G.connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_campaigns(rows: list[tuple]) -> dict:
    """Author to group and size by comparing all pairs of posts of a text; rows are seconds and value."""
    posts = defaultdict(list)
    for at, value in rows:
        pieces = (value or "").split("~@")
        author, text = pieces[-1].strip(" "), pieces[0]
        if len(pieces) < 4 or not re.fullmatch("[0-9]+", author) or text.startswith("RT @"):
            continue
        text = re.sub("@[A-Za-z0-9_:]+", "", text)
        text = re.sub("^RT(?![A-Za-z0-9_])", "", text)
        text = re.sub("https?://[A-Za-z0-9./]+", "", text)
        words = tuple(re.sub("[^A-Za-z]", " ", text).lower().split())
        if len(words) >= 5:
            posts[words].append((at, author))
    links = [
        (a, b) for own in posts.values() for k, (s, a) in enumerate(own) for t, b in own[k + 1 :] if a != b and abs(s - t) <= 60
    ]
    groups = plain_groups(links)
    sizes = defaultdict(int)
    for group in groups.values():
        sizes[group] += 1
    return {x: (group, sizes[group]) for x, group in groups.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coordinated_groups_equal_comparing_all_pairs(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    lines = pq.read_table(f"{data_dir}/author_lines.parquet").to_pylist()
    expected = plain_campaigns([(x["arrival_ts"].timestamp(), x["value"]) for x in lines])
    found = {x.author_id: (x.group_id, x.group_size) for x in jobs.coordinated_author_groups(spark, data_dir).collect()}
    assert found == expected and len(found) > 2


def test_a_campaign_is_chained_over_slots_but_not_over_gaps(spark):
    # Made-up relay lines.
    text = "stay home and save lives ~@ x ~@ y ~@ "
    rows = [(k * 59.0, text + str(100 + k)) for k in range(30)] + [(5000.0, text + "1"), (5060.0, text + "2"), (5120.5, text + "3"), (9000.0, text + "7")]
    frame = spark.createDataFrame(rows, "at double, value string").selectExpr("timestamp_millis(cast(at * 1000 as bigint)) arrival_ts", "value")
    found = {x.author_id: (x.group_id, x.group_size) for x in N.coordinated_groups(N.campaign_posts(frame)).collect()}
    assert found == plain_campaigns(rows) and found["129"] == ("100", 30) and set(found) >= {"1", "2"} and "3" not in found
