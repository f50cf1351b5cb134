"""Trait separation against comparing all pairs, and the laws of topics."""

from __future__ import annotations

import os
import random
from statistics import median

from postlens.ml.metrics import rank_separation
from postlens.ml.topics import parts_of, post_topics


def expected_separation(rows: list[tuple]) -> tuple:
    ours, others = ([float(v) for v, positive in rows if v is not None and positive == x] for x in (True, False))
    won = sum((a > b) + (a == b) / 2 for a in ours for b in others)
    share = won / (len(ours) * len(others)) if ours and others else None
    return median(ours) if ours else None, median(others) if others else None, share


def same(found: tuple, expected: tuple) -> bool:
    return all((a is None) == (b is None) and (a is None or abs(a - b) < 1e-9 * max(1, abs(b))) for a, b in zip(found, expected, strict=True))


def test_rank_separation_equals_comparing_all_pairs(spark):
    draw = random.Random(2)
    rows = [(f"n{k % 4}", draw.choice([None, -1.5, 0.0, 2.0, draw.random() * 9]), draw.random() < 0.3) for k in range(1500)]
    rows += [("one class", 3.0, True), ("one class", 4.0, True), ("single", 1.0, False), ("none", None, True)]
    found = {x[0]: tuple(x[1:]) for x in rank_separation(spark.createDataFrame(rows, "name string, value double, positive boolean")).collect()}
    assert set(found) == {x[0] for x in rows} - {"none"}
    for name, row in found.items():
        assert same(row, expected_separation([x[1:] for x in rows if x[0] == name])), name


def test_topics_are_word_distributions_and_repeat(spark):
    # Made-up posts about two subjects that share no word.
    draw, subjects = random.Random(1), (["mask", "virus", "nurse", "fever"], ["vote", "party", "ballot", "senate"])
    rows = [(k, "RT @x: the a " + " ".join(draw.choices(subjects[k % 2], k=6)) + " https://t.co/x") for k in range(600)] + [(700, None), (701, "the")]
    posts, stop = spark.createDataFrame(rows, "id long, full_text string"), spark.createDataFrame([("the",)], "term string")
    found = post_topics(posts, stop, topics=2, terms=4).collect()
    assert {frozenset(x.term for x in found if x.topic == k) for k in (0, 1)} == {frozenset(x) for x in subjects}
    for k in (0, 1):
        own = sorted((x for x in found if x.topic == k), key=lambda x: x["rank"])
        assert [x["rank"] for x in own] == [1, 2, 3, 4] and 0 < sum(x.weight for x in own) <= 1 + 1e-9
        assert [(-x.weight, x.term) for x in own] == sorted((-x.weight, x.term) for x in own)
    again = post_topics(posts.repartition(5), stop, topics=2, terms=4).collect()
    assert [(x.topic, x["rank"], x.term) for x in found] == [(x.topic, x["rank"], x.term) for x in again]
    assert post_topics(posts.where("id > 700"), stop).count() == 0


def test_topic_parts_stay_few_as_posts_grow():
    assert [parts_of(n) for n in (1, 10_001, 600_000, 60_000_000, 100_000_000)] == [1, 2, 60, 64, 100]
