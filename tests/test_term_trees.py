"""Trees on sparse term weights, with far more terms than a row could hold a number for."""

from __future__ import annotations

import random

import numpy as np

from postlens.ml import term_trees as TT

TERMS = 50_000_000


def term_rows(spark, count: int = 400):
    """Rows whose label is whether they hold exactly one of two terms, among rare ones that say nothing."""
    draw = random.Random(3)
    rows = []
    for key in range(count):
        own = {k: draw.randrange(20, 60) for k in (7, TERMS - 1) if draw.random() < 0.6}
        terms = {**own, **{draw.randrange(10, TERMS - 1): 30 for _ in range(4)}}
        rows.append((key, int(len(own) == 1), sorted(terms), [terms[k] for k in sorted(terms)]))
    return spark.createDataFrame(rows, "key long, label int, terms array<int>, steps array<int>").repartition(3).persist()


def right(rows, trees, shares, least) -> float:
    found = TT.scored(rows, trees, shares).collect()
    return sum((x.score > least) == x.label for x in found) / len(found)


def test_an_unpruned_tree_tells_all_rows_apart(spark):
    rows, trees = term_rows(spark), TT.Trees()
    TT.grow(rows, trees, 1, depth=30)
    assert right(rows, trees, [1.0], 0.5) == 1


def test_the_first_split_is_the_best_of_all(spark):
    rows, trees = term_rows(spark, 60), TT.Trees()
    TT.grow(rows, trees, 1, depth=1)
    held = [(x.label, dict(zip(x.terms, x.steps))) for x in rows.collect()]
    sides = lambda term, step: ([y for y, own in held if own.get(term, 0) >= step], [y for y, own in held if own.get(term, 0) < step])
    spread = lambda side: len(side) * np.var(side) if side else 0.0
    best = min(sum(map(spread, sides(term, step))) for _, own in held for term, step in own.items())
    assert abs(sum(map(spread, sides(trees.term[0], trees.step[0]))) - best) < 1e-9


def test_boosting_lowers_the_errors_of_its_first_tree(spark):
    rows = term_rows(spark, 200).selectExpr("key", f"int(exists(terms, x -> x in (7, {TERMS - 1}))) label", "terms", "steps")
    trees, shares = TT.boost(rows, rounds=12, depth=1, rate=0.3)
    assert len(trees.roots) == 12
    assert right(rows, trees, shares, 0.0) > right(rows, trees, shares[:1], 0.0)


def test_a_forest_repeats_and_tries_the_square_root_of_all_terms(spark):
    rows, forests = term_rows(spark).selectExpr("key", "label", "filter(terms, x -> x = 7) terms", "slice(steps, 1, size(filter(terms, x -> x = 7))) steps"), []
    for parts in (2, 5):
        forests.append(TT.Trees())
        TT.grow(rows.repartition(parts), forests[-1], 20, depth=3, terms=12, seed=1)
    assert all((getattr(forests[0], x) == getattr(forests[1], x)).all() for x in ("term", "step", "child", "rows", "total"))
    for terms in (1, 12, 1000):
        assert {int(TT.tried(np.full(terms, node), np.arange(terms), terms, 42).sum()) for node in range(50)} == {int(np.ceil(np.sqrt(terms)))}
    assert abs(np.mean(TT.drawn(np.arange(100_000), 3, 42)) - 1) < 0.02


def test_importances_of_used_terms_add_up_to_one(spark):
    trees = TT.Trees()
    TT.grow(term_rows(spark), trees, 1, depth=2)
    found = TT.importances(trees)
    assert abs(sum(found.values()) - 1) < 1e-9 and set(found) == set(trees.term[trees.term >= 0].tolist())


def test_a_level_of_splits_takes_one_shuffle(spark):
    context, rows, stages = spark.sparkContext, term_rows(spark), []
    for depth in (1, 3):
        context.setJobGroup(f"depth {depth}", "trees of growing depth")
        TT.grow(rows, TT.Trees(), 1, depth)
        jobs = context.statusTracker().getJobIdsForGroup(f"depth {depth}")
        stages.append(sum(len(context.statusTracker().getJobInfo(job).stageIds) for job in jobs))
    context.setLocalProperty("spark.jobGroup.id", None)
    # Two levels more: one shuffle each, with a stage before and one after it, besides those that packed the rows.
    assert stages[1] - stages[0] <= 2 * 4


def test_a_block_sends_its_rows_where_their_terms_say(spark):
    rows, trees = term_rows(spark), TT.Trees()
    TT.grow(rows, trees, 1, depth=6)
    for x in TT.scored(rows, trees, [1.0]).join(rows, "key").collect():
        node, own = trees.roots[0], dict(zip(x.terms, x.steps))
        while trees.term[node] >= 0:
            node = trees.child[node] + (own.get(trees.term[node], 0) >= trees.step[node])
        assert x.score == trees.value()[node]


def test_nodes_look_up_the_terms_that_they_try(spark):
    for terms in (1, 12, 1000, 45_904):
        for node, found in enumerate(TT.tried_terms(np.arange(5), terms, 42)):
            every = np.arange(terms)
            assert sorted(found.tolist()) == every[TT.tried(np.full(terms, node), every, terms, 42)].tolist()


def test_rows_of_a_node_share_its_order_of_terms(monkeypatch):
    asked, shuffles = [], TT.shuffles
    monkeypatch.setattr(TT, "shuffles", lambda node, *rest: asked.append(len(node)) or shuffles(node, *rest))
    node, term = np.repeat([3, 8], 500), np.tile(np.arange(500), 2)
    assert TT.tried(node, term, 500, 42).reshape(2, -1).sum(axis=1).tolist() == [23, 23]
    assert asked == [2]
