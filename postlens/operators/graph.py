"""Connected groups and influence in a graph held as a table of links.

Both run in rounds of joins and aggregations by node. What a round leaves is written to the
shared folder, so the plan stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import work_path
from postlens.sources.writers import write_table

DAMPING = 0.85
#: Scores are final when ``ROUNDS`` rounds change none by more than this share of itself.
TOLERANCE = 1e-7
#: Rounds after which the scores of closed circles are carried on to their end.
ROUNDS = 6


def _written(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, work_path(df.sparkSession, name))


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, its group's smallest node, for all nodes that ``links(a, b)`` join to another.

    Every node points to a smaller one of its group. A round hangs whole trees of pointers
    onto the smallest neighbour any of their nodes has, then lets each node point to where
    its pointer pointed; the depth of the trees halves, so long chains of links need few rounds.
    """
    both = F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                             F.struct(F.col("b").alias("node"), F.col("a").alias("other"))))
    edges = _written(links.where("a != b").select("a", "b").distinct().select(both.alias("e")).select("e.*"), "links")
    groups = _written(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("group")), "groups")
    while True:
        # The smallest group among a node's neighbours is offered to the node and to the root it points to.
        near = (
            edges.join(groups.select(F.col("node").alias("other"), F.col("group").alias("offer")), "other")
            .groupBy("node").agg(F.min("offer").alias("offer"))
        )
        offers = groups.join(near, "node").select(F.explode(F.array(
            F.struct("node", "offer"), F.struct(F.col("group").alias("node"), "offer"))).alias("o")).select("o.*")
        best = offers.groupBy("node").agg(F.min("offer").alias("offer"))
        hung = _written(groups.join(best, "node", "left").select(
            "node", F.least("group", "offer").alias("group"), F.col("group").alias("before")), "groups")
        roots = hung.select(F.col("node").alias("group"), F.col("group").alias("root"))
        groups = _written(hung.join(roots, "group").select("node", F.col("root").alias("group"), "before"), "groups")
        if groups.where("group != before").isEmpty():
            return groups.select("node", "group")


def influence(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """PageRank of ``links(source, target)``: ``account``, ``followers`` (links to it) and ``rank``; ranks add up to 1.

    The score of accounts without outgoing links is shared out evenly. That only scales all
    scores, so each account's score is computed as 1 plus ``damping`` times what it is linked,
    and scaled at the end. Accounts nobody links to then keep the score 1, and those that link
    to nobody pass nothing on: only accounts with links on both sides take part in the rounds.
    Scores caught in closed circles approach their end slowly, by the factor ``damping`` a
    round; for circles whose length divides ``ROUNDS`` the rest of the way is known after that
    many rounds and is gone at once. Links must be distinct and join different accounts.
    """
    links = _written(links, "influence_links")
    ends = F.explode(F.array(
        F.struct(F.col("source").alias("account"), F.lit(1).alias("given"), F.lit(0).alias("taken")),
        F.struct(F.col("target").alias("account"), F.lit(0).alias("given"), F.lit(1).alias("taken"))))
    accounts = _written(
        links.select(ends.alias("e")).groupBy("e.account").agg(F.sum("e.given").alias("given"), F.sum("e.taken").alias("followers")),
        "accounts",
    )
    givers = accounts.where("given > 0").select(
        F.col("account").alias("source"), (F.lit(damping) / F.col("given")).alias("share"), (F.col("followers") > 0).alias("changes"))
    shares = _written(links.join(givers, "source"), "shares")
    fixed = shares.where("not changes").groupBy(F.col("target").alias("account")).agg(F.sum("share").alias("gain"))
    base = _written(
        accounts.where("followers > 0").join(fixed, "account", "left")
        .select("account", "given", (1 + F.coalesce("gain", F.lit(0.0))).alias("base")), "base",
    )
    core = base.where("given > 0").select("account", "base")
    inner = _written(
        shares.where("changes").join(core.select(F.col("account").alias("target")), "target", "left_semi").select("source", "target", "share"),
        "inner_links",
    )

    def next_scores(scores: DataFrame, over: DataFrame, own: DataFrame) -> DataFrame:
        gains = (
            over.join(scores.select(F.col("account").alias("source"), "score"), "source")
            .groupBy(F.col("target").alias("account")).agg(F.sum(F.col("share") * F.col("score")).alias("gain"))
        )
        return own.join(gains, "account", "left").select("account", (F.col("base") + F.coalesce("gain", F.lit(0.0))).alias("score"))

    scores = core.select("account", F.col("base").alias("score"))
    rest = damping**ROUNDS
    while True:
        for _ in range(ROUNDS):
            scores = next_scores(scores, inner, core)
        before = scores = _written(scores, "scores")
        for _ in range(ROUNDS):
            scores = next_scores(scores, inner, core)
        scores = _written(scores.join(before.withColumnRenamed("score", "before"), "account"), "scores")
        if scores.where(F.abs(F.col("score") - F.col("before")) > tolerance * F.col("score")).isEmpty():
            break
        scores = scores.select("account", ((F.col("score") - rest * F.col("before")) / (1 - rest)).alias("score"))
    final = next_scores(scores, shares.where("changes"), base)
    scored = _written(accounts.join(final, "account", "left").select("account", "followers", F.coalesce("score", F.lit(1.0)).alias("score")), "influence")
    total = scored.select(F.sum("score")).scalar()
    return scored.select("account", "followers", (F.col("score") / total).alias("rank"))
