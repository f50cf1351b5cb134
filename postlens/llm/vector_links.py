"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits the vectors again and again along random directions. Vectors close to a
split go to both sides, so close pairs rarely part. Pairs are compared by exact cosine
inside leaves only, and links from all trees are united.

Trees grow in rounds: each node that is still too large is split on a bounded sample of
its vectors, about a hundredfold a round, and all its vectors follow the splits. A crowd
of nearly equal vectors can't be split; such a leaf is compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.common import saved
from postlens.llm.graph import connected_components
from postlens.sources.tables import read_table

TREES = 4
LEAF = 256
#: Vectors of a node that its splits are fitted on, at most.
SAMPLE = 8192
BLOCK = 2048
_ROW = "tree int, node long, vec_id long, vector binary"


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(x, "<f8") for x in column.to_pylist()])


def _child(node: int, side: int) -> int:
    """Key of a child of a node: 63 well-spread bits."""
    mixed = ((node * 2 + side + 1) * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF
    return (mixed ^ (mixed >> 29)) & 0x7FFFFFFFFFFFFFFF


def _direction(tree: int, node: int, size: int) -> np.ndarray:
    direction = np.random.default_rng((tree, node)).normal(size=size)
    return direction / np.linalg.norm(direction)


def fit_splits(vectors: np.ndarray, tree: int, node: int, share: float, spill: float) -> list[tuple[int, float]]:
    """Splits ``(node, threshold)`` below a node, fitted on a sample that holds ``share`` of its vectors.

    Of the middle thresholds, the one that fewest vectors are close to is taken. A node
    stays whole when it is small enough or when even that one leaves a side nearly as large.
    """
    splits, todo = [], [(node, vectors)]
    while todo:
        node, own = todo.pop()
        if len(own) <= max(LEAF * share, 8):
            continue
        values = own @ _direction(tree, node, own.shape[1])
        choices = np.quantile(values, np.linspace(0.1, 0.9, 17))
        sides = [(np.count_nonzero(values <= t + spill), np.count_nonzero(values >= t - spill)) for t in choices]
        best = min(range(len(choices)), key=lambda k: sides[k][0] ** 2 + sides[k][1] ** 2)
        if max(sides[best]) > 0.95 * len(own):
            continue
        splits.append((node, float(choices[best])))
        todo += [(_child(node, 0), own[values <= choices[best] + spill]), (_child(node, 1), own[values >= choices[best] - spill])]
    return splits


def follow_splits(vectors: np.ndarray, tree: int, node: int, splits: dict[int, float], spill: float) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves below a node, each with the rows of ``vectors`` that reach it."""
    todo = [(node, np.arange(len(vectors)))]
    while todo:
        node, rows = todo.pop()
        if node not in splits or not len(rows):
            yield node, rows
            continue
        values = vectors[rows] @ _direction(tree, node, vectors.shape[1])
        todo += [(_child(node, 0), rows[values <= splits[node] + spill]), (_child(node, 1), rows[values >= splits[node] - spill])]


def grow_forest(vectors: DataFrame, cosine: float, trees: int = TREES) -> DataFrame:
    """Leaves of a forest over ``vectors(scope, vec_id, vector)``: rows ``(tree, node, vec_id, vector)``.

    Vectors of other scopes never meet. A vector can be in several leaves of a tree.
    """
    start = F.xxhash64("scope", "tree").bitwiseAND(F.lit((1 << 63) - 1)).alias("node")
    open_rows = vectors.withColumn("tree", F.explode(F.array(*map(F.lit, range(trees))))).select("tree", start, "vec_id", "vector")
    leaves = None
    # Half the width of two standard deviations of the projected distance of a pair at the least cosine.
    reach = np.sqrt(2 - 2 * cosine)

    def fit(key: tuple, table: pa.Table) -> pa.Table:
        own = _matrix(table["vector"])
        splits = fit_splits(own, key[0].as_py(), key[1].as_py(), len(own) / table["n"][0].as_py(), reach / np.sqrt(own.shape[1]))
        columns = [pa.array([key[0].as_py()], pa.int32()), pa.array([key[1].as_py()]), pa.array([[x[0] for x in splits]], pa.list_(pa.int64())), pa.array([[x[1] for x in splits]], pa.list_(pa.float64()))]
        return pa.Table.from_arrays(columns, ["tree", "node", "nodes", "thresholds"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees, nodes = (batch.column(c).to_numpy() for c in ("tree", "node"))
            cuts = np.flatnonzero(np.concatenate(([True], (trees[1:] != trees[:-1]) | (nodes[1:] != nodes[:-1]), [True])))
            for a, b in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(a, b - a)
                splits = dict(zip(part.column("nodes")[0].as_py(), part.column("thresholds")[0].as_py()))
                own = _matrix(part.column("vector"))
                for leaf, rows in follow_splits(own, int(trees[a]), int(nodes[a]), splits, reach / np.sqrt(own.shape[1])):
                    taken = part.take(pa.array(rows))
                    whole = np.full(len(rows), not splits)
                    columns = [taken.column("tree"), pa.array(np.full(len(rows), leaf)), taken.column("vec_id"), taken.column("vector"), pa.array(whole)]
                    yield pa.RecordBatch.from_arrays(columns, ["tree", "node", "vec_id", "vector", "whole"])

    while True:
        open_rows = saved(open_rows, "tree-nodes")
        sizes = open_rows.groupBy("tree", "node").agg(F.count("*").alias("n"))
        large = sizes.where(F.col("n") > LEAF)
        small = open_rows.join(large, ["tree", "node"], "left_anti")
        leaves = small if leaves is None else leaves.unionByName(small)
        if large.isEmpty():
            return leaves
        rank = F.row_number().over(Window.partitionBy("tree", "node").orderBy(F.xxhash64("vec_id", "tree"), "vec_id"))
        sample = open_rows.withColumn("rank", rank).where(F.col("rank") <= SAMPLE).join(large, ["tree", "node"])
        splits = sample.groupBy("tree", "node").applyInArrow(fit, "tree int, node long, nodes array<long>, thresholds array<double>")
        moved = saved(
            open_rows.join(saved(splits, "splits"), ["tree", "node"]).sortWithinPartitions("tree", "node").mapInArrow(follow, f"{_ROW}, whole boolean"),
            "tree-nodes",
        )
        leaves = leaves.unionByName(moved.where("whole").drop("whole"))
        open_rows = moved.where("not whole").drop("whole")


def compare_leaf(ids: np.ndarray, vectors: np.ndarray, homes: list[np.ndarray], leaf: int, block: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of the vectors of a leaf: how many each has that no lower leaf finds too, and the smallest id linked to it here.

    With two blocks, only pairs across them are compared.
    """
    width = max(map(len, homes))
    common = np.stack([np.pad(x, (0, width - len(x)), constant_values=-1) for x in homes])
    norms = np.linalg.norm(vectors, axis=1)
    number, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    across = block.min() != block.max()
    for at in range(0, len(ids), 256):
        rows = slice(at, at + 256)
        near = vectors[rows] @ vectors.T >= cosine * norms[rows, None] * norms
        near &= np.arange(len(ids)) > np.arange(len(ids))[rows, None]
        if across:
            near &= block != block[rows, None]
        a, b = np.nonzero(near)
        a += at
        for part in range(0, len(a), 1 << 16):
            x, y = a[part : part + (1 << 16)], b[part : part + (1 << 16)]
            lowest = np.full(len(x), np.iinfo(np.int64).max)
            for k in range(width):
                mine = common[x, k]
                shared = (common[y] == mine[:, None]).any(axis=1) & (mine >= 0)
                lowest = np.where(shared, np.minimum(lowest, mine), lowest)
            own = lowest == leaf
            number += np.bincount(x[own], minlength=len(ids)) + np.bincount(y[own], minlength=len(ids))
        for x, y in zip(a, b):
            if root[x] != root[y]:
                low, high = sorted((root[x], root[y]))
                root[root == high] = low
    return number, ids[root]


def link_vectors(vectors: DataFrame, cosine: float = 0.98, trees: int = TREES) -> DataFrame:
    """Links between vectors of equal label and length whose cosine is at least ``cosine``.

    ``vectors`` has ``vec_id`` (unique), ``label`` and ``embedding``. Returns a row for
    each with ``n_links``, the number of vectors linked to it, ``component_id``, the
    smallest id reachable by links, and ``kept``, true for that one alone. A vector links
    with nothing if it or its label is null, if it is zero or empty, or if a component is
    null or not finite. Other columns are ignored.
    """
    numbers = F.col("embedding").cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    valid = vectors.where(F.col("label").isNotNull() & usable).select(
        F.xxhash64(F.col("label").cast("string"), F.size("embedding")).alias("scope"), "vec_id", numbers.alias("numbers")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for x in batch.column("numbers").to_pylist():
                own = np.array(x) / np.abs(x).max()
                units.append((own / np.linalg.norm(own)).astype("<f8").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("scope"), batch.column("vec_id"), pa.array(units, pa.binary())], ["scope", "vec_id", "vector"])

    forest = saved(grow_forest(valid.mapInArrow(pack, "scope long, vec_id long, vector binary"), cosine, trees), "leaves")
    homes = forest.groupBy("vec_id").agg(F.collect_set("node").alias("homes"))
    blocks = forest.groupBy("tree", "node").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")),
    )
    work = (
        forest.join(blocks, ["tree", "node"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
        .join(homes, "vec_id")
        .select("node", "block", "vec_id", "vector", "homes", F.explode(pairs).alias("pair"))
        .repartition("node", "pair").sortWithinPartitions("node", "pair", "vec_id")
        .select("node", F.xxhash64("node", "pair").alias("task"), "block", "vec_id", "vector", "homes")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def found() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            ids = table["vec_id"].to_numpy()
            own = [np.array(x, np.int64) for x in table["homes"].to_pylist()]
            number, root = compare_leaf(ids, _matrix(table["vector"]), own, table["node"][0].as_py(), table["block"].to_numpy(), cosine)
            linked = np.flatnonzero((number > 0) | (root != ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(root[linked]), pa.array(number[linked])], ["a", "b", "n"])

        for batch in batches:
            tasks = batch.column("task").to_numpy()
            cuts = np.concatenate(([0], np.flatnonzero(tasks[1:] != tasks[:-1]) + 1, [len(batch)]))
            for a, b in zip(cuts[:-1], cuts[1:]):
                if held and b > a and held[0].column("task")[0].as_py() != tasks[a]:
                    yield from found()
                    held.clear()
                if b > a:
                    held.append(batch.slice(a, b - a))
        if held:
            yield from found()

    links = saved(work.mapInArrow(compare, "a long, b long, n long"), "links")
    number = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    components = connected_components(links.select("a", "b")).withColumnRenamed("node", "vec_id")
    return (
        vectors.select("vec_id").join(number, "vec_id", "left").join(components, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
