"""Decision trees on the weights of terms, for vocabularies of any size.

A text holds few of all terms, so rows keep only the terms they have, packed into blocks once.
Trees grow level by level. For a level, each task sends its blocks down the trees and sums up
their targets by node, term and weight; Spark adds these sums and finds the best split of each
node. Rows without a term need no sums: they are what the node's total leaves. Only the splits
reach the driver.

All sums are of whole numbers, so equal rows and seeds give equal trees on any cluster.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps in which weights from 0 to 1 are told apart.
STEPS = 64
#: Targets are whole multiples of one by this number.
UNIT = 1 << 20
#: Rounds of boosting after which the scores of all rows are kept.
CARRIED = 10
#: Node, term and step share a number of 64 bits: 25, 31 and 7 of them.
STEP_BITS, NODE_SHIFT = 7, 38
#: Rows of a block, and the fewest worth a task of their own.
BLOCK_ROWS, LEAST_ROWS = 100_000, 10_000


@dataclass
class Trees:
    """Nodes of all trees; ``term`` is -1 in leaves, and rows with at least ``step`` of it go to ``child + 1``, others to ``child``."""

    roots: list[int] = field(default_factory=list)
    term: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    step: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    child: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    rows: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    total: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    gain: np.ndarray = field(default_factory=lambda: np.empty(0))

    def add(self, rows: np.ndarray, total: np.ndarray) -> np.ndarray:
        """New leaves with these numbers of rows and sums of targets."""
        first, none = len(self.term), np.full(len(rows), -1)
        self.term, self.step, self.child = (np.concatenate((x, none)) for x in (self.term, self.step, self.child))
        self.rows, self.total = np.concatenate((self.rows, rows)), np.concatenate((self.total, total))
        self.gain = np.concatenate((self.gain, np.zeros(len(rows))))
        return np.arange(first, len(self.term))

    def value(self) -> np.ndarray:
        """Mean target of each node."""
        return self.total / np.maximum(self.rows, 1) / UNIT


class Block:
    """Some rows, with their terms sorted by term and weight, so that the rows with a weight or more of a term stand together."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches)
        self.key, self.label = (rows.column(x).to_numpy() if x in rows.column_names else None for x in ("key", "label"))
        size = pc.list_value_length(rows.column("terms")).to_numpy()
        term, step = (pc.list_flatten(rows.column(x)).to_numpy().astype(np.int64) for x in ("terms", "steps"))
        code = term << STEP_BITS | step
        order = np.argsort(code, kind="stable")
        self.code, self.row = code[order], np.repeat(np.arange(len(size), dtype=np.int32), size)[order]
        self.score = np.zeros(len(size))
        self.weights: list[np.ndarray] | None = None

    def cells(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the cells with codes from each ``low`` to below its ``high``, one range after the other, and their numbers."""
        start = np.searchsorted(self.code, low)
        size = np.searchsorted(self.code, high) - start
        return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum()), size

    def leaves(self, trees: Trees, root: int) -> np.ndarray:
        """Where the rows end up in a tree.

        Most rows lack most terms and go low at each split. So a row only notes the last node that it
        entered from a high side; from there it goes low to the ``end``, unless a split with a term of its own comes first.
        """
        entered, end = np.full(len(self.score), root), np.empty(len(trees.term), np.int64)
        level = top = np.array([root])
        while len(level):
            inner = trees.term[level] >= 0
            end[top[~inner]] = level[~inner]
            level, top = level[inner], top[inner]
            low, high = trees.child[level], trees.child[level] + 1
            cell, size = self.cells(trees.term[level] << STEP_BITS | trees.step[level], trees.term[level] + 1 << STEP_BITS)
            row = self.row[cell]
            here = entered[row] == np.repeat(top, size)
            entered[row[here]] = np.repeat(high, size)[here]
            level, top = np.concatenate((low, high)), np.concatenate((top, high))
        return end[entered]


def blocks(rows: DataFrame) -> RDD:
    """``rows`` as ``Block``s, a few for each core at most, kept for many passes."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(cores, rows.count() // LEAST_ROWS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BLOCK_ROWS:
                yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(Block(held))]})
                held = []
        if held:
            yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(Block(held))]})

    packed = rows.select("key", "label", "terms", "steps").repartition(parts, "key").mapInArrow(pack, "block binary")
    return packed.rdd.map(lambda x: pickle.loads(x.block)).persist(StorageLevel.MEMORY_AND_DISK)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit numbers from any distinct ones."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


#: Share of rows that a sample with replacement holds at most 0, 1, 2, ... times.
_DRAWN = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))


def drawn(key: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often a tree's sample with replacement holds each row."""
    even = _mixed(_mixed(key) ^ _mixed(np.array([seed << 32 | tree]))) >> np.uint64(11)
    return np.searchsorted(_DRAWN, even / float(1 << 53), side="right")


def distinct(node: np.ndarray) -> np.ndarray:
    """The nodes in order, each once; with many rows for each node, marking them is faster than sorting."""
    found = np.zeros(node.max(initial=-1) + 1, bool)
    found[node] = True
    return np.flatnonzero(found)


def tried(node: np.ndarray, term: np.ndarray, terms: int, seed: int) -> np.ndarray:
    """Whether a node's split may use a term: the square root of all, rounded up, may be used by each node."""
    nodes = distinct(node)
    factor, shift = np.zeros((2, nodes.max(initial=0) + 1), np.uint64)
    factor[nodes], shift[nodes] = shuffles(nodes, terms, seed)
    return (factor[node] * term.astype(np.uint64) + shift[node]) % np.uint64(terms) < np.ceil(np.sqrt(terms))


def tried_terms(node: np.ndarray, terms: int, seed: int) -> np.ndarray:
    """The terms that are ``tried`` by each node, a row of them for each."""
    factor, shift = shuffles(node, terms, seed)
    back = np.array([pow(x, -1, terms) for x in factor.tolist()], np.uint64)
    place = np.arange(int(np.ceil(np.sqrt(terms))), dtype=np.uint64)
    return ((back[:, None] * ((place + np.uint64(terms) - shift[:, None]) % np.uint64(terms))) % np.uint64(terms)).astype(np.int64)


def shuffles(node: np.ndarray, terms: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Factor and shift that put all ``terms`` in an order of each node's own."""
    factors = np.random.default_rng(seed).integers(1, terms + 1, 4096)
    factors = np.append(factors[np.gcd(factors, terms) == 1], 1).astype(np.uint64)
    even = _mixed(node ^ seed << 32)
    return factors[even % np.uint64(len(factors))], _mixed(even) % np.uint64(terms)


Target = Callable[[Block], np.ndarray]
#: Numbers of rows and sums of their targets by node, term and step, all in one ``code``, in its order.
Sums = tuple[np.ndarray, np.ndarray, np.ndarray]


def _own_target(block: Block) -> np.ndarray:
    return block.label.astype(np.int64) * UNIT


def added(a: Sums, b: Sums) -> Sums:
    """Both sums in one."""
    return summed(*(np.concatenate(x) for x in zip(a, b)))


def summed(code: np.ndarray, n: np.ndarray, total: np.ndarray) -> Sums:
    if not len(code):
        return code, n, total
    order = np.argsort(code, kind="stable")
    code = code[order]
    first = np.flatnonzero(np.concatenate(([True], code[1:] != code[:-1])))
    return code[first], np.add.reduceat(n[order], first), np.add.reduceat(total[order], first)


def grow(rows: DataFrame, trees: Trees, number: int, depth: int, terms: int = 0, seed: int | None = None) -> None:
    """Add ``number`` trees of up to ``depth`` levels of splits, each the one that lowers the variance of the labels most.

    For labels of 0 and 1 that is also the split with the lowest Gini impurity. With a ``seed``,
    trees get samples of the rows and nodes try some of all ``terms`` only.
    """
    packed = blocks(rows)
    if seed is None:
        _grow(packed, trees, number, depth, _own_target)
    else:
        def draw(block: Block) -> Block:
            block.weights = [drawn(block.key, tree, seed).astype(np.uint8) for tree in range(number)]
            return block

        sampled = packed.map(draw).persist(StorageLevel.MEMORY_AND_DISK)
        _grow(sampled, trees, number, depth, _own_target, terms, seed)
        sampled.unpersist()
    packed.unpersist()


def _grow(packed: RDD, trees: Trees, number: int, depth: int, target: Target, terms: int = 0, seed: int | None = None) -> None:

    def weights(block: Block, tree: int) -> np.ndarray:
        return np.ones(len(block.score), np.int64) if block.weights is None else block.weights[tree].astype(np.int64)

    def totals(block: Block) -> np.ndarray:
        wanted = target(block)
        return np.array([(x.sum(), x @ wanted) for x in (weights(block, tree) for tree in range(number))])

    n, total = packed.map(totals).fold(np.zeros((number, 2), np.int64), np.add).T
    if not n.any():
        return
    level = trees.add(n, total)
    roots = level.tolist()
    trees.roots += roots
    parts = packed.context.defaultParallelism
    for _ in range(depth):
        open_nodes = np.zeros(len(trees.term), bool)
        open_nodes[level] = trees.rows[level] > 1
        if target is _own_target:
            open_nodes[level] &= (trees.total[level] > 0) & (trees.total[level] < trees.rows[level] * UNIT)
        if not open_nodes.any():
            break
        # The terms of a few nodes are dealt over all tasks; with many nodes, fewer answers reach the driver.
        dealt = parts if open_nodes.sum() <= 8 else min(parts, 4)

        def sums(block: Block, open_nodes=open_nodes, dealt=dealt) -> Iterator[tuple[int, Sums]]:
            wanted, found = target(block), []
            for tree, root in enumerate(roots):
                leaf, weight = block.leaves(trees, root), weights(block, tree)
                held = open_nodes[leaf] & (weight > 0)
                nodes = distinct(leaf[held]) if seed is not None else []
                if seed is None or len(nodes) ** 2 > terms:
                    used = np.flatnonzero(held[block.row])
                    if seed is not None:
                        used = used[tried(leaf[block.row[used]], block.code[used] >> STEP_BITS, terms, seed)]
                else:
                    # A few nodes look up the terms that they try instead of asking every term.
                    wanted_terms = tried_terms(nodes, terms, seed)
                    used, size = block.cells(wanted_terms.ravel() << STEP_BITS, wanted_terms.ravel() + 1 << STEP_BITS)
                    used = used[held[block.row[used]] & (leaf[block.row[used]] == np.repeat(np.repeat(nodes, wanted_terms.shape[1]), size))]
                row = block.row[used]
                found.append(summed(leaf[row] << NODE_SHIFT | block.code[used], weight[row], weight[row] * wanted[row]))
            code, n, total = (np.concatenate(x) for x in zip(*found))
            part = ((code >> NODE_SHIFT) + (code >> STEP_BITS) % (1 << NODE_SHIFT - STEP_BITS) % dealt) % parts
            for k in np.unique(part).tolist():
                yield k, (code[part == k], n[part == k], total[part == k])

        splits = packed.flatMap(sums).reduceByKey(added, parts).map(lambda x: best_splits(x[1], trees)).collect()
        node, gain, term, step, n, total = (np.concatenate(x) for x in zip(*splits)) if splits else [np.empty(0, np.int64)] * 6
        order = np.lexsort((step, term, -gain, node))
        node, first = np.unique(node[order], return_index=True)
        if not len(node):
            break
        gain, term, step, n, total = (x[order[first]] for x in (gain, term, step, n, total))
        both = lambda of, high: np.column_stack((of[node] - high, high)).ravel()
        level = trees.add(both(trees.rows, n), both(trees.total, total))
        trees.term[node], trees.step[node], trees.child[node], trees.gain[node] = term, step, level[::2], gain


def best_splits(sums: Sums, trees: Trees) -> tuple[np.ndarray, ...]:
    """The best split of each node: node, gain, term, step, rows and total of those with that step or more."""
    code, n, total = sums
    # Steps add up from the highest one down, within each node and term.
    last = np.searchsorted(code, (code >> STEP_BITS) + 1 << STEP_BITS)
    n, total = (np.append(0, np.cumsum(x)) for x in (n, total))
    n, total = n[last] - n[:-1], total[last] - total[:-1]
    node = code >> NODE_SHIFT
    rest = trees.rows[node] - n
    able = np.flatnonzero(rest > 0)
    code, n, total, node, rest = (x[able] for x in (code, n, total, node, rest))
    mine, every = total / UNIT, trees.total[node] / UNIT
    gain = mine**2 / n + ((trees.total[node] - total) / UNIT) ** 2 / rest - every**2 / trees.rows[node]
    order = np.lexsort((code, -gain, node))
    order = order[np.unique(node[order], return_index=True)[1]]
    order = order[gain[order] > 1e-9]
    code = code[order]
    return node[order], gain[order], (code >> STEP_BITS) % (1 << NODE_SHIFT - STEP_BITS), code % (1 << STEP_BITS), n[order], total[order]


def boost(rows: DataFrame, rounds: int, depth: int, rate: float) -> tuple[Trees, list[float]]:
    """Trees fitted one after another to what the ones before leave of the logistic loss, and their weights."""
    trees, shares = Trees(), [1.0] + [rate] * (rounds - 1)
    kept, carried = [blocks(rows)], 0
    for number in range(rounds):
        if number - carried == CARRIED:
            def carry(block: Block, since=carried) -> Block:
                block.score += scores(block, trees, shares, since)
                return block

            # The blocks before the last ones are no longer read.
            kept.append(kept[-1].map(carry).persist(StorageLevel.MEMORY_AND_DISK))
            kept[-1].count()
            kept.pop(0).unpersist()
            carried = number

        def left_over(block: Block, since=carried, until=number) -> np.ndarray:
            side = 2.0 * block.label - 1
            score = block.score + scores(block, trees, shares, since, until)
            return np.rint(4 * side / (1 + np.exp(2 * side * score)) * UNIT).astype(np.int64)

        _grow(kept[-1], trees, 1, depth, left_over)
    kept[-1].unpersist()
    return trees, shares


def scores(block: Block, trees: Trees, shares: list[float], since: int = 0, until: int | None = None) -> np.ndarray:
    """Weighted sum of what the trees say about each row."""
    value, score = trees.value(), np.zeros(len(block.score))
    for root, share in list(zip(trees.roots, shares))[since:until]:
        score += share * value[block.leaves(trees, root)]
    return score


def scored(rows: DataFrame, trees: Trees, shares: list[float]) -> DataFrame:
    """``rows`` with the weighted sum of the trees as ``score`` instead of their terms."""
    kept = [x for x in rows.columns if x not in ("terms", "steps")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in kept), pa.array(scores(Block([batch]), trees, shares))], [*kept, "score"])

    return rows.mapInArrow(score, rows.select(*kept, F.lit(0.0).alias("score")).schema)


def importances(trees: Trees) -> dict[int, float]:
    """Share of each used term in what splits gain: the mean over all trees that split, adding up to 1."""
    owner = np.full(len(trees.term), -1)
    owner[trees.roots] = np.arange(len(trees.roots))
    inner = np.flatnonzero(trees.term >= 0)
    for node in inner:
        owner[trees.child[node] : trees.child[node] + 2] = owner[node]
    by_tree = np.bincount(owner[inner], trees.gain[inner], len(trees.roots))
    used, place = np.unique(trees.term[inner], return_inverse=True)
    parts = np.bincount(place, trees.gain[inner] / by_tree[owner[inner]], len(used))
    return dict(zip(used.tolist(), (parts / parts.sum()).tolist()))
