"""A Gini decision tree grown level by level from counts.

For the large nodes of a level, tasks count their rows by feature, bin and class,
and these counts tell the best split of each.  Once a node is small enough for one
task, its rows are brought together and everything below it grows there by the
same rule.  So the table is read once for each level of large nodes, however many
small ones it ends in.  A limit on a node's size bounds the node itself, so it may
part into sides as uneven as the data want.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.functions.columns import any_null, quoted
from tabspark.session import ship_package

NODES = 128  # nodes counted in one pass, which bounds the counts that a task holds
SMALL = 1 << 15  # rows of a node that one task grows to its leaves


@dataclass
class DecisionTree:
    """Node i sends rows with ``feature[i] <= bound[i]`` to ``left[i]`` and others to the node after it; leaves have feature -1."""

    features: list[str]
    classes: list
    feature: list[int] | np.ndarray = field(default_factory=lambda: [-1])
    bound: list[float] | np.ndarray = field(default_factory=lambda: [0.0])
    left: list[int] | np.ndarray = field(default_factory=lambda: [0])
    answer: list[int] | np.ndarray = field(default_factory=lambda: [0])

    def packed(self) -> DecisionTree:
        """The same tree with its nodes in arrays, which are quick to send and to look up."""
        return DecisionTree(self.features, self.classes, np.array(self.feature, np.int32), np.array(self.bound, float), np.array(self.left, np.int32), np.array(self.answer, np.int32))

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each row falls into."""
        feature, bound, left = np.asarray(self.feature), np.asarray(self.bound), np.asarray(self.left)
        node, rows = np.zeros(len(x), int), np.arange(len(x))
        while True:
            rows = rows[feature[node[rows]] >= 0]
            if not len(rows):
                return node
            at = node[rows]
            node[rows] = left[at] + (x[rows, feature[at]] > bound[at])

    def predict(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Columns ``keep`` and ``prediction``; a row with a NULL feature goes right there."""
        ship_package(df.sparkSession)
        tree = self

        @F.arrow_udf("int")
        def leaf(*columns: pa.Array) -> pa.Array:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns])
            return pa.array(np.asarray(tree.answer)[tree.leaves(np.where(np.isnan(x), np.inf, x))].astype(np.int32))

        number = leaf(*[quoted(f).cast("double") for f in self.features])
        answer = F.element_at(F.array(*map(F.lit, self.classes)), number + 1) if self.classes else F.lit(None).cast("int")
        return df.select(*[quoted(c) for c in keep], answer.alias("prediction"))


def _count_cells(bins: np.ndarray, label: np.ndarray, shape: tuple[int, int, int], node: np.ndarray | int = 0, nodes: int = 1) -> np.ndarray:
    """Rows by node, feature, bin and class, as one flat array."""
    first = np.asarray(node * shape[0]).reshape(-1, 1) + np.arange(shape[0])
    return np.bincount((((first * shape[1]) + bins) * shape[2] + label[:, None]).ravel(), minlength=nodes * int(np.prod(shape)))


def _counts(data: DataFrame, tree: DecisionTree, nodes: list[int], bounds: list[np.ndarray]) -> dict[int, np.ndarray]:
    """Rows of each node by feature, bin and class; bin b of a feature ends at its bound b."""
    shape = (len(bounds), max(map(len, bounds)) + 1, len(tree.classes))
    size = int(np.prod(shape))

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(len(tree.feature), -1)
        place[nodes] = np.arange(len(nodes))
        total = np.zeros(len(nodes) * size, np.int64)
        for batch in batches:
            *columns, label = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            at = place[tree.leaves(np.column_stack(columns))]
            mine = at >= 0
            bins = np.column_stack([np.searchsorted(b, x[mine]) for x, b in zip(columns, bounds)])
            total += _count_cells(bins, label[mine], shape, at[mine], len(nodes))
        found = total.reshape(len(nodes), size)
        some = np.flatnonzero(found.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(np.array(nodes)[some].astype(np.int32)), pa.array([found[i].tobytes() for i in some], pa.binary())], ["node", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for node, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[node] = total.get(node, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([c.tobytes() for c in total.values()], pa.binary())], ["node", "counts"])

    schema = "node int, counts binary"
    rows = data.mapInArrow(of_rows, schema).repartition("node").mapInArrow(add, schema).collect()
    return {r["node"]: np.frombuffer(r["counts"], np.int64).reshape(shape) for r in rows}


def _best_split(counts: np.ndarray, order: Sequence[int]) -> tuple[int, int] | None:
    """(feature, bound) that leaves the least impurity; of equal ones the first feature in ``order`` and the least bound."""
    left = counts.cumsum(axis=1)
    right = left[:, -1:] - left
    n_left, n_right = left.sum(axis=2), right.sum(axis=2)
    impurity = (n_left - (left**2).sum(axis=2) / np.maximum(n_left, 1)) + (n_right - (right**2).sum(axis=2) / np.maximum(n_right, 1))
    impurity[(n_left == 0) | (n_right == 0)] = np.inf
    at = impurity.argmin(axis=1)
    best, least = None, np.inf
    for i in order:
        if impurity[i, at[i]] < least - 1e-9:
            best, least = (i, int(at[i])), impurity[i, at[i]]
    return best


def _add_node(tree: DecisionTree) -> None:
    for grown, empty in ((tree.feature, -1), (tree.bound, 0.0), (tree.left, 0), (tree.answer, 0)):
        grown.append(empty)


def _settle(tree: DecisionTree, node: int, counts: np.ndarray, bounds: list[np.ndarray], order: Sequence[int], min_split: int, may_split: bool) -> tuple[int, int] | None:
    """Give a node its answer and, where it may be split, its best split and two new nodes; return the (feature, bound) taken."""
    total = counts[0].sum(axis=0)
    tree.answer[node] = int(total.argmax())
    split = _best_split(counts, order) if may_split and total.sum() >= min_split and np.count_nonzero(total) > 1 else None
    if split:
        tree.feature[node], tree.bound[node], tree.left[node] = split[0], float(bounds[split[0]][split[1]]), len(tree.feature)
        _add_node(tree)
        _add_node(tree)
    return split


def _grow(bins: np.ndarray, label: np.ndarray, classes: int, bounds: list[np.ndarray], order: Sequence[int], min_split: int, depth: int) -> DecisionTree:
    """The tree over rows that are at hand, with at most ``depth`` splits above a leaf."""
    tree = DecisionTree([], [None] * classes)
    shape = (len(bounds), max(map(len, bounds)) + 1, classes)
    open_ = [(0, np.arange(len(label)), depth)]
    while open_:
        node, rows, depth = open_.pop()
        counts = _count_cells(bins[rows], label[rows], shape).reshape(shape)
        split = _settle(tree, node, counts, bounds, order, min_split, depth > 0)
        if split:
            right = bins[rows, split[0]] > split[1]
            open_ += [(tree.left[node], rows[~right], depth - 1), (tree.left[node] + 1, rows[right], depth - 1)]
    return tree


def _finish(data: DataFrame, tree: DecisionTree, small: dict[int, int], bounds: list[np.ndarray], order: Sequence[int], min_split: int) -> None:
    """Grow the ``small`` nodes, each with the depth left to it, in tasks of their own and hang what they become into the tree."""
    top = tree.packed()

    @F.arrow_udf("int")
    def node_of(*columns: pa.Array) -> pa.Array:
        return pa.array(top.leaves(np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns])).astype(np.int32))

    def below(rows: pa.Table) -> pa.Table:
        node = rows["node"][0].as_py()
        bins = np.column_stack([np.searchsorted(b, rows[f"f{i}"].to_numpy()) for i, b in enumerate(bounds)])
        grown = _grow(bins, rows["label"].to_numpy(), len(top.classes), bounds, order, min_split, small[node]).packed()
        parts = [grown.feature, grown.bound, grown.left, grown.answer]
        return pa.table([pa.array([node], pa.int32()), *[pa.array([x.tolist()]) for x in parts]], ["node", "feature", "bound", "left", "answer"])

    placed = data.withColumn("node", node_of(*[F.col(c) for c in data.columns[:-1]])).where(F.col("node").isin(list(small)))
    schema = "node int, feature array<bigint>, bound array<double>, left array<bigint>, answer array<bigint>"
    for r in sorted(placed.groupBy("node").applyInArrow(below, schema).collect()):
        # the first node takes the place of the small one, the others follow at the end
        shift, at = len(tree.feature) - 1, r["node"]
        left = [x + shift if x else 0 for x in r["left"]]
        tree.feature[at], tree.bound[at], tree.left[at], tree.answer[at] = r["feature"][0], r["bound"][0], left[0], r["answer"][0]
        tree.feature += r["feature"][1:]
        tree.bound += r["bound"][1:]
        tree.left += left[1:]
        tree.answer += r["answer"][1:]


def fit_tree(df: DataFrame, label: str, features: Sequence[str], min_split: int = 20, seed: int = 99, max_depth: int = 30, max_bins: int = 256) -> DecisionTree:
    """Grow a tree that splits every impure node of at least ``min_split`` rows, down to ``max_depth``.

    Bounds lie between neighbouring values of a feature, or between up to
    ``max_bins`` quantiles where it has more.  ``seed`` orders the features for
    splits that are equally good.  Rows with a NULL are left out; without any
    row the tree has no class and predicts NULL.
    """
    ship_package(df.sparkSession)
    features = list(features)
    rows = df.where(~any_null([*features, label]))
    classes = sorted(r[0] for r in rows.select(quoted(label)).distinct().collect())
    tree = DecisionTree(features, classes)
    if not classes:
        return tree
    code = F.array_position(F.array(*map(F.lit, classes)), quoted(label)) - 1
    names = [f"f{i}" for i in range(len(features))]
    data = rows.select(*[quoted(f).cast("double").alias(c) for f, c in zip(features, names)], code.cast("long").alias("label")).cache()
    try:
        shares = np.linspace(0, 1, max_bins + 1).tolist()
        values = [np.unique(v) for v in data.approxQuantile(names, shares, 0.25 / max_bins)]
        bounds = [(v[:-1] + v[1:]) / 2 for v in values]
        order = np.random.default_rng(seed).permutation(len(features)).tolist()
        level, small = [0], {}
        if data.count() <= SMALL:
            level, small = [], {0: max_depth}
        for depth in range(max_depth + 1):
            below: list[int] = []
            for i in range(0, len(level), NODES):
                for node, counts in sorted(_counts(data, tree, level[i : i + NODES], bounds).items()):
                    split = _settle(tree, node, counts, bounds, order, min_split, depth < max_depth)
                    if split:
                        n_left = counts[split[0], : split[1] + 1].sum()
                        for child, n in ((tree.left[node], n_left), (tree.left[node] + 1, counts[0].sum() - n_left)):
                            if n <= SMALL:
                                small[child] = max_depth - depth - 1
                            else:
                                below.append(child)
            level = below
            if not level:
                break
        if small:
            _finish(data, tree, small, bounds, order, min_split)
    finally:
        data.unpersist()
    return tree.packed()
