"""The decision tree against a plain recursive one; all rows are made up for the tests."""

import numpy as np
import pytest

from tabspark.operators import tree as tree_module
from tabspark.operators.tree import fit_tree


def _grow(x, y, min_split, order):
    """Leaves of a tree grown on all midpoints: a function from rows to classes."""
    answer = int(np.bincount(y).argmax())
    if len(y) < min_split or len(set(y.tolist())) == 1:
        return lambda r: answer
    gini = lambda part: len(part) - np.sum(np.bincount(part) ** 2) / len(part)
    best = None
    for i in order:
        values = np.unique(x[:, i])
        for bound in (values[:-1] + values[1:]) / 2:
            left = x[:, i] <= bound
            impurity = gini(y[left]) + gini(y[~left])
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, i, bound
    if best is None:
        return lambda r: answer
    _, i, bound = best
    left = x[:, i] <= bound
    sides = _grow(x[left], y[left], min_split, order), _grow(x[~left], y[~left], min_split, order)
    return lambda r: sides[0](r) if r[i] <= bound else sides[1](r)


def _frame(spark, x, y):
    return spark.createDataFrame([(*map(float, r), int(t)) for r, t in zip(x, y)], ", ".join(f"x{i} double" for i in range(x.shape[1])) + ", y int")


def test_equals_a_plain_tree(spark):
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.integers(0, 30, 400), rng.integers(0, 2, 400), rng.normal(size=400).round(1)])
    y = ((x[:, 0] > 12) * 1 + (x[:, 2] > 0.3) * x[:, 1] + (rng.random(400) < 0.1)).astype(int)
    tree = fit_tree(_frame(spark, x, y), "y", ["x0", "x1", "x2"], min_split=20)
    plain = _grow(x, y, 20, np.random.default_rng(99).permutation(3).tolist())
    got = sorted(tuple(r) for r in tree.predict(_frame(spark, x, y), ["x0", "x1", "x2"]).collect())
    assert got == sorted((*map(float, r), plain(r)) for r in x)


def test_small_nodes_need_no_pass_of_their_own(spark, monkeypatch):
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.integers(0, 40, 1500), rng.integers(0, 40, 1500)])
    y = rng.integers(0, 2, 1500)  # labels without a pattern grow the largest trees
    passes, count = [], tree_module._counts
    monkeypatch.setattr(tree_module, "_counts", lambda *a: passes.append(1) or count(*a))
    monkeypatch.setattr(tree_module, "SMALL", 700, raising=False)
    df = _frame(spark, x, y).cache()
    tree = fit_tree(df, "y", ["x0", "x1"], min_split=20)
    assert 1 <= len(passes) <= 8 and len(tree.feature) > 100
    plain = _grow(x, y, 20, np.random.default_rng(99).permutation(2).tolist())
    got = sorted(tuple(r) for r in tree.predict(df, ["x0", "x1"]).collect())
    assert got == sorted((*map(float, r), plain(r)) for r in x)


@pytest.mark.parametrize("n, splits", [(19, False), (20, True)])
def test_a_node_may_part_one_from_the_rest(spark, n, splits):
    x = np.arange(n, dtype=float)[:, None]
    df = _frame(spark, x, x[:, 0] == 0)
    assert [r["prediction"] for r in fit_tree(df, "y", ["x0"]).predict(df, ["x0"]).orderBy("x0").collect()] == [int(splits)] + [0] * (n - 1)


def test_without_rows_or_choice(spark):
    df = spark.createDataFrame([(1.0, None), (None, 1)], "x0 double, y int")
    assert [r["prediction"] for r in fit_tree(df, "y", ["x0"]).predict(df, []).collect()] == [None, None]
    same = spark.createDataFrame([(1.0, i % 3 == 0 and 7 or 4) for i in range(30)], "x0 double, y int")
    assert {r["prediction"] for r in fit_tree(same, "y", ["x0"]).predict(df, []).collect()} == {4}
