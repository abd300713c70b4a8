"""Logistic models fitted by Newton's method, any number of them in the same passes over the data.

A pass sends the coefficients of all unfinished models to the tasks.  Each task
reduces its rows to one gradient, log-likelihood and, where needed, Hessian for each
model, so only model-sized results are shuffled and collected.  Models may leave out
features and may see only the rows before a period of their own.

Rows are packed into compressed blocks first: a table of many indicators then
takes a small part of its size in memory, and no pass converts it row by row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tabspark.functions.columns import quoted
from tabspark.session import ship_package

# up to this many tasks, per-task sums are added on the driver instead of by a few tasks first
DIRECT_REDUCE_TASKS = 64
SLICE = 2048  # rows multiplied at once, few enough for a core's cache
FAST = 0.2  # a Hessian serves again while each step is at most this share of the one before


@dataclass
class Model:
    """What one model may use: positions of features (default: all) and rows with a smaller ``period``."""

    columns: Sequence[int] | None = None
    start: np.ndarray | None = None
    before: float | None = None
    hessian: np.ndarray | None = None  # a Hessian near ``start``, as in NewtonResult, to begin with


@dataclass
class Point:
    """Coefficients at which a model wants its sums, over rows with a smaller period than ``before``."""

    beta: np.ndarray
    before: float | None
    hessian: bool


@dataclass
class NewtonResult:
    """``beta`` and ``hessian`` cover the model's own features, then the intercept; with several classes, class by class.

    ``step`` is the last Newton step, which points along a flat direction where there is no optimum.
    """

    beta: np.ndarray
    hessian: np.ndarray
    loglik: float
    iterations: int
    converged: bool
    step: np.ndarray


def _class_sums(x: np.ndarray, y: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Hessian, gradient and log-likelihood of one model with a row of ``beta`` for each class, as one array."""
    z = x @ beta.T
    k, q = beta.shape
    top = z.max(axis=1, keepdims=True)
    total = top[:, 0] + np.log(np.exp(z - top).sum(axis=1))
    share = np.exp(z - total[:, None])
    own = y[:, None] == np.arange(k)
    hessian = np.empty((k, q, k, q))
    for a in range(k):
        for b in range(a, k):
            block = (x * (share[:, a] * ((a == b) - share[:, b]))[:, None]).T @ x
            hessian[a, :, b], hessian[b, :, a] = block, block.T
    return np.concatenate([hessian.ravel(), ((share - own).T @ x).ravel(), [np.sum(z[own]) - total.sum()]])


def _binary_sums(x: np.ndarray, y: np.ndarray, period: np.ndarray | None, asked: dict[int, Point]) -> dict[int, np.ndarray]:
    """Gradient and log-likelihood of class 1 against 0 for each model, after its Hessian if it wants one.

    ``x`` has a row for each feature, so all models are multiplied at once.
    """
    z = np.concatenate([p.beta for p in asked.values()]) @ x
    small = np.exp(-np.abs(z))
    mu = np.where(z >= 0.0, 1.0, small) / (1.0 + small)
    loglik = y * z - np.maximum(z, 0.0) - np.log1p(small)
    residual = mu - y
    seen = [None if p.before is None else period < p.before for p in asked.values()]
    for j, rows in enumerate(seen):
        if rows is not None:
            residual[j] *= rows
            loglik[j] *= rows
    gradient, loglik = residual @ x.T, loglik.sum(axis=1)
    sums = {}
    for j, (i, point) in enumerate(asked.items()):
        parts = [gradient[j], loglik[j : j + 1]]
        if point.hessian:
            weight = mu[j] * (1.0 - mu[j])
            parts.insert(0, ((x * (weight if seen[j] is None else weight * seen[j])) @ x.T).ravel())
        sums[i] = np.concatenate(parts)
    return sums


def packed_rows(df: DataFrame, features: Sequence[str], label: str, period: str | None = None, vector: str | None = None) -> DataFrame:
    """The model's columns in compressed blocks of rows, for any number of fits with ``fit_packed``; callers cache and release it.

    With ``vector`` the features are the elements of that array column.
    """
    ship_package(df.sparkSession)
    types = dict(df.dtypes)

    def number(name: str) -> Column:
        # tasks widen whole columns at once, far faster than a cast for each value
        return quoted(name) if types.get(name) in ("int", "bigint", "double") else quoted(name).cast("double")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if n:
                columns = list(batch.columns)
                rows = [columns.pop(0).flatten().to_numpy(zero_copy_only=False).reshape(n, -1).T] if vector else []
                rows += [c.to_numpy(zero_copy_only=False).astype(float, copy=False)[None, :] for c in columns]
                yield pa.RecordBatch.from_arrays([pa.array([n], pa.int32()), pa.array([pa.compress(np.concatenate(rows).tobytes(), "zstd", asbytes=True)], pa.binary())], ["n", "block"])

    inputs = [quoted(vector).cast("array<double>")] if vector else [number(f) for f in features]
    inputs += [number(c) for c in (label, period) if c]
    return df.select(*[c.alias(f"c{i}") for i, c in enumerate(inputs)]).mapInArrow(pack, "n int, block binary")


def _pass(data: DataFrame, width: int, n_features: int, intercept: bool, asked: dict[int, Point]) -> dict[int, np.ndarray]:
    """Sums of the asked models over all packed rows, which have the features, the label and perhaps a period, in this order."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for n, block in zip(batch.column(0).to_pylist(), batch.column(1)):
                columns = np.frombuffer(pa.decompress(block.as_buffer(), width * n * 8, "zstd")).reshape(width, n)
                for at in range(0, n, SLICE):
                    part = columns[:, at : at + SLICE]
                    x = np.vstack([part[:n_features], *([np.ones((1, part.shape[1]))] if intercept else [])])
                    y, period = part[n_features], part[n_features + 1] if width > n_features + 1 else None
                    binary = {i: p for i, p in asked.items() if len(p.beta) == 1}
                    found = _binary_sums(x, y, period, binary) if binary else {}
                    for i in asked.keys() - binary.keys():
                        rows = slice(None) if asked[i].before is None else period < asked[i].before
                        found[i] = _class_sums(x.T[rows], y[rows], asked[i].beta)
                    for i, total in found.items():
                        sums[i] = sums.get(i, 0.0) + total
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["model", "v"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, total in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[i] = sums.get(i, 0.0) + total.values.to_numpy()
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["model", "v"])

    out = {i: np.zeros(p.beta.size**2 * p.hessian + p.beta.size + 1) for i, p in asked.items()}
    found = data.mapInArrow(reduce, "model int, v array<double>")
    if data.rdd.getNumPartitions() > DIRECT_REDUCE_TASKS:
        found = found.repartition(16).mapInArrow(add, "model int, v array<double>")
    for i, total in found.collect():
        out[i] += np.asarray(total)
    return out


class _Search:
    """Newton's method with step halving for one model, told the sums at each point that it asks for.

    A Hessian costs far more than a gradient, so one serves for further steps as
    long as they shrink fast.  The gradients are always those of the point itself,
    so the optimum is the same.
    """

    def __init__(self, model: Model, n_features: int, l2: float, intercept: bool, classes: int, tol: float, exact_hessian: bool) -> None:
        rows, q = (1 if classes == 2 else classes), n_features + intercept
        columns = range(n_features) if model.columns is None else model.columns
        mine = np.array([*columns, *([n_features] if intercept else [])], int)
        self.shape, self.before, self.tol = (rows, q), model.before, tol
        self.own = (np.arange(rows)[:, None] * q + mine).ravel()
        is_intercept = np.isin(self.own % q, [n_features])
        self.penalty = np.where(is_intercept, 0.0, l2)
        # raising all intercepts alike changes nothing, so that direction is closed
        self.tie = np.outer(is_intercept, is_intercept).astype(float) if rows > 1 else 0.0
        self.point = np.zeros(len(self.own)) if model.start is None else np.asarray(model.start, float).copy()
        self.result: NewtonResult | None = None
        self.objective, self.length, self.done, self.aged = np.inf, 1.0, False, False
        self.hessian, self.exact_hessian = model.hessian, exact_hessian
        self.fresh = model.hessian is None or rows > 1  # whether the next point gets a Hessian of its own

    def asks(self) -> Point:
        beta = np.zeros(self.shape).ravel()
        beta[self.own] = self.point
        return Point(beta.reshape(self.shape), self.before, self.fresh)

    def told(self, sums: np.ndarray, max_iter: int) -> None:
        w = self.shape[0] * self.shape[1]
        if self.fresh:
            hessian = sums[: w * w].reshape(w, w)[np.ix_(self.own, self.own)] + np.diag(self.penalty)
        else:
            hessian = self.hessian
        gradient = sums[-1 - w : -1][self.own] + self.penalty * self.point
        objective = 0.5 * float(np.sum(self.penalty * self.point**2)) - float(sums[-1])
        last = self.result
        if last is not None and not objective <= self.objective + 1e-12 * max(1.0, abs(self.objective)) and self.length > 2.0**-30:
            if self.aged:
                self.point, self.fresh = last.beta, True
                return
            self.length *= 0.5
            self.point = last.beta - self.length * last.step
            return
        try:
            step = np.linalg.solve(hessian + self.tie, gradient)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(hessian + self.tie, gradient, rcond=None)[0]
        iterations = 0 if last is None else last.iterations + self.fresh
        finite = bool(np.all(np.isfinite(step)))
        size, before = np.max(np.abs(step), initial=0.0), np.inf if last is None else np.max(np.abs(last.step), initial=0.0)
        # the Newton step is the distance to the optimum; that of an older Hessian only nearly so
        tol = self.tol if self.fresh else max(0.01 * self.tol, min(self.tol, 1e-9))
        converged = finite and bool(size <= tol * (1.0 + np.max(np.abs(self.point), initial=0.0)))
        self.result = NewtonResult(self.point, hessian, float(sums[-1]), iterations, converged, step)
        self.objective, self.length, self.hessian, self.aged = objective, 1.0, hessian, not self.fresh
        if converged and self.exact_hessian and not self.fresh:
            self.fresh = True
            return
        self.done = converged or not finite or iterations >= max_iter
        self.fresh = self.shape[0] > 1 or (size > FAST * before if last is not None else self.fresh)
        self.point = self.point - step


def fit_models(df: DataFrame, features: Sequence[str], label: str, models: Sequence[Model] = (Model(),), l2: float = 0.0, intercept: bool = True,
               classes: int = 2, period: str | None = None, max_iter: int = 100, tol: float = 1e-9) -> list[NewtonResult]:
    """Fit all ``models`` at once, each minimising the sum of log-losses + l2 / 2 |w|^2 (intercepts unpenalised).

    Labels are 0 up to ``classes`` - 1; two classes have one set of coefficients,
    more have one each.  ``df`` is read once; the passes read its packed rows.
    """
    data = packed_rows(df, features, label, period).cache()
    try:
        return fit_packed(data, len(features), models, l2, intercept, classes, period is not None, max_iter, tol)
    finally:
        data.unpersist()


def fit_packed(data: DataFrame, n_features: int, models: Sequence[Model] = (Model(),), l2: float = 0.0, intercept: bool = True,
               classes: int = 2, has_period: bool = False, max_iter: int = 100, tol: float = 1e-9,
               exact_hessian: bool = False) -> list[NewtonResult]:
    """``fit_models`` on rows from ``packed_rows``; ``exact_hessian`` asks for the Hessians at the optimum, not just near it."""
    searches = [_Search(m, n_features, l2, intercept, classes, tol, exact_hessian) for m in models]
    while True:
        asked = {i: s.asks() for i, s in enumerate(searches) if not s.done}
        if not asked:
            return [s.result for s in searches]
        for i, sums in _pass(data, n_features + 1 + has_period, n_features, intercept, asked).items():
            searches[i].told(sums, max_iter)
