"""Feed-forward networks (regressor and binary classifier) trained on Spark by parameter averaging.

Spark ML has a network classifier but no regressor, and its classifier
runs one Spark job per optimiser step.  Here each round
broadcasts the current weights; every task trains them on its own rows
for a few local epochs of mini-batch Adam (NumPy on Arrow batches) and
returns them weighted by its row count; their sum averages the tasks.  Only model-sized vectors move, however many
rows there are.  Inputs and target are standardised with Spark
aggregates; predictions are a vectorised forward pass per batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.functions.columns import quoted
from tabspark.operators.newton import DIRECT_REDUCE_TASKS
from tabspark.operators.prepare import fit_standard_scale
from tabspark.session import ship_package

FEW_TASKS = 24  # tables with more tasks than this get larger ones,
MOST_ROWS = 1 << 17  # up to this many rows each


def _shapes(n_in: int, hidden: Sequence[int]) -> list[tuple[int, int]]:
    sizes = [n_in, *hidden, 1]
    return [(sizes[i], sizes[i + 1]) for i in range(len(sizes) - 1)]


def _unflatten(w: np.ndarray, shapes):
    out, pos = [], 0
    for a, b in shapes:
        W = w[pos: pos + a * b].reshape(a, b)
        pos += a * b
        c = w[pos: pos + b]
        pos += b
        out.append((W, c))
    return out


def _forward(params, x):
    acts = [x]
    h = x
    for i, (W, c) in enumerate(params):
        z = h @ W + c
        h = z if i == len(params) - 1 else np.maximum(z, 0.0)
        acts.append(h)
    return acts


def _sigmoid(z):
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def _loss(out, y, loss: str) -> float:
    if loss == "log":
        return float(np.mean(np.logaddexp(0.0, out) - y * out))
    return float(np.mean((out - y) ** 2))


def _adam_epochs(w: np.ndarray, shapes, x: np.ndarray, y: np.ndarray, loss: str, rng: np.random.Generator, epochs: int, batch_size: int, learning_rate: float) -> np.ndarray:
    """Weights after some epochs of mini-batch Adam, updated in place in arrays that are made once."""
    flat, g, m, v = w.copy(), np.zeros_like(w), np.zeros_like(w), np.zeros_like(w)
    params, slopes = _unflatten(flat, shapes), _unflatten(g, shapes)
    step, root, t = np.empty_like(w), np.empty_like(w), 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for s in range(0, len(y), batch_size):
            idx = order[s: s + batch_size]
            acts = _forward(params, x[idx])
            out = acts[-1][:, 0]
            delta = (((_sigmoid(out) if loss == "log" else out) - y[idx]) / len(idx))[:, None]
            for i in range(len(params) - 1, -1, -1):
                np.matmul(acts[i].T, delta, out=slopes[i][0])
                delta.sum(axis=0, out=slopes[i][1])
                if i > 0:
                    delta = (delta @ params[i][0].T) * (acts[i] > 0)
            t += 1
            m *= 0.9
            m += np.multiply(g, 0.1, out=step)
            v *= 0.999
            np.multiply(g, 0.001, out=step)
            step *= g
            v += step
            np.divide(v, 1 - 0.999 ** t, out=root)
            np.sqrt(root, out=root)
            root += 1e-8
            np.divide(m, 1 - 0.9 ** t, out=step)
            step *= learning_rate
            step /= root
            flat -= step
    return flat


def _shares(n_rows: int, rows_per_task: int, local_epochs: int) -> tuple[int, int]:
    """(tasks, epochs of a round) for a table.

    A round is to take a certain number of steps in each task.  Where tasks have more
    rows than ``rows_per_task``, fewer epochs make as many steps; one is the least, so
    every round learns from every row.
    """
    small = max(1, -(-n_rows // rows_per_task))
    tasks = max(min(small, FEW_TASKS), -(-n_rows // MOST_ROWS))
    return tasks, local_epochs if tasks == small else max(1, round(local_epochs * rows_per_task * tasks / n_rows))


def _init(shapes, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    parts = []
    for a, b in shapes:
        lim = np.sqrt(6.0 / (a + b))
        parts += [rng.uniform(-lim, lim, size=a * b), np.zeros(b)]
    return np.concatenate(parts)


@dataclass
class MLPRegressorModel:
    features: list[str]
    hidden: tuple[int, ...]
    weights: np.ndarray
    x_shift: np.ndarray
    x_scale: np.ndarray
    y_shift: float
    y_scale: float
    rounds: int
    loss: str = "squared"

    def predict(self, df: DataFrame, keep: Sequence[str], out: str = "prediction") -> DataFrame:
        """Columns ``keep`` plus the predicted value."""
        shapes = _shapes(len(self.features), self.hidden)
        w, xs, xc, ys, yc = self.weights, self.x_shift, self.x_scale, self.y_shift, self.y_scale
        classify = self.loss == "log"
        safe_keep = [f"k{i}" for i in range(len(keep))]
        safe_feat = [f"x{i}" for i in range(len(self.features))]

        def run(batches):
            params = _unflatten(w, shapes)
            for pdf in batches:
                x = (pdf[safe_feat].to_numpy(dtype="float64") - xs) / xc
                raw = _forward(params, x)[-1][:, 0]
                res = pdf[safe_keep].copy()
                res[out] = (_sigmoid(raw) >= 0.5).astype("int32") if classify else raw * yc + ys
                yield res

        ship_package(df.sparkSession)
        sel = df.select(*[quoted(k).alias(s) for k, s in zip(keep, safe_keep)],
                        *[quoted(f).cast("double").alias(s) for f, s in zip(self.features, safe_feat)])
        out_type = "int" if classify else "double"
        schema = ", ".join(f"{s} {df.schema[k].dataType.simpleString()}" for k, s in zip(keep, safe_keep)) + f", {out} {out_type}"
        res = sel.mapInPandas(run, schema)
        return res.select(*[F.col(s).alias(k) for k, s in zip(keep, safe_keep)], out)


def mlp_regressor(df: DataFrame, label: str, features: Sequence[str], hidden: Sequence[int] = (30, 30, 30),
                  max_iter: int = 1000, seed: int = 0, **kw) -> MLPRegressorModel:
    """Fit a ReLU network with squared loss; ``max_iter`` bounds the passes over the data."""
    return fit_network(df, label, features, hidden, max_iter, seed, loss="squared", **kw)


def mlp_binary_classifier(df: DataFrame, label: str, features: Sequence[str], hidden: Sequence[int] = (30, 30, 30),
                          max_iter: int = 1000, seed: int = 0, **kw) -> MLPRegressorModel:
    """Fit a ReLU network with a logistic output for a 0/1 label; predictions are 0 or 1."""
    return fit_network(df, label, features, hidden, max_iter, seed, loss="log", **kw)


def fit_network(df: DataFrame, label: str, features: Sequence[str], hidden: Sequence[int] = (30, 30, 30),
                max_iter: int = 1000, seed: int = 0, loss: str = "squared", local_epochs: int = 10,
                batch_size: int = 64, learning_rate: float = 1e-3, patience: int = 2,
                min_gain: float = 5e-3, key: str | None = None, rows_per_task: int = 4096) -> MLPRegressorModel:
    """Train by parameter averaging: local Adam epochs per task, a weighted mean of the weights per round.

    With ``key`` the rows are hash-partitioned on it into tasks of ``rows_per_task``
    (of more where the table is large, which then get fewer epochs a round) and
    sorted within each, so the fit depends only on the data and the seed, not on
    how the input happened to be partitioned.
    """
    features = list(features)
    hidden = tuple(hidden)
    cols = features + [label]
    used = df.select(*[quoted(c).cast("double").alias(c) for c in cols], *([quoted(key).alias("__key")] if key else [])) \
        .dropna(subset=cols)
    st = fit_standard_scale(used, features + [label])
    xs = np.array([st.shift[c] for c in features])
    xc = np.array([st.scale[c] for c in features])
    ys, yc = (st.shift[label], st.scale[label]) if loss == "squared" else (0.0, 1.0)
    safe = [f"x{i}" for i in range(len(features))]
    data = used.select(*[((F.col(c) - F.lit(st.shift[c])) / F.lit(st.scale[c])).alias(s) for c, s in zip(features, safe)],
                       ((F.col(label) - F.lit(ys)) / F.lit(yc)).alias("y"), *(["__key"] if key else []))
    epochs = local_epochs
    if key:
        tasks, epochs = _shares(used.count(), rows_per_task, local_epochs)
        data = data.repartition(tasks, "__key").sortWithinPartitions("__key").drop("__key")
    data = data.cache()
    ship_package(df.sparkSession)
    shapes = _shapes(len(features), hidden)
    w = _init(shapes, seed)
    n_w = len(w)
    best, stale, rounds = np.inf, 0, 0
    try:
        max_rounds = max(1, max_iter // local_epochs)
        for rnd in range(max_rounds):
            rounds = rnd + 1
            w_now = w

            def train(batches, w_now=w_now, rnd=rnd):
                frames = [pdf for pdf in batches]
                if not frames:
                    return
                pdf = pd.concat(frames, ignore_index=True)
                x = pdf[safe].to_numpy(dtype="float64")
                y = pdf["y"].to_numpy(dtype="float64")
                n = len(y)
                rng = np.random.default_rng([seed, rnd, int(abs(x.sum() * 1e6)) % (2 ** 31), n])
                flat = _adam_epochs(w_now, shapes, x, y, loss, rng, epochs, batch_size, learning_rate)
                final = _loss(_forward(_unflatten(flat, shapes), x)[-1][:, 0], y, loss)
                vals = np.concatenate([flat * n, [n, final * n]])
                yield pd.DataFrame({"v": [vals]})

            def add(batches):
                sums = [np.sum(np.stack(pdf["v"]), axis=0) for pdf in batches if len(pdf)]
                if sums:
                    yield pd.DataFrame({"v": [np.sum(sums, axis=0)]})

            # one row of weights for each task, added up by a few tasks where there are many
            trained = data.mapInPandas(train, "v array<double>")
            if data.rdd.getNumPartitions() > DIRECT_REDUCE_TASKS:
                trained = trained.repartition(16).mapInPandas(add, "v array<double>")
            tot = np.zeros(n_w + 2)
            for vals, in trained.collect():
                tot += vals
            if tot[n_w] == 0:
                break
            w = tot[:n_w] / tot[n_w]
            current = tot[n_w + 1] / tot[n_w]
            if current < best * (1 - min_gain):
                best, stale = current, 0
            else:
                stale += 1
                if stale >= patience:
                    break
    finally:
        data.unpersist()
    return MLPRegressorModel(features, hidden, w, xs, xc, ys, yc, rounds, loss)
