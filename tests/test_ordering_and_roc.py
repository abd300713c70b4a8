"""Distributed running totals, ROC and quantiles against plain NumPy."""

import numpy as np
import pytest

from tabspark.operators import metrics


def _brute_roc(labels, scores, drop=True):
    pts = [(None, 0, 0)]
    for t in sorted(set(scores), reverse=True):
        fp = sum(1 for y, s in zip(labels, scores) if s >= t and y == 0)
        tp = sum(1 for y, s in zip(labels, scores) if s >= t and y == 1)
        pts.append((t, fp, tp))
    if drop:
        keep = [pts[0]]
        for i in range(1, len(pts) - 1):
            into = (pts[i][1] - pts[i - 1][1], pts[i][2] - pts[i - 1][2])
            out = (pts[i + 1][1] - pts[i][1], pts[i + 1][2] - pts[i][2])
            if into != out:
                keep.append(pts[i])
        keep.append(pts[-1])
        pts = keep
    n = sum(1 for y in labels if y == 0)
    p = sum(1 for y in labels if y == 1)
    return [(t, fp / n, tp / p) for t, fp, tp in pts]


def test_roc_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    scores = [float(v) for v in rng.integers(0, 12, size=200)]
    labels = [int(rng.uniform() < (s / 12)) for s in scores]
    df = spark.createDataFrame(list(zip(labels, scores)), "y int, s double")
    got = sorted(((r["threshold"] if r["threshold"] is not None else 1e9), r["fpr"], r["tpr"])
                 for r in metrics.roc_curve(df, "y", "s").collect())
    want = sorted(((t if t is not None else 1e9), f, p) for t, f, p in _brute_roc(labels, scores))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a == pytest.approx(b)


def test_auc_invariant_to_increasing_transform(spark):
    rng = np.random.default_rng(2)
    s = rng.normal(size=300)
    y = (rng.uniform(size=300) < 1 / (1 + np.exp(-2 * s))).astype(int)
    df = spark.createDataFrame([(int(a), float(b), float(np.exp(b))) for a, b in zip(y, s)], "y int, s double, e double")
    a1 = metrics.roc_auc(df, "y", "s").first()["auc"]
    a2 = metrics.roc_auc(df, "y", "e").first()["auc"]
    pos, neg = s[y == 1], s[y == 0]
    brute = np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])
    assert a1 == pytest.approx(a2) and a1 == pytest.approx(brute)


def test_auc_null_for_one_class(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.4)], "y int, s double")
    r = metrics.roc_auc(df, "y", "s").first()
    assert r["n_pos"] == 2 and r["n_neg"] == 0 and r["auc"] is None
