"""Evaluation metrics: literal cases, brute-force pairwise AUC, binned bounds."""

import random

import numpy as np
import pytest

from cardwise.operators import metrics

SCHEMA = "run_id string, label int, prediction int, score double"


def bundle(spark, rows, **kw):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r["run_id"]: r.asDict() for r in metrics.metric_bundle(df, ["run_id"], **kw).collect()}


def test_perfect_classifier_scores_one_everywhere(spark):
    labels = [1, 0, 1, 0, 0, 0, 1, 1]
    scores = [0.71, 0.33, 0.64, 0.08, 0.41, 0.02, 0.58, 0.87]
    r = bundle(spark, [("a", y, y, s) for y, s in zip(labels, scores)])["a"]
    for k in ["accuracy", "precision", "recall", "f1", "roc_auc", "avg_precision"]:
        assert r[k] == pytest.approx(1.0)


def test_zero_denominators_give_zero(spark):
    r = bundle(spark, [("a", 1, 0, 0.2), ("a", 1, 0, 0.3), ("a", 0, 0, 0.1), ("a", 0, 0, 0.4)])["a"]
    assert r["precision"] == 0.0 and r["recall"] == 0.0 and r["f1"] == 0.0


def test_step_average_precision_not_trapezoid(spark):
    rows = [("a", 0, 0, 0.1), ("a", 0, 0, 0.4), ("a", 1, 0, 0.35), ("a", 1, 1, 0.8)]
    r = bundle(spark, rows)["a"]
    assert r["avg_precision"] == pytest.approx(0.833333, abs=1e-6)
    assert r["roc_auc"] == pytest.approx(0.75)


def test_one_class_and_missing_scores(spark):
    rows = [("one", 0, 1, 0.3), ("one", 0, 0, 0.2),
            ("hard", 1, 1, None), ("hard", 0, 0, None), ("hard", 0, 1, None),
            ("nolabel", None, 1, 0.5)]
    r = bundle(spark, rows)
    assert r["one"]["roc_auc"] is None and r["one"]["avg_precision"] == 0.0
    # The hard prediction stands in for the missing score: one tie pair.
    assert r["hard"]["roc_auc"] == pytest.approx(0.75)
    assert "nolabel" not in r


def _pairwise_auc(y, s):
    pos, neg = s[y == 1], s[y != 1]
    if len(pos) == 0 or len(neg) == 0:
        return None
    gt = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return gt / (len(pos) * len(neg))


def _step_ap(y, s):
    order = np.argsort(-s, kind="mergesort")
    y, s = y[order], s[order]
    P = (y == 1).sum()
    if P == 0:
        return 0.0
    total, tp, fp, i = 0.0, 0, 0, 0
    while i < len(s):
        j = i
        while j < len(s) and s[j] == s[i]:
            j += 1
        p = (y[i:j] == 1).sum()
        tp += p
        fp += (j - i) - p
        total += p / P * tp / (tp + fp)
        i = j
    return total


def test_exact_and_binned_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for run, n, rounded in [("big", 3000, False), ("ties", 800, True), ("tiny", 5, False)]:
        for _ in range(n):
            y = 1 if rng.random() < 0.15 else 0
            s = min(1.0, max(0.0, rng.gauss(0.35 + 0.3 * y, 0.2)))
            s = round(s, 2) if rounded else s
            rows.append((run, y, int(s > 0.5), s))
    exact = bundle(spark, rows)
    binned_auc = {r["run_id"]: r["roc_auc"] for r in metrics.roc_auc(
        spark.createDataFrame(rows, SCHEMA), ["run_id"], exact=False).collect()}
    binned_ap = {r["run_id"]: r["average_precision"] for r in metrics.average_precision(
        spark.createDataFrame(rows, SCHEMA), ["run_id"], exact=False).collect()}
    for run in ["big", "ties", "tiny"]:
        y = np.array([r[1] for r in rows if r[0] == run])
        s = np.array([r[3] for r in rows if r[0] == run])
        want_auc, want_ap = _pairwise_auc(y, s), _step_ap(y, s)
        if want_auc is None:
            assert exact[run]["roc_auc"] is None
        else:
            assert exact[run]["roc_auc"] == pytest.approx(want_auc, abs=1e-9)
            assert abs(binned_auc[run] - want_auc) <= 0.002
        assert exact[run]["avg_precision"] == pytest.approx(want_ap, abs=1e-9)
        assert abs(binned_ap[run] - want_ap) <= 0.005


def test_binned_bounds_hold_for_any_scores(spark):
    rng = np.random.default_rng(11)
    n = 4000
    y = (rng.random(n) < 0.1).astype(int)
    raw = rng.normal(y * 1.2, 1.0)
    runs = {
        "packed": 0.5 + 1e-9 * raw,
        "log_odds": 5 * raw,
        "magnitudes": 10.0 ** (60 * raw),
        "two_packs": np.where(raw > 0.6, 0.9, 0.1) + 1e-12 * raw,
        "infinite": np.where(raw > 2, np.inf, np.where(raw < -2, -np.inf, raw)),
        "not_a_number": np.where(np.abs(raw) < 0.05, np.nan, 1 + raw / 1e6),
    }
    rows = [(run, int(label), 0, float(score)) for run, s in runs.items() for label, score in zip(y, s)]
    df = spark.createDataFrame(rows, SCHEMA)
    exact = {r["run_id"]: r for r in metrics.metric_bundle(df).collect()}
    binned = {r["run_id"]: r for r in metrics.metric_bundle(df, exact=False).collect()}
    assert exact.keys() == binned.keys() == runs.keys()
    for run in runs:
        assert exact[run]["rows"] == binned[run]["rows"] == n
        assert abs(exact[run]["roc_auc"] - binned[run]["roc_auc"]) <= 0.002, run
        assert abs(exact[run]["avg_precision"] - binned[run]["avg_precision"]) <= 0.005, run
    assert exact["packed"]["roc_auc"] == pytest.approx(_pairwise_auc(y, runs["packed"]), abs=1e-9)


def test_threshold_metrics_counts(spark):
    df = spark.createDataFrame([("a", 1, 1, None), ("a", 0, 1, None), ("a", 2, 0, None), ("a", 1, 0, None)], SCHEMA)
    r = metrics.threshold_metrics(df, ["run_id"]).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (1, 1, 1, 1)
    assert r["f1"] == pytest.approx(0.5)
