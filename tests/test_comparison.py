"""Resampled differences between versions, score calibration and reasons of flags, each against
plain numpy. Models and transactions are made up for the test."""

import random
from collections import Counter

import numpy as np
import pytest

from cardwise.operators.calibration import calibrated_scores
from cardwise.operators.comparison import metric_confidence
from cardwise.operators.scoring import LinearForm, flag_reasons
from cardwise.schema import FEATURES

TXN = ", ".join(["id long"] + [f"{f} double" for f in FEATURES] + ["Class int"])


def form(version, name="m", **weights):
    return LinearForm(name, version, -1.0, weights, 50.0, 20.0)


def transactions(n, frauds, seed=3):
    draw = random.Random(seed)
    return [(i, *[round(8 * draw.gauss(0.9 * (i < frauds and j < 4), 1)) / 8 for j in range(28)], draw.uniform(1, 99), int(i < frauds))
            for i in range(n)]


def chance(x, f):
    w = np.array([f.weights.get(c, 0.0) for c in FEATURES])
    x = x.copy()
    x[:, -1] = (x[:, -1] - f.mean) / f.scale
    return 1 / (1 + np.exp(-f.intercept - x @ w))


def plain_metrics(y, s):
    called = s > 0.5
    f1 = 2 * (called & y).sum() / max(1, called.sum() + y.sum())
    above = np.sign(s[y][:, None] - s[~y][None, :])
    return f1, (above.mean() + 1) / 2 if 0 < y.sum() < len(y) else np.nan


@pytest.mark.parametrize("n, frauds", [(240, 12), (600, 200)])
def test_differences_as_of_plain_resamples(spark, n, frauds):
    rows = transactions(n, frauds)
    # Eighths and quarters add up without rounding, so equal scores are equal in both.
    a, b = form(1, V1=1.0, V9=0.75), form(2, V1=1.0, V2=0.75, V3=0.5)
    got = {r["metric"]: r for r in metric_confidence(spark.createDataFrame(rows, TXN), [(a, b)]).collect()}
    x, y = np.array([r[1:30] for r in rows]), np.array([r[30] == 1 for r in rows])
    pa, pb = chance(x, a), chance(x, b)
    delta = np.subtract(plain_metrics(y, pb), plain_metrics(y, pa))
    draw = np.random.default_rng(1)
    drawn = []
    for _ in range(4000):
        i = draw.integers(0, n, n)
        drawn.append(np.subtract(plain_metrics(y[i], pb[i]), plain_metrics(y[i], pa[i])))
    for k, metric in enumerate(["f1", "roc_auc"]):
        values, r = np.array(drawn)[:, k], got[metric]
        assert r["delta"] == pytest.approx(delta[k], abs=1e-12)
        assert np.nanquantile(values, 0.01) <= r["lower"] <= np.nanquantile(values, 0.04)
        assert np.nanquantile(values, 0.96) <= r["upper"] <= np.nanquantile(values, 0.99)
        assert r["verdict"] == ("better" if r["lower"] > 0 else "worse" if r["upper"] < 0 else "open")


def test_equal_versions_one_class_and_no_rivals(spark):
    rows = transactions(200, 20)
    same = (form(1, V1=1.0), form(2, V1=1.0))
    table = spark.createDataFrame(rows, TXN)
    got = metric_confidence(table, [same]).collect()
    assert all((r["delta"], r["lower"], r["upper"], r["verdict"]) == (0.0, 0.0, 0.0, "open") for r in got) and len(got) == 2
    one_class = {r["metric"]: r for r in metric_confidence(table.where("Class = 0"), [(form(1, V1=1.0), form(2, V2=1.0))]).collect()}
    area = one_class["roc_auc"]
    assert (area["delta"], area["lower"], area["upper"], area["verdict"]) == (None, None, None, "open")
    assert one_class["f1"]["delta"] == 0.0
    assert metric_confidence(table, []).count() == 0
    again = [metric_confidence(table.repartition(k), [(form(1, V1=1.0), form(2, V2=1.0))]).orderBy("metric").collect() for k in (1, 7)]
    assert again[0] == again[1]


def plain_calibration(rows):
    """The isotonic fit by its definition: the lowest of the means to the right of the highest to the left."""
    scores = sorted({s for s, _ in rows})
    n, k = Counter(s for s, _ in rows), Counter(s for s, y in rows if y == 1)
    values = []
    for i in range(len(scores)):
        values.append(max(min(sum(k[s] for s in scores[a:b + 1]) / sum(n[s] for s in scores[a:b + 1])
                              for b in range(i, len(scores))) for a in range(i + 1)))
    return dict(zip(scores, values)), n


def test_calibration_is_the_isotonic_fit(spark):
    draw = random.Random(5)
    rows = [(run, int(draw.random() < s) if draw.random() < 0.95 else 2, s) for run in ("a", "b", "c") for _ in range(60)
            for s in [round(draw.random() ** 2, 2)]]
    odd = [("a", None, 0.5), ("a", 1, None), ("a", 1, float("nan")), ("none", None, 0.1), ("one", 0, float("inf"))]
    table = spark.createDataFrame(rows + odd, "run_id string, label int, score double").repartition(5)
    got = calibrated_scores(table).orderBy("run_id", "score_from").collect()
    assert {r["run_id"] for r in got} == {"a", "b", "c", "one"}
    for run in ("a", "b", "c"):
        want, n = plain_calibration([(s, y) for r, y, s in rows if r == run])
        own = [r for r in got if r["run_id"] == run]
        assert [r["calibrated"] for r in own] == pytest.approx(sorted({round(v, 12) for v in want.values()}))
        for r in own:
            inside = [s for s in want if r["score_from"] <= s <= r["score_to"]]
            assert all(want[s] == pytest.approx(r["calibrated"]) for s in inside)
            assert r["rows"] == sum(n[s] for s in inside) and r["frauds"] == round(r["rows"] * r["calibrated"])
            assert r["mean_score"] == pytest.approx(sum(s * n[s] for s in inside) / r["rows"])
    assert calibrated_scores(table.limit(0)).count() == 0


def test_reasons_are_the_largest_contributions(spark):
    rows = transactions(150, 60) + transactions(150, 60)[:5]
    broken = [(900, None, *rows[0][2:]), (901, float("inf"), *rows[0][2:])]
    f = form(4, V1=1.5, V2=-0.7, V30=3.0, Amount=0.9)
    got = flag_reasons(spark.createDataFrame(rows + broken, TXN), [f]).collect()
    x = np.array([r[1:30] for r in rows])
    p = chance(x, f)
    w = np.array([f.weights.get(c, 0.0) for c in FEATURES])
    w[-1] /= f.scale
    parts = w * (x - x.mean(axis=0))
    want = []
    for i in np.flatnonzero(p >= 0.5):
        for rank, j in enumerate(np.argsort(-parts[i], kind="stable")[:3], 1):
            want.append((rows[i][0], rank, FEATURES[j], round(parts[i][j], 9) + 0.0, round(p[i], 9)))
    assert sorted((r["id"], r["rank"], r["feature"], round(r["contribution"], 9) + 0.0, round(r["probability"], 9)) for r in got) == sorted(want)
    assert flag_reasons(spark.createDataFrame(rows, TXN).limit(0), [f]).count() == 0
    assert flag_reasons(spark.createDataFrame(rows, TXN), []).count() == 0
