"""Registry timelines, promotion decisions, correlations and density bounds.
Registry events and transactions here are made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwise.operators import profile, registry

EV = "event_id long, name string, version long, run_id string, stage string, changed_at timestamp"


def _t(h):
    return dt.datetime(2026, 10, 1) + dt.timedelta(hours=h)


def _events():
    return [
        (1, "m", 1, "r1", "None", _t(0)), (2, "m", 1, "r1", "Production", _t(1)),
        (3, "m", 2, "r2", "None", _t(5)), (4, "m", 2, "r2", "Production", _t(6)),
        (5, "m", 1, "r1", "Archived", _t(6)),
        (6, "m", 2, "r2", "Archived", _t(9)), (7, "m", 1, "r1", "Production", _t(9)),  # rollback
        (8, "m", 1, "r1", "Production", _t(9)),                                        # recorded twice
        (9, "m", 2, "r2", "Production", _t(12)), (10, "m", 1, "r1", "Archived", _t(12)),
        (11, "n", 1, "q1", "None", _t(2)), (12, "n", 1, "q1", "Staging", _t(3)),
    ]


def _serving_at(events, name, t):
    stage = {}
    for e in sorted(events, key=lambda e: (e[5], e[0])):
        if e[1] == name and e[5] <= t:
            stage[e[2]] = e[4]
    prod = [v for v, s in stage.items() if s == "Production"]
    return max(prod) if prod else None


def test_production_as_of_matches_brute_force(spark):
    ev = _events()
    out = registry.production_as_of(spark.createDataFrame(ev, EV)).collect()
    for h in [x * 0.5 for x in range(0, 30)]:
        t = _t(h)
        want = _serving_at(ev, "m", t)
        got = [r["version"] for r in out if r["name"] == "m" and r["from_ts"] <= t
               and (r["to_ts"] is None or t < r["to_ts"])]
        assert got == ([want] if want is not None else [])
    assert not [r for r in out if r["name"] == "n"]


def test_stage_history_merges_repeats(spark):
    rows = registry.stage_history(spark.createDataFrame(_events(), EV)).where(
        (F.col("name") == "m") & (F.col("version") == 1)).orderBy("from_ts").collect()
    assert [r["stage"] for r in rows] == ["None", "Production", "Archived", "Production", "Archived"]
    assert rows[-1]["to_ts"] is None


@pytest.mark.parametrize("cand,inc,delta,promoted,reason", [
    (0.12, None, 0.3, True, "no_production"), (0.0, None, 0.0, True, "no_production"),
    (0.625, 0.5, 0.125, True, "beats"), (0.625, 0.5, 0.25, False, "did_not_beat"),
    (0.375, 0.375, 0.0, True, "beats"), (0.374, 0.375, 0.0, False, "did_not_beat"),
    (0.9, 0.2, 0.5, True, "beats"), (0.2, 0.9, 0.0, False, "did_not_beat"),
])
def test_promotion_decision_table(spark, cand, inc, delta, promoted, reason):
    best = spark.createDataFrame([("e1", "m", "r9", "xgboost", cand)],
                                 "execution_id string, registered_model string, run_id string, family string, value double")
    execs = spark.createDataFrame([("e1", "m", _t(0))], "execution_id string, registered_model string, started_at timestamp")
    lookup = spark.createDataFrame([("m", 1 if inc is not None else None, "r1", inc)],
                                   "name string, version long, run_id string, metric_value double")
    r = registry.promotion_gate(best, execs, lookup, "f1", delta).first()
    assert r["promoted"] == promoted and r["reason_code"] == reason


def _txns(spark, n=400):
    rng = random.Random(3)
    rows = []
    for i in range(n):
        y = 1 if rng.random() < 0.2 else 0
        v = [rng.gauss(y * (1 if j % 2 else -1), 1) for j in range(28)]
        amt = abs(rng.gauss(100 + 50 * y, 40))
        if i % 50 == 0:
            v[2] = float("nan")
        if i % 70 == 0:
            v[5] = None
        rows.append((i, *v, amt, y))
    cols = ", ".join(["id long"] + [f"V{j} double" for j in range(1, 29)] + ["Amount double", "Class int"])
    return spark.createDataFrame(rows, cols), rows


def test_correlation_matches_numpy_pairwise(spark):
    df, rows = _txns(spark)
    df = df.withColumn("V28", F.lit(2.0))  # constant column
    got = {(r["col_a"], r["col_b"]): r["r"] for r in profile.correlation_matrix(df).collect()}
    assert len(got) == 31 * 31
    assert got[("V28", "V1")] is None and got[("V28", "V28")] is None
    a = np.array([[np.nan if x is None else x for x in (r[0], r[3], r[6], r[29])] for r in rows], dtype=float)
    names = ["id", "V3", "V6", "Amount"]
    for i in range(4):
        for j in range(4):
            m = ~np.isnan(a[:, i]) & ~np.isnan(a[:, j])
            want = np.corrcoef(a[m, i], a[m, j])[0, 1]
            assert got[(names[i], names[j])] == pytest.approx(want, abs=1e-9)


def test_binned_density_within_one_percent(spark):
    df, _ = _txns(spark, 1500)
    feats = ["V1", "V2"]
    exact = {(r["feature"], r["class"], r["point"]): r["density"] for r in profile.class_density(df, feats).collect()}
    binned = {(r["feature"], r["class"], r["point"]): r["density"]
              for r in profile.class_density_binned(df, feats).collect()}
    assert exact.keys() == binned.keys() and len(exact) == 2 * 2 * 200
    for f in feats:
        for c in (0, 1):
            peak = max(v for k, v in exact.items() if k[0] == f and k[1] == c)
            for p in range(200):
                assert abs(exact[(f, c, p)] - binned[(f, c, p)]) <= 0.01 * peak
    # The curve integrates to about 1.
    xs = {r["point"]: r["x"] for r in profile.class_density(df, ["V1"]).where("class = 0").collect()}
    step = xs[1] - xs[0]
    assert sum(exact[("V1", 0, p)] for p in range(200)) * step == pytest.approx(1.0, abs=0.02)


def test_box_stats_exact_and_approx(spark):
    df, rows = _txns(spark, 2000)
    exact = {r["class"]: r for r in profile.amount_box_stats(df).collect()}
    approx = {r["class"]: r for r in profile.amount_box_stats_approx(df).collect()}
    for c in (0, 1):
        a = np.sort(np.array([r[29] for r in rows if r[30] == c]))
        n = len(a)
        assert exact[c]["n"] == n == approx[c]["n"]
        for name, p in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
            assert exact[c][name] == pytest.approx(np.quantile(a, p), abs=1e-9)
            lo = max(0, math.floor(p * (n - 1) - 0.001 * n))
            hi = min(n - 1, math.ceil(p * (n - 1) + 0.001 * n))
            assert a[lo] <= approx[c][name] <= a[hi]


def test_column_constant_over_shared_rows_has_no_correlation(spark):
    from cardwise.operators.profile import correlation_matrix
    rows = [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (7.3, None)]
    got = correlation_matrix(spark.createDataFrame(rows, "V1 double, V2 double"), ["V1", "V2"])
    assert {(r["col_a"], r["col_b"]): r["r"] for r in got.collect()} == {
        ("V1", "V1"): 1.0, ("V2", "V2"): 1.0, ("V1", "V2"): None, ("V2", "V1"): None}
