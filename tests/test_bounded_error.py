"""Bounded-error variants against their exact counterparts on the data tables."""

import math
import os

import duckdb
import pytest

from cardwise.plans import reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_binned_ranking_metrics(spark, data_dir, folder):
    d = os.path.join(data_dir, folder)
    exact_auc = {r["run_id"]: r for r in reports.run_roc_auc(spark, d).collect()}
    exact_ap = {r["run_id"]: r for r in reports.run_average_precision(spark, d).collect()}
    for r in reports.run_roc_auc_binned(spark, d).collect():
        e = exact_auc[r["run_id"]]
        assert (r["positives"], r["negatives"]) == (e["positives"], e["negatives"])
        assert (r["roc_auc"] is None) == (e["roc_auc"] is None)
        if e["roc_auc"] is not None:
            assert abs(r["roc_auc"] - e["roc_auc"]) <= 0.002
    for r in reports.run_average_precision_binned(spark, d).collect():
        e = exact_ap[r["run_id"]]
        assert r["positives"] == e["positives"]
        assert abs(r["average_precision"] - e["average_precision"]) <= 0.005
        if e["positives"] == 0:
            assert r["average_precision"] == 0.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_quartiles_within_rank_bounds(spark, data_dir, folder):
    d = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for r in reports.amount_boxes_approx(spark, d).collect():
        vals = [v for (v,) in con.execute(
            f"SELECT Amount FROM '{d}/card_txns.parquet' WHERE Class = {r['class']} AND Amount IS NOT NULL "
            f"AND (isfinite(Amount) OR isinf(Amount)) ORDER BY Amount").fetchall()]
        n = len(vals)
        assert r["n"] == n
        for name, p in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
            lo = max(0, math.floor(p * (n - 1) - 0.001 * n))
            hi = min(n - 1, math.ceil(p * (n - 1) + 0.001 * n))
            assert vals[lo] <= r[name] <= vals[hi]
        iqr = r["q3"] - r["q1"]
        inside = [v for v in vals if r["q1"] - 1.5 * iqr <= v <= r["q3"] + 1.5 * iqr]
        assert r["lower_whisker"] == min(inside) and r["upper_whisker"] == max(inside)
        assert r["outliers"] == sum(1 for v in vals if v < r["lower_whisker"] or v > r["upper_whisker"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_binned_density_within_one_percent_of_peak(spark, data_dir, folder):
    d = os.path.join(data_dir, folder)
    exact = {(r["feature"], r["class"], r["point"]): r for r in reports.class_densities(spark, d).collect()}
    binned = {(r["feature"], r["class"], r["point"]): r for r in reports.class_densities_binned(spark, d).collect()}
    assert exact.keys() == binned.keys()
    peaks = {}
    for (f, c, _), r in exact.items():
        peaks[(f, c)] = max(peaks.get((f, c), 0.0), r["density"])
    for k, r in exact.items():
        assert binned[k]["x"] == pytest.approx(r["x"], abs=1e-12)
        assert abs(binned[k]["density"] - r["density"]) <= 0.01 * peaks[k[:2]]
