"""The staged training run: stop, resume, fingerprints. Transactions and the
registry here are made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from cardwise.plans.training import TrainingRun, tune_by_elimination

TXN = ", ".join(["id long"] + [f"V{i} double" for i in range(1, 29)] + ["Amount double", "Class int"])
EV = "event_id long, name string, version long, run_id string, stage string, changed_at timestamp"


def _raw(spark, n=400):
    rng = random.Random(11)
    rows = []
    for i in range(n):
        y = 1 if rng.random() < 0.25 else 0
        rows.append((i, *[rng.gauss(1.5 * y if j < 4 else 0.0, 1) for j in range(28)], abs(rng.gauss(80, 30)), y))
    return spark.createDataFrame(rows, TXN)


def _registry(spark):
    t = dt.datetime(2026, 10, 1)
    versions = spark.createDataFrame([(1, "m", 1, "r1", "None", t), (2, "m", 1, "r1", "Production", t)], EV)
    metrics = spark.createDataFrame([("r1", "f1", 0.5, 0, t)],
                                    "run_id string, key string, value double, step long, logged_at timestamp")
    return versions, metrics


def _run(spark, work, **kw):
    return TrainingRun(spark, work, "m", families=["logistic_regression"], n_trials=1, **kw)


def test_resume_skips_finished_stages_and_matches(spark, tmp_path):
    raw = _raw(spark)
    versions, metrics = _registry(spark)
    whole = _run(spark, str(tmp_path / "whole"))
    want = whole.run(raw, versions, metrics).first()
    assert want["reason_code"] in ("beats", "did_not_beat") and want["incumbent_version"] == 1
    if want["promoted"]:
        assert want["new_version"] == 2

    work = str(tmp_path / "resumed")
    first = _run(spark, work)
    assert first.run(raw, versions, metrics, stop_after="tune") is None
    assert first.ran == ["ingest", "preprocess", "tune"]
    second = _run(spark, work)
    got = second.run(raw, versions, metrics).first()
    assert second.skipped == ["ingest", "preprocess", "tune"] and second.ran == ["train", "register"]
    for k in ["candidate_family", "candidate_metric", "incumbent_version", "promoted", "new_version", "reason_code"]:
        assert got[k] == want[k]
    # A finished run is not repeated: nothing runs, events are not written twice.
    third = _run(spark, work)
    third.run(raw, versions, metrics)
    assert third.ran == []
    events = spark.read.parquet(f"{work}/register/events")
    assert events.count() == (3 if want["promoted"] else 0)
    # A changed parameter reruns its stage and every later one.
    fourth = _run(spark, work, test_size=0.25)
    fourth.run(raw, versions, metrics)
    assert fourth.skipped == ["ingest"] and fourth.ran == ["preprocess", "tune", "train", "register"]


def test_invalid_raw_input_stops_at_ingest(spark, tmp_path):
    raw = _raw(spark, 50).withColumn("Class", F.when(F.col("id") == 3, F.lit(7)).otherwise(F.col("Class")))
    versions, metrics = _registry(spark)
    run = _run(spark, str(tmp_path / "bad"))
    try:
        run.run(raw, versions, metrics)
    except ValueError as e:
        assert "labels other than 0 and 1 found - 7" in str(e)
        assert run.ran == []
        return
    raise AssertionError("an invalid table must stop the run")
