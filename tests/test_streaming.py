"""Streaming scoring: version stamping and model switching between batches.
The registry and transactions here are made up for the test."""

import datetime as dt
import math
import os

from cardwise.streaming.jobs import production_cache, run_transaction_stream
from cardwise.streaming.scoring import FormCache

EV = "event_id long, name string, version long, run_id string, stage string, changed_at timestamp"
TXN = ", ".join(["id long"] + [f"V{i} double" for i in range(1, 29)] + ["Amount double", "Class int"])


def _write_registry(spark, d, events):
    spark.createDataFrame(events, EV).write.mode("overwrite").parquet(os.path.join(d, "model_versions.parquet"))


def _setup(spark, d):
    weights = [("m", 1, "intercept", -1.0), ("m", 1, "V1", 1.0), ("m", 2, "intercept", 1.0), ("m", 2, "V1", -1.0)]
    spark.createDataFrame(weights, "name string, version long, term string, weight double") \
        .write.parquet(os.path.join(d, "model_weights.parquet"))
    spark.createDataFrame([("m", 2, "Amount", 10, 5.0, 2.0)],
                          "name string, version long, column_name string, n long, mean double, scale double") \
        .write.parquet(os.path.join(d, "model_scalers.parquet"))
    t0 = dt.datetime(2026, 10, 1)
    _write_registry(spark, d, [(1, "m", 1, "r1", "None", t0), (2, "m", 1, "r1", "Production", t0)])


def _txns(spark, ids):
    rows = [(i, *[float(i % 3)] + [0.0] * 27, 7.0, 0) for i in ids]
    rows.append((999, *([None] + [0.0] * 27), 1.0, 0))  # incomplete: not scored
    return spark.createDataFrame(rows, TXN)


def test_stream_switches_version_between_runs(spark, tmp_path):
    d = str(tmp_path / "tables")
    os.makedirs(d)
    _setup(spark, d)
    inbox = str(tmp_path / "inbox")
    work = str(tmp_path / "work")
    _txns(spark, range(0, 5)).write.parquet(os.path.join(inbox, "drop-0"))
    first = run_transaction_stream(spark, inbox + "/*", d, work, max_files=1)
    assert {r["version"] for r in first.collect()} == {1}
    # Promote version 2, then deliver more transactions to the same stream.
    t1 = dt.datetime(2026, 11, 1)
    _write_registry(spark, d, [(1, "m", 1, "r1", "None", dt.datetime(2026, 10, 1)),
                               (2, "m", 1, "r1", "Production", dt.datetime(2026, 10, 1)),
                               (3, "m", 2, "r2", "None", t1), (4, "m", 2, "r2", "Production", t1),
                               (5, "m", 1, "r1", "Archived", t1)])
    _txns(spark, range(5, 10)).write.parquet(os.path.join(inbox, "drop-1"))
    out = run_transaction_stream(spark, inbox + "/*", d, work, max_files=1).collect()
    by_id = {r["id"]: r for r in out}
    assert len(out) == 10 and 999 not in by_id
    for i, r in by_id.items():
        x = float(i % 3)
        if i < 5:
            assert r["version"] == 1 and math.isclose(r["probability"], 1 / (1 + math.exp(-(-1.0 + x))))
        else:
            assert r["version"] == 2 and math.isclose(r["probability"], 1 / (1 + math.exp(-(1.0 - x))))
        assert r["label"] == int(r["probability"] >= 0.5)


def test_form_cache_reloads_only_on_change():
    serving = [{"m": 1}, {"m": 1}, {"m": 2}, {"m": 2}]
    loads = []
    cache = FormCache(lambda: serving.pop(0), lambda v: loads.append(dict(v)) or [v])
    for _ in range(4):
        cache.current()
    assert cache.reloads == 2 and loads == [{"m": 1}, {"m": 2}]


def test_production_cache_reads_registry(spark, tmp_path):
    d = str(tmp_path / "tables")
    os.makedirs(d)
    _setup(spark, d)
    forms = production_cache(spark, d).current()
    assert [(f.name, f.version) for f in forms] == [("m", 1)]


def test_each_request_is_answered_or_refused_once(spark):
    """Made-up requests around the first version's start and a switch on one day."""
    import datetime as dt

    from cardwise.operators.scoring import LinearForm
    from cardwise.streaming.scoring import score_as_of

    at = lambda day, hour: dt.datetime(2026, 11, day, hour)
    body = '{"transactions": [{"Amount": 1}]}'
    requests = spark.createDataFrame(
        [(1, at(3, 1), body), (2, at(3, 9), body), (3, at(3, 20), body), (4, at(9, 0), body), (5, at(1, 0), body), (6, at(3, 9), "x")],
        "request_id bigint, received_at timestamp, body string")
    timeline = spark.createDataFrame([(1, at(3, 8), at(3, 20)), (2, at(3, 20), None)],
                                     "version bigint, from_ts timestamp, to_ts timestamp")
    forms = {v: LinearForm("m", v, 0.0, {"Amount": 1.0}, 0.0, 1.0) for v in (1, 2)}
    answered, refused = score_as_of(requests, timeline, forms, "m")
    assert {r["request_id"]: r["model_version"] for r in answered.collect()} == {2: "1", 3: "2", 4: "2"}
    assert sorted((r["request_id"], r["reason"]) for r in refused.collect()) == [(1, "no_model"), (5, "no_model"), (6, "bad_json")]
