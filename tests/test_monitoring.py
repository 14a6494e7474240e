"""Models and their inputs over time, against plain loops. Small tables are made up for the tests."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwise.functions.small import measured
from cardwise.operators.scoring import complete_rows
from cardwise.plans import reports
from cardwise.sources.tables import read_table

EVENTS = "event_id long, name string, version long, run_id string, stage string, changed_at timestamp"


def _day(n):
    return dt.datetime(2026, 10, n)


def test_served_version_of_every_transaction(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    spans = reports.serving_timeline(spark, d).collect()
    usable = {(r.name, r.version) for r in read_table(spark, d, "model_weights").select("name", "version").distinct().collect()}
    names = {r.name for r in read_table(spark, d, "model_versions").collect()}
    txns = read_table(spark, d, "card_txns")
    rows = (txns.where(complete_rows(txns) & F.col("Class").isin(0, 1)).join(read_table(spark, d, "txn_times"), "id")
            .select("occurred_at").collect())
    want = {}
    for row in rows:
        for name in names:
            served = [s.version for s in spans if s.name == name and s.from_ts <= row.occurred_at
                      and (s.to_ts is None or row.occurred_at < s.to_ts) and (name, s.version) in usable]
            counts = want.setdefault((name, row.occurred_at.date().replace(day=1)), [0, 0, set()])
            counts[0 if served else 1] += 1
            counts[2].update(served)
    got = {(r.name, r.month): [r.served, r.unserved, r.versions] for r in reports.production_performance(spark, d).collect()}
    assert got == {k: [a, b, len(c)] for k, (a, b, c) in want.items()}


def test_version_drift_covers_what_batch_scoring_covers(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    days = reports.version_drift(spark, d).groupBy("name", "version").agg(F.sum("transactions").alias("n"))
    scored = reports.production_batch_score(spark, d).groupBy("name", "version").agg(F.count("*").alias("n"))
    assert scored.count() > 0 and scored.exceptAll(days).count() == 0


def test_tables_over_the_limit_join_by_a_shuffle(spark):
    table = spark.range(10).select("id", (F.col("id") * 2).alias("x"))
    small, large = measured(table, 10), measured(table, 9)
    assert "broadcast" in small._jdf.queryExecution().logical().toString().lower()
    assert large is table and sorted(small.collect()) == sorted(table.collect())


@pytest.mark.parametrize("query", [reports.amount_boxes, reports.class_densities])
def test_rows_are_not_shuffled_by_class(spark, data_dir, query):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = query(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan
