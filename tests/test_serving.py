"""Publishing a trained model and scoring with it; evaluation by time; reading CSV files.
All inputs are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from cardwise.operators.registry import production_versions, registry_state
from cardwise.plans.walk_forward import walk_forward
from cardwise.sources.tables import table_path
from tests.test_training_run import EV, _raw

NOW = dt.datetime(2026, 10, 1)


def _tables(spark, folder):
    """A registry with version 1 of model m in Production, a linear form that always says 0.5."""
    tables = {
        "model_versions": ([(1, "m", 1, "r1", "Production", NOW)], EV),
        "model_weights": ([("m", 1, "intercept", 0.0)], "name string, version long, term string, weight double"),
        "model_scalers": ([("m", 1, "Amount", 9, 1.0, 2.0)],
                          "name string, version long, column_name string, n long, mean double, scale double"),
        "runs": ([("r1", "0", "lightgbm_final", None, "FINISHED", "active", NOW, NOW)],
                 "run_id string, experiment_id string, run_name string, parent_run_id string, status string, "
                 "lifecycle_stage string, started_at timestamp, ended_at timestamp"),
        "run_metrics": ([("r1", "f1", 0.9999, 0, NOW)],
                        "run_id string, key string, value double, step long, logged_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(table_path(folder, name))
    return folder


def test_later_months_change_no_earlier_result(spark):
    raw = _raw(spark).withColumn("month", F.add_months(F.lit(dt.date(2026, 10, 1)), (F.col("id") % 3).cast("int")))
    whole = {r.month: r for r in walk_forward(raw).collect()}
    cut = {r.month: r for r in walk_forward(raw.where("month < '2026-12-01'")).collect()}
    assert sorted(whole) == [dt.date(2026, 11, 1), dt.date(2026, 12, 1)] and list(cut) == [dt.date(2026, 11, 1)]
    assert cut[dt.date(2026, 11, 1)] == pytest.approx(whole[dt.date(2026, 11, 1)])
    assert whole[dt.date(2026, 12, 1)].train_rows == raw.where("month < '2026-12-01'").count()
    assert walk_forward(raw.where("Class = 0")).count() == 0


def _csv(folder, name, columns, rows):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(",".join(x) for x in [columns, *rows]), encoding="utf-8")
