"""Evaluation by time: each month is predicted by a model of all earlier months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.operators import models
from cardwise.operators.metrics import metric_bundle
from cardwise.operators.scaling import scaler_apply, scaler_fit, scaler_values
from cardwise.schema import KEY, LABEL

RESULT_SCHEMA = ("month date, train_rows bigint, test_rows bigint, train_fraud_rate double, test_fraud_rate double, "
                 "precision double, recall double, f1 double, roc_auc double, avg_precision double")


def walk_forward(rows: DataFrame, c: float = 1.0) -> DataFrame:
    """One row per month that has earlier rows of both classes.

    ``rows`` has the features, the label and ``month``. Each month's logistic regression
    and amount scaler are fitted on the earlier months only, so later rows change
    nothing. ``rows`` is read once per month and should be a written table.
    """
    sizes = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("frauds")).orderBy("month").collect()
    out, n, frauds = [], 0, 0
    for of in sizes:
        if 0 < frauds < n:
            train = rows.where(F.col("month") < F.lit(of["month"]))
            scaler = scaler_values(scaler_fit(train))
            fitted = models.fit("logistic_regression", scaler_apply(train, scaler), {"C": c}, n_rows=n)
            test = scaler_apply(rows.where(F.col("month") == F.lit(of["month"])), scaler)
            scored = fitted.score(test, keep=[KEY, LABEL]).withColumnsRenamed({LABEL: "label", "probability": "score"})
            m = metric_bundle(scored, []).first()
            out.append((of["month"], n, of["n"], frauds / n, of["frauds"] / of["n"],
                        *[m[k] for k in ("precision", "recall", "f1", "roc_auc", "avg_precision")]))
        n, frauds = n + of["n"], frauds + of["frauds"]
    return rows.sparkSession.createDataFrame(out, RESULT_SCHEMA)
