"""Exact seeded splits: sizes, ratios, stability and the plain-window oracle."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardwise.functions.columns import portable_hash
from cardwise.operators import sampling
from cardwise.operators.scaling import scaler_apply, scaler_fit, scaler_values
from cardwise.plans import preprocess
from tests.test_training_run import _raw


def _rows(spark, n=5000, pos_every=7):
    return spark.range(n).select(F.col("id"), (F.col("id") % pos_every == 0).cast("int").alias("Class"),
                                 (F.col("id") * 1.5).alias("Amount"))


def test_stratified_sizes_and_quota_rule(spark):
    df = _rows(spark)
    out = sampling.stratified_split(df)
    counts = {(r["Class"], r["split"]): r["c"] for r in
              out.groupBy("Class", "split").agg(F.count("*").alias("c")).collect()}
    n = 5000
    n_c = {1: len(range(0, n, 7)), 0: n - len(range(0, n, 7))}
    n_train = n - math.ceil(0.2 * n)
    quotas = sampling.largest_remainder(n, n_c, target=n_train)
    for c in (0, 1):
        assert counts[(c, "train")] == quotas[c]
        assert counts[(c, "train")] + counts[(c, "test")] == n_c[c]


def test_split_equals_plain_window_and_ignores_partitioning(spark):
    df = _rows(spark, 3000)
    a = sampling.stratified_split(df)
    b = sampling.stratified_split(df.repartition(13))
    assert sorted(a.select("id", "split").collect()) == sorted(b.select("id", "split").collect())
    # Oracle: a window over each whole class.
    n_c = {r["Class"]: r["c"] for r in df.groupBy("Class").agg(F.count("*").alias("c")).collect()}
    quotas = sampling.largest_remainder(3000, n_c, target=3000 - math.ceil(0.2 * 3000))
    w = Window.partitionBy("Class").orderBy(portable_hash("42:test", F.col("id")), "id")
    q = F.create_map(*[x for c, v in quotas.items() for x in (F.lit(c), F.lit(v))])
    want = df.withColumn("rn", F.row_number().over(w)).select(
        "id", F.when(F.col("rn") <= q[F.col("Class")], "train").otherwise("test").alias("split"))
    assert sorted(a.select("id", "split").collect()) == sorted(want.collect())


def test_random_split_and_subsample_thresholds(spark):
    df = _rows(spark, 1001)
    r = sampling.random_split(df)
    assert r.where(F.col("split") == "train").count() == 1001 - math.ceil(0.2 * 1001)
    small = sampling.tuning_subsample(_rows(spark, 5000))
    assert small.count() == 5000
    big = sampling.tuning_subsample(_rows(spark, 6000))
    assert big.count() == math.floor(0.2 * 6000)
    h = sampling.validation_holdout(big)
    assert h.where(F.col("part") == "validation").count() == math.ceil(0.25 * 1200)


def test_tiny_class_fails(spark):
    df = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "id long, Class int")
    try:
        sampling.stratified_split(df)
    except sampling.SplitError:
        return
    raise AssertionError("a class with one row must fail")


def test_population_scaler(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "Amount double")
    s = scaler_fit(df).first()
    assert abs(s["scale"] - 1.118034) < 1e-6
    const = scaler_fit(spark.createDataFrame([(5.0,), (5.0,)], "Amount double")).first()
    assert const["scale"] == 1.0
    scaled = scaler_apply(df, scaler_values(scaler_fit(df)))
    assert abs(sum(r["Amount"] for r in scaled.collect())) < 1e-9


def test_tables_without_a_key_split_the_same_way_each_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sampling, "SHARE", 100)
    rows = _raw(spark, 200).drop("id")
    copied = rows.unionByName(rows.limit(3).crossJoin(spark.range(350)).drop("id"))
    copied.write.parquet(str(tmp_path / "in"))
    found = []
    for n in (1, 7):
        table, sizes = preprocess.preprocess_split_write(spark.read.parquet(str(tmp_path / "in")).repartition(n), str(tmp_path / str(n)))
        assert table.columns == [*rows.columns, "split"]
        assert sizes == {"train": 1000, "test": 250}
        found.append(sorted((r.split, r.V1, r.V2, r.Class) for r in table.collect()))
        (mean, scale), back = scaler_values(preprocess.read_scaler(spark, str(tmp_path / str(n)))), table.collect()
        assert sum(r.Amount * scale + mean for r in back) / 1250 == pytest.approx(copied.agg(F.avg("Amount")).first()[0])
    assert found[0] == found[1]
    assert sorted(r[1:] for r in found[0]) == sorted((r.V1, r.V2, r.Class) for r in copied.collect())
    assert preprocess.split_read(spark, str(tmp_path / "7"), "test").columns == ["split", "features", "label"]
