"""Preprocess job and the reader of its output.

The job re-validates the snapshot, splits it, fits the scaler on training rows
only, scales both sides and writes one table partitioned by ``split`` plus the
scaler beside it. Readers of one side touch only that partition.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators.sampling import numbered_copies, stratified_split
from cardwise.operators.scaling import scaler_apply, scaler_fit, scaler_values
from cardwise.operators.validate import assert_valid, validation_report
from cardwise.schema import FEATURES, KEY, LABEL
from cardwise.session import written

SPLIT_DIR = "split"
SCALER_DIR = "scaler"
# Names rows of tables without an id while they are split.
ROW_KEY = "_row"


def preprocess_split_write(snapshot: DataFrame, out_dir: str, test_size: float = 0.2,
                           seed: int = 42) -> tuple[DataFrame, dict]:
    """Returns (the written table, {'train': n, 'test': n}).

    Without an id column, rows are split by their content; the written table has no id either.
    """
    assert_valid(validation_report(snapshot))
    spark = snapshot.sparkSession
    if KEY in snapshot.columns:
        split = stratified_split(snapshot, test_size=test_size, seed=seed)
    else:
        rows = snapshot.select(*FEATURES, F.col(LABEL).cast("int").alias(LABEL))
        # The split reads its keys several times.
        split = stratified_split(written(numbered_copies(rows, ROW_KEY), "numbered-rows"), test_size=test_size, seed=seed, key=ROW_KEY)
    scaler = scaler_fit(split.where(F.col("split") == "train"))
    scaler.write.mode("overwrite").parquet(os.path.join(out_dir, SCALER_DIR))
    values = scaler_values(spark.read.parquet(os.path.join(out_dir, SCALER_DIR)))
    scaled = scaler_apply(split, values)
    cols = [c for c in [KEY] if c in snapshot.columns] + FEATURES + [F.col(LABEL).cast("int").alias(LABEL), "split"]
    scaled.select(*cols).write.mode("overwrite").partitionBy("split").parquet(os.path.join(out_dir, SPLIT_DIR))
    table = read_split_table(spark, out_dir)
    counts = {r["split"]: r["c"] for r in table.groupBy("split").agg(F.count(F.lit(1)).alias("c")).collect()}
    return table, {"train": counts.get("train", 0), "test": counts.get("test", 0)}


def read_split_table(spark: SparkSession, out_dir: str) -> DataFrame:
    t = spark.read.parquet(os.path.join(out_dir, SPLIT_DIR))
    return t.select(*[c for c in [KEY] if c in t.columns], *FEATURES, LABEL, "split")


def read_scaler(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, SCALER_DIR))


def split_side(spark: SparkSession, out_dir: str, side: str) -> DataFrame:
    """Rows of one side; the filter prunes to that partition folder."""
    return read_split_table(spark, out_dir).where(F.col("split") == side)


def split_read(spark: SparkSession, out_dir: str, side: str) -> DataFrame:
    """id if there is one, split, the 29 features as an array and the integer label."""
    t = split_side(spark, out_dir, side)
    return t.select(*[c for c in [KEY] if c in t.columns], "split", F.array(*[F.col(c) for c in FEATURES]).alias("features"),
                    F.col(LABEL).cast("int").alias("label"))
