"""The amount scaler: mean and population standard deviation from training
rows only, applied as plain column arithmetic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.schema import AMOUNT


def scaler_fit(train: DataFrame, column: str = AMOUNT) -> DataFrame:
    """One row: column_name, n, mean, scale (population sd; 0 becomes 1.0)."""
    return train.agg(F.count(F.lit(1)).alias("n"), F.avg(column).alias("mean"),
                     F.stddev_pop(column).alias("sd")).select(
        F.lit(column).alias("column_name"), F.col("n").cast("bigint").alias("n"), "mean",
        F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd")).alias("scale"))


def scaler_apply(df: DataFrame, scaler: DataFrame | tuple[float, float] | None,
                 column: str = AMOUNT) -> DataFrame:
    """(x − mean) / scale on ``column``; unchanged without the column or a scaler.

    The fitted scaler is two numbers of model state; they are read once and
    applied as literals, so the projection stays inside generated code.
    """
    if scaler is None or column not in df.columns:
        return df
    values = scaler if isinstance(scaler, tuple) else scaler_values(scaler, column)
    if values is None:
        return df
    mean, scale = values
    return df.withColumn(column, (F.col(column) - F.lit(mean)) / F.lit(scale))


def scaler_values(scaler: DataFrame, column: str = AMOUNT) -> tuple[float, float] | None:
    """(mean, scale) of a fitted one-row scaler, read on the driver."""
    r = scaler.where(F.col("column_name") == column).first()
    return None if r is None else (float(r["mean"]), float(r["scale"]))
