"""Spreading small inputs over the available cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer
    partitions than that, before CPU-heavy work (grid expansions, model fits).

    A large input already has at least that many partitions and is returned
    as it is, so no shuffle is added where it would not pay.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
