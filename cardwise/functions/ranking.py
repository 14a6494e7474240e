"""Running totals over distinct values without a single-task window.

A running sum ordered by value over a whole group sends the group to one task.
Instead the distinct values are cut into buckets by a fixed monotone function of
the value; bucket totals (a small table) give each bucket's offset, and the
running sum only runs inside one (group, bucket). The result equals the plain
window over the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per unit of the monotone transform; bounds the rows a single window
# task sees to about (group size) / (number of occupied buckets).
DEFAULT_RESOLUTION = 64


def monotone_bucket(value: Column, resolution: int = DEFAULT_RESOLUTION,
                    kind: str = "probability") -> Column:
    """A bucket number that never decreases as the value grows.

    ``probability`` spreads (0, 1) on the logit scale so that scores crowded
    near 0 or 1 still fall into many buckets; values at or beyond the ends share
    an end bucket. ``signed_log`` spreads any real line value on sign·log1p|x|.
    NaN sorts above every number, as in Spark, and gets the top bucket.
    """
    if kind == "probability":
        inner = F.floor(F.log(value / (F.lit(1.0) - value)) * resolution)
        b = (F.when(F.isnan(value), F.lit(10_000_001))
              .when(value <= 0, F.lit(-10_000_000))
              .when(value >= 1, F.lit(10_000_000))
              .otherwise(inner))
    else:
        inner = F.floor(F.signum(value) * F.log1p(F.abs(value)) * resolution)
        b = (F.when(F.isnan(value), F.lit(10_000_001))
              .when(F.abs(value) > F.lit(1e300), F.signum(value) * F.lit(10_000_000))
              .otherwise(inner))
    return b.cast("bigint")


def running_totals(distinct: DataFrame, group_cols: list[str], value: str,
                   weights: list[str], descending: bool, bucket_of, rows: DataFrame | None = None,
                   row_weights: dict | None = None) -> DataFrame:
    """Add ``<w>_before`` and ``<w>_upto`` running sums of each weight column.

    ``distinct`` holds one row per (group, value); ``bucket_of(col)`` maps a
    value column to its bucket. ``_upto`` includes the row's own value;
    ``_before`` excludes it. Order is by value, descending or not.

    When the raw ``rows`` are given (with ``row_weights``: weight name → row
    expression), bucket totals are aggregated from them directly: each task
    collapses its rows to (group, bucket) sums before the shuffle, which is
    smaller than reading back the distinct table.
    """
    g = list(group_cols)
    d = distinct.withColumn("_b", bucket_of(F.col(value)))
    if rows is not None:
        totals = rows.groupBy(*g, bucket_of(F.col(value)).alias("_b")).agg(
            *[F.sum(expr).alias(f"_t_{w}") for w, expr in row_weights.items()])
    else:
        totals = d.groupBy(*g, "_b").agg(*[F.sum(w).alias(f"_t_{w}") for w in weights])
    border = F.col("_b").desc() if descending else F.col("_b").asc()
    wb = Window.partitionBy(*g).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*g, "_b", *[F.coalesce(F.sum(f"_t_{w}").over(wb), F.lit(0)).alias(f"_o_{w}")
                                        for w in weights])
    vorder = F.col(value).desc() if descending else F.col(value).asc()
    wv = Window.partitionBy(*g, "_b").orderBy(vorder).rowsBetween(Window.unboundedPreceding, 0)
    out = d.join(offsets, on=g + ["_b"], how="inner")
    for w in weights:
        out = out.withColumn(f"{w}_upto", F.col(f"_o_{w}") + F.sum(w).over(wv))
        out = out.withColumn(f"{w}_before", F.col(f"{w}_upto") - F.col(w))
    return out.drop("_b", *[f"_o_{w}" for w in weights])
