"""Fraud probabilities from the scores of any number of models, by isotonic regression.

Sorted by score, neighbouring ranges are pooled until the share of frauds rises from each range
to the next. Pooling parts of the order first and then what is left of them gives the same
ranges, so every task pools its own part of a model's scores, and only the few ranges that
remain come together in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.functions import tasks
from cardwise.functions.columns import is_missing


def calibrated_scores(pred: DataFrame, group: str = "run_id", label: str = "label", score: str = "score") -> DataFrame:
    """Per group, the ranges of scores that share a fraud probability: ``score_from``, ``score_to``,
    ``rows``, ``frauds``, ``calibrated`` and ``mean_score``.

    Of all functions that never fall with the score, these probabilities are nearest to the labels
    by squared differences. Rows without a label or score don't count; a label other than 1 is no fraud.
    """
    s = F.col(score).cast("double")
    scores = pred.where(F.col(label).isNotNull() & ~is_missing(s)).groupBy(F.col(group).alias("model"), s.alias("low")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("frauds"))
    ranges = scores.select("model", "low", F.col("low").alias("high"), "rows", "frauds", (F.col("low") * F.col("rows")).alias("total"))

    def pooled(parts: DataFrame) -> DataFrame:
        return parts.sortWithinPartitions("model", "low").mapInPandas(tasks.pool_ranges, ranges.schema)

    found = pooled(pooled(ranges.repartitionByRange("model", "low")).repartition("model"))
    return found.select(F.col("model").alias(group), F.col("low").alias("score_from"), F.col("high").alias("score_to"), "rows", "frauds",
                         (F.col("frauds") / F.col("rows")).alias("calibrated"), (F.col("total") / F.col("rows")).alias("mean_score"))
