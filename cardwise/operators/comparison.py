"""Whether two versions of a model really differ on the same labelled rows, or only by chance.

A resample draws as many rows as there are, with replacement, and evaluates both versions on
it. The rows are not drawn again and again for this. F1 only needs to know how many rows have
which label and predictions. The area under the ROC curve is a mean over pairs of a fraud and
another row, so each row is given its part in the difference: the mean over its pairs. Rows of
nearly equal part are counted together, which leaves a few thousand counts per model at any
size of table, and resamples draw these counts. What this leaves out of the area, how the two
drawn classes act together, shrinks with the number of rows; with only about ten frauds the
interval of the area can be noticeably off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.functions import tasks
from cardwise.functions.ranking import monotone_bucket, running_totals
from cardwise.operators.scoring import LinearForm, score_rivals
from cardwise.schema import LABEL
from cardwise.session import written

RESAMPLES = 10_000
# Ranges per doubling of a row's part in the difference.
RANGES = 16


def _order(scored: DataFrame, version: str) -> DataFrame:
    """Per score of a version: twice the pairs that a fraud there, or another row, adds to the area,
    the latter up to a constant."""
    by_score = scored.groupBy("name", version).agg(F.sum(F.col("fraud") * F.col("rows")).alias("p"),
                                                   F.sum((1 - F.col("fraud")) * F.col("rows")).alias("n"))
    ranked = running_totals(by_score, ["name"], version, ["p", "n"], descending=False, bucket_of=monotone_bucket)
    return ranked.select("name", version, (F.col("n_before") + F.col("n_upto")).alias(f"{version}_fraud"),
                         (-F.col("p_before") - F.col("p_upto")).alias(f"{version}_other"))


def metric_confidence(rows: DataFrame, rivals: list[tuple[LinearForm, LinearForm]], label: str = LABEL,
                      resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """Per name and metric (f1, roc_auc): challenger minus champion on ``rows``, the 2.5 % and 97.5 %
    points of that difference over resamples, and whether the challenger is better, worse or open.

    ``rows`` are complete and labelled 0 or 1. Resamples with one class don't count for roc_auc; if
    the rows have one class, its figures are NULL. Repeated runs give the same result.
    """
    scored = written(score_rivals(rows, rivals, [label]).groupBy(
        "name", (F.col(label) == 1).cast("int").alias("fraud"), "champion", "challenger")
        .agg(F.count(F.lit(1)).alias("rows")), "rivals")
    part = F.when(F.col("fraud") == 1, F.col("challenger_fraud") - F.col("champion_fraud")).otherwise(
        F.col("challenger_other") - F.col("champion_other"))
    size = F.when(F.col("part") == 0, 0).otherwise(1 + F.floor(F.log2(F.abs("part")) * RANGES))
    cells = (scored.join(_order(scored, "champion"), ["name", "champion"]).join(_order(scored, "challenger"), ["name", "challenger"])
             .withColumn("part", part)
             .groupBy("name", "fraud", (F.col("champion") > 0.5).cast("int").alias("champion"),
                      (F.col("challenger") > 0.5).cast("int").alias("challenger"), (F.signum("part") * size).alias("size"))
             # Whole numbers: the same sums in any order.
             .agg(F.sum("rows").alias("rows"), F.sum(F.col("part").cast("decimal(20,0)") * F.col("rows")).cast("double").alias("parts")))
    return cells.groupBy("name").applyInPandas(
        tasks.resampled_differences(resamples, seed),
        "name string, metric string, delta double, lower double, upper double, verdict string")
