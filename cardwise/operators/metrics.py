"""Evaluation metrics of scored rows, for any number of models in one job.

Every function takes a predictions table and grouping columns (a run, a model
version, a trial), so a whole run history is evaluated in one pass.

Exact ranking metrics group rows by distinct score first (partial aggregation
on every task), then take running sums with the bucketed scheme of
``cardwise.functions.ranking``: no global sort and no single-task window even
when one run holds a third of the rows. The binned variants rank ranges of
scores instead, narrow enough to bound the error for any scores.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.functions.columns import is_missing, safe_ratio
from cardwise.functions.ranking import monotone_bucket, running_totals
from cardwise.functions.small import measured
from cardwise.session import written

# The binned metrics start from this many score ranges per unit of logit, and split a
# range further while it holds more than one in RANGES of its group's positives.
BINNED_RESOLUTION = 8192
RANGES = 8192
SPLIT = 256


def prepare(pred: DataFrame, group_cols: list[str], label: str = "label",
            prediction: str = "prediction", score: str | None = "score") -> DataFrame:
    """Labelled rows as (group, pos, called, s): label 1 is positive, prediction 1
    a positive call, and the hard prediction stands in for a missing score."""
    pos = (F.col(label) == 1).cast("int")
    called = F.coalesce((F.col(prediction) == 1).cast("int"), F.lit(0))
    s = F.col(prediction).cast("double")
    if score is not None and score in pred.columns:
        s = F.coalesce(F.col(score).cast("double"), s)
    return (pred.where(F.col(label).isNotNull())
                .select(*group_cols, pos.alias("pos"), called.alias("called"), s.alias("s")))


def _score_groups(prepared: DataFrame, group_cols: list[str]) -> DataFrame:
    """One row per (group, distinct score) with positive/negative counts and the
    confusion counts of the hard predictions inside it."""
    return prepared.groupBy(*group_cols, "s").agg(
        F.sum("pos").alias("p"),
        F.sum(1 - F.col("pos")).alias("n"),
        F.sum(F.col("pos") * F.col("called")).alias("tp"),
        F.sum((1 - F.col("pos")) * F.col("called")).alias("fp"))


def _score_ranges(x: DataFrame, g: list[str]) -> DataFrame:
    """``_score_groups`` for ranges of scores, each under its highest score.

    A range with different scores holds at most a share e = 1/``RANGES`` of its group's
    positives. Taking its rows as tied then moves the area under the curve by e/2 at most,
    and average precision by about 2e·ln(1/e) = 0.002. Ranges above that share are split
    evenly between their lowest and highest score, by magnitude where these are far apart.
    Both leave the range each time, so this ends for any scores, mostly within three rounds.
    After the first, only rows of ranges to be split are grouped again.
    """
    def scale(score: str) -> Column:
        sizes = F.abs("low"), F.abs("high")
        by_size = F.signum(score) * F.log2(F.greatest(F.abs(score), F.lit(5e-324)))
        return F.when(F.greatest(*sizes) > 2 * F.least(*sizes), by_size).otherwise(F.col(score))

    rows = x.withColumn("range", F.array(monotone_bucket(F.col("s"), BINNED_RESOLUTION)))
    positives, done = None, []
    while True:
        ranges = written(rows.groupBy(*g, "range").agg(
            F.max("s").alias("s"), F.min("s").alias("low"),
            F.sum("pos").alias("p"),
            F.sum(1 - F.col("pos")).alias("n"),
            F.sum(F.col("pos") * F.col("called")).alias("tp"),
            F.sum((1 - F.col("pos")) * F.col("called")).alias("fp")), "score-ranges")
        if positives is None:
            positives = measured(ranges.groupBy(*g).agg(F.sum("p").alias("positives")))
        wide = measured(ranges.join(positives, g).where((F.col("low") < F.col("s")) & (F.col("p") * RANGES > F.col("positives")))
                        .select(*g, "range", "low", F.col("s").alias("high"),
                                # Few rows are told apart at once.
                                F.when(F.col("p") + F.col("n") <= SPLIT, float(1 << 40)).otherwise(float(SPLIT)).alias("parts")))
        if wide.isEmpty():
            return reduce(DataFrame.unionAll, done, ranges).drop("range", "low")
        done.append(ranges.join(wide, [*g, "range"], "left_anti").select(ranges.columns))
        at = F.try_divide(scale("s") - scale("low"), scale("high") - scale("low"))
        part = (F.when(F.col("s") <= F.col("low"), -1.0).when(F.col("s") >= F.col("high"), F.col("parts"))
                .otherwise(F.floor(F.coalesce(F.nanvl(at, F.lit(0.0)), F.lit(0.0)) * (F.col("parts") - 1))))
        rows = (rows.join(wide, [*g, "range"])
                .withColumn("range", F.concat("range", F.array(part.cast("bigint"))))
                .drop("low", "high", "parts"))


def _threshold_columns(rows: Column, tp: Column, fp: Column, fn: Column, tn: Column) -> list[Column]:
    return [safe_ratio(tp + tn, rows).alias("accuracy"),
            safe_ratio(tp, tp + fp).alias("precision"),
            safe_ratio(tp, tp + fn).alias("recall"),
            safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1")]


def threshold_metrics(pred: DataFrame, group_cols: list[str] = ("run_id",), **cols) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 of class 1 per group."""
    g = list(group_cols)
    x = prepare(pred, g, **cols)
    c = x.groupBy(*g).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("pos") * F.col("called")).alias("tp"),
        F.sum((1 - F.col("pos")) * F.col("called")).alias("fp"),
        F.sum(F.col("pos") * (1 - F.col("called"))).alias("fn"),
        F.sum((1 - F.col("pos")) * (1 - F.col("called"))).alias("tn"))
    c = c.select(*g, *[F.col(k).cast("bigint").alias(k) for k in ["rows", "tp", "fp", "fn", "tn"]])
    return c.select(*g, "rows", "tp", "fp", "fn", "tn",
                    *_threshold_columns(F.col("rows"), F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")))


def _ranking_sums(x: DataFrame, g: list[str], exact: bool) -> DataFrame:
    """Per group: P, N, the AUC numerator Σ n_i(TP_i − p_i/2) and the AP
    numerator Σ p_i·TP_i/(TP_i+FP_i), plus summed confusion counts."""
    if exact:
        ranked = running_totals(_score_groups(x, g), g, "s", ["p", "n"], descending=True, bucket_of=monotone_bucket,
                                rows=x, row_weights={"p": F.col("pos"), "n": 1 - F.col("pos")})
    else:
        ranked = running_totals(_score_ranges(x, g), g, "s", ["p", "n"], descending=True,
                                bucket_of=monotone_bucket)
    tp_i, fp_i = F.col("p_upto"), F.col("n_upto")
    return ranked.groupBy(*g).agg(
        F.sum("p").cast("bigint").alias("P"),
        F.sum("n").cast("bigint").alias("N"),
        F.sum(F.col("n") * (tp_i - F.col("p") / 2.0)).alias("auc_num"),
        F.sum(F.when(F.col("p") > 0, F.col("p") * tp_i / (tp_i + fp_i)).otherwise(0.0)).alias("ap_num"),
        F.sum("tp").cast("bigint").alias("tp"),
        F.sum("fp").cast("bigint").alias("fp"))


def _auc(P: Column, N: Column, num: Column) -> Column:
    return F.when((P > 0) & (N > 0), num / (P.cast("double") * N.cast("double")))


def _ap(P: Column, num: Column) -> Column:
    return F.when(P > 0, num / P.cast("double")).otherwise(F.lit(0.0))


def roc_auc(pred: DataFrame, group_cols: list[str] = ("run_id",), exact: bool = True, **cols) -> DataFrame:
    """Area under the ROC curve per group, ties counting one half; NULL with one class."""
    g = list(group_cols)
    s = _ranking_sums(prepare(pred, g, **cols), g, exact)
    return s.select(*g, F.col("P").alias("positives"), F.col("N").alias("negatives"),
                    _auc(F.col("P"), F.col("N"), F.col("auc_num")).alias("roc_auc"))


def average_precision(pred: DataFrame, group_cols: list[str] = ("run_id",), exact: bool = True,
                      **cols) -> DataFrame:
    """Step-wise average precision per group; 0.0 with no positives."""
    g = list(group_cols)
    s = _ranking_sums(prepare(pred, g, **cols), g, exact)
    return s.select(*g, F.col("P").alias("positives"),
                    _ap(F.col("P"), F.col("ap_num")).alias("average_precision"))


def metric_bundle(pred: DataFrame, group_cols: list[str] = ("run_id",), exact: bool = True,
                  **cols) -> DataFrame:
    """rows and the six metrics per group from a single scan of the input."""
    g = list(group_cols)
    s = _ranking_sums(prepare(pred, g, **cols), g, exact)
    rows = F.col("P") + F.col("N")
    tp, fp = F.col("tp"), F.col("fp")
    fn, tn = F.col("P") - tp, F.col("N") - fp
    return s.select(*g, rows.cast("bigint").alias("rows"),
                    *_threshold_columns(rows, tp, fp, fn, tn),
                    _auc(F.col("P"), F.col("N"), F.col("auc_num")).alias("roc_auc"),
                    _ap(F.col("P"), F.col("ap_num")).alias("avg_precision"))


def operating_threshold(pred: DataFrame, group_cols: list[str] = ("run_id",), label: str = "label",
                        score: str = "score") -> DataFrame:
    """Per group with a positive: the score from which calling rows fraud gives the highest
    F1 (ties: the higher score), the metrics there, and F1 when calling from 0.5.

    Only labelled rows with a score count.
    """
    g = list(group_cols)
    x = pred.where(F.col(label).isNotNull() & ~is_missing(score)).select(
        *g, (F.col(label) == 1).cast("int").alias("pos"), F.col(score).cast("double").alias("s"))
    groups = x.groupBy(*g, "s").agg(F.sum("pos").alias("p"), F.sum(1 - F.col("pos")).alias("n"))
    ranked = running_totals(groups, g, "s", ["p", "n"], descending=True, bucket_of=monotone_bucket,
                            rows=x, row_weights={"p": F.col("pos"), "n": 1 - F.col("pos")})
    positives = measured(x.groupBy(*g).agg(F.sum("pos").alias("positives")).where(F.col("positives") > 0))
    tp, fp, of = F.col("p_upto"), F.col("n_upto"), F.col("positives")
    f1 = safe_ratio(2 * tp, tp + fp + of)
    # The lowest score from 0.5 up calls the same rows as 0.5 does.
    best = ranked.join(positives, g).groupBy(*g, "positives").agg(
        F.max(F.struct(f1.alias("f1"), F.col("s"), tp.alias("tp"), fp.alias("fp"))).alias("best"),
        F.coalesce(F.min_by(f1, F.when(F.col("s") >= 0.5, F.col("s"))), F.lit(0.0)).alias("default_f1"))
    return best.select(*g, F.col("best.s").alias("threshold"),
                       safe_ratio("best.tp", F.col("best.tp") + F.col("best.fp")).alias("precision"),
                       safe_ratio("best.tp", of).alias("recall"), F.col("best.f1").alias("f1"), "default_f1")


# DuckDB SQL stating what these queries return, over a ``predictions`` view; the tests compare with it.

_LABELLED_SQL = """
x AS (SELECT run_id, CASE WHEN label = 1 THEN 1 ELSE 0 END AS pos,
             CASE WHEN prediction = 1 THEN 1 ELSE 0 END AS called,
             coalesce(score, prediction::DOUBLE) AS s
      FROM predictions WHERE label IS NOT NULL)"""

THRESHOLD_METRICS_SQL = f"""
WITH {_LABELLED_SQL},
c AS (SELECT run_id, count(*)::BIGINT AS rows,
             sum(pos * called)::BIGINT AS tp, sum((1 - pos) * called)::BIGINT AS fp,
             sum(pos * (1 - called))::BIGINT AS fn, sum((1 - pos) * (1 - called))::BIGINT AS tn
      FROM x GROUP BY run_id)
SELECT run_id, rows, tp, fp, fn, tn,
       CASE WHEN rows = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / rows END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

_RANKED_SQL = f"""
WITH {_LABELLED_SQL},
g AS (SELECT run_id, s, sum(pos) AS p, sum(1 - pos) AS n,
             sum(pos * called) AS tpc, sum((1 - pos) * called) AS fpc
      FROM x GROUP BY run_id, s),
c AS (SELECT *, sum(p) OVER w AS tp_i, sum(n) OVER w AS fp_i FROM g
      WINDOW w AS (PARTITION BY run_id ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
r AS (SELECT run_id, sum(p)::BIGINT AS P, sum(n)::BIGINT AS N,
             sum(n * (tp_i - p / 2.0)) AS auc_num,
             sum(CASE WHEN p > 0 THEN p * tp_i / (tp_i + fp_i) ELSE 0 END) AS ap_num,
             sum(tpc)::BIGINT AS tp, sum(fpc)::BIGINT AS fp
      FROM c GROUP BY run_id)"""

ROC_AUC_SQL = _RANKED_SQL + """
SELECT run_id, P AS positives, N AS negatives,
       CASE WHEN P > 0 AND N > 0 THEN auc_num / (P::DOUBLE * N) END AS roc_auc
FROM r
"""

AVERAGE_PRECISION_SQL = _RANKED_SQL + """
SELECT run_id, P AS positives, CASE WHEN P > 0 THEN ap_num / P ELSE 0.0 END AS average_precision
FROM r
"""

METRIC_BUNDLE_SQL = _RANKED_SQL + """
SELECT run_id, (P + N)::BIGINT AS rows,
       CASE WHEN P + N = 0 THEN 0.0 ELSE (tp + (N - fp))::DOUBLE / (P + N) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN P = 0 THEN 0.0 ELSE tp::DOUBLE / P END AS recall,
       CASE WHEN tp + P + fp = 0 THEN 0.0 ELSE 2.0 * tp / (tp + P + fp) END AS f1,
       CASE WHEN P > 0 AND N > 0 THEN auc_num / (P::DOUBLE * N) END AS roc_auc,
       CASE WHEN P > 0 THEN ap_num / P ELSE 0.0 END AS avg_precision
FROM r
"""

OPERATING_THRESHOLD_SQL = """
WITH x AS (SELECT run_id, score AS s, (label = 1)::INT AS pos FROM predictions
           WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
t AS (SELECT run_id, sum(pos) AS P, sum(pos) FILTER (WHERE s >= 0.5) AS dp, count(*) FILTER (WHERE s >= 0.5) AS dn
      FROM x GROUP BY run_id HAVING sum(pos) > 0),
g AS (SELECT run_id, s, sum(pos) AS p, count(*) AS c FROM x GROUP BY run_id, s),
c AS (SELECT run_id, s, sum(p) OVER w AS tp, sum(c) OVER w AS called FROM g
      WINDOW w AS (PARTITION BY run_id ORDER BY s DESC)),
r AS (SELECT run_id, s, tp, called, P, dp, dn, 2.0::DOUBLE * tp / (called + P) AS f1,
             row_number() OVER (PARTITION BY run_id ORDER BY 2.0::DOUBLE * tp / (called + P) DESC, s DESC) AS rk
      FROM c JOIN t USING (run_id))
SELECT run_id, s AS threshold, tp::DOUBLE / called AS precision, tp::DOUBLE / P AS recall, f1,
       2.0::DOUBLE * coalesce(dp, 0) / (dn + P) AS default_f1
FROM r WHERE rk = 1
"""
