"""Exploratory profiles of a transaction table, each as a small DataFrame.

Each profile is one or two scans with partial aggregation; nothing is pulled to
the driver except where noted (the six density features, a fixed-size list).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions import tasks
from cardwise.functions.partitions import spread
from cardwise.functions.ranking import monotone_bucket, running_totals
from cardwise.functions.small import measured
from cardwise.operators.validate import missing_expr
from cardwise.schema import AMOUNT, FEATURES, KEY, LABEL

SMALL_SAMPLE_ROWS = 1000


def table_profile(df: DataFrame) -> DataFrame:
    """rows, columns, missing cells over every column, small_sample flag."""
    cells = [F.count_if(missing_expr(df, c)) for c in df.columns]
    missing = cells[0]
    for c in cells[1:]:
        missing = missing + c
    return df.agg(F.count(F.lit(1)).alias("rows"), missing.alias("missing_cells")).select(
        F.col("rows").cast("bigint").alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.col("missing_cells").cast("bigint").alias("missing_cells"),
        (F.col("rows") < SMALL_SAMPLE_ROWS).alias("small_sample"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """rows and rows equal on every column to an earlier row (NULL = NULL,
    NaN = NaN). One shuffle on the whole row, pre-aggregated per task."""
    counts = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                      F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def preview_rows(df: DataFrame, n: int = 3, key: str = KEY) -> DataFrame:
    """The first n rows by key, then every other column, NULL first and NaN last.

    ``orderBy().limit()`` plans as a per-task top-n followed by a merge of n rows
    per task, never a full sort.
    """
    order = [F.col(key).asc_nulls_first()] + [F.col(f"`{c}`").asc_nulls_first()
                                              for c in df.columns if c != key]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def class_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows and share per label value; 0 and 1 are always reported."""
    spark = df.sparkSession
    counts = df.groupBy(F.col(label).cast("int").alias("class")).agg(F.count(F.lit(1)).alias("rows"))
    # The per-class table is as small as the label domain, so windows over it
    # are cheap; its total is the table's row count, NULL labels included.
    everything = Window.partitionBy()
    counts = counts.withColumn("total", F.sum("rows").over(everything))
    both = spark.createDataFrame([(0, 0, None), (1, 0, None)], "class int, rows bigint, total bigint")
    merged = (counts.where(F.col("class").isNotNull()).unionByName(both)
              .groupBy("class").agg(F.sum("rows").alias("rows"), F.max("total").alias("total"))
              .withColumn("total", F.max("total").over(everything)))
    return merged.select("class", F.col("rows").cast("bigint").alias("rows"),
                         F.when(F.col("total") > 0, F.col("rows") * 100.0 / F.col("total")).alias("percent"))


def _amount_values(df: DataFrame, label: str, value: str) -> DataFrame:
    return (df.where(F.col(label).isNotNull() & F.col(value).isNotNull() & ~F.isnan(value))
              .select(F.col(label).cast("int").alias("class"), F.col(value).cast("double").alias("v")))


def _whiskers(vals: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Whiskers and outlier count from per-class quartiles (second scan)."""
    fences = quartiles.select("class", "n", "q1", "median", "q3",
                              (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo"),
                              (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi"))
    fences = measured(fences)   # one row per label value
    joined = vals.join(fences.select("class", "lo", "hi"), "class")
    wh = joined.groupBy("class").agg(
        F.min(F.when(F.col("v") >= F.col("lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("hi"), F.col("v"))).alias("upper_whisker"))
    wh = measured(wh)
    outl = (joined.join(wh, "class")
            .groupBy("class")
            .agg(F.count_if((F.col("v") < F.col("lower_whisker")) | (F.col("v") > F.col("upper_whisker")))
                 .alias("outliers")))
    return (fences.join(wh, "class").join(outl, "class")
            .select("class", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                    F.col("outliers").cast("bigint").alias("outliers")))


def exact_quantiles(vals: DataFrame, group: str, value: str, probs: dict[str, float]) -> DataFrame:
    """Exact linear-interpolation quantiles per group without sorting a group in
    one task: distinct values with counts, bucketed running counts, then the
    values at the two ranks around each position p·(n−1)."""
    distinct = vals.groupBy(group, value).agg(F.count(F.lit(1)).alias("c"))
    ranked = running_totals(distinct, [group], value, ["c"], descending=False,
                            bucket_of=lambda c: monotone_bucket(c, kind="signed_log"),
                            rows=vals, row_weights={"c": F.lit(1)})
    sizes = vals.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    targets = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        targets.append(F.struct(F.lit(name).alias("q"), F.floor(pos).alias("r_lo"),
                                F.ceil(pos).alias("r_hi"), (pos - F.floor(pos)).alias("frac")))
    ranks = measured(sizes.select(group, "n", F.explode(F.array(*targets)).alias("t")).select(group, "n", "t.*"))
    # Each distinct value matches only the few target ranks it covers.
    hit = ranked.join(ranks, group).where(
        ((F.col("r_lo") >= F.col("c_before")) & (F.col("r_lo") < F.col("c_upto")))
        | ((F.col("r_hi") >= F.col("c_before")) & (F.col("r_hi") < F.col("c_upto"))))
    picked = hit.groupBy(group, "n", "q", "frac").agg(
        F.max(F.when((F.col("r_lo") >= F.col("c_before")) & (F.col("r_lo") < F.col("c_upto")),
                     F.col(value))).alias("v_lo"),
        F.max(F.when((F.col("r_hi") >= F.col("c_before")) & (F.col("r_hi") < F.col("c_upto")),
                     F.col(value))).alias("v_hi"))
    qv = picked.select(group, "n", "q", (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("qv"))
    return qv.groupBy(group, "n").pivot("q", list(probs)).agg(F.first("qv"))


def amount_box_stats(df: DataFrame, label: str = LABEL, value: str = AMOUNT) -> DataFrame:
    """Exact quartiles (linear interpolation), whiskers and outliers per class."""
    vals = _amount_values(df, label, value)
    q = exact_quantiles(vals, "class", "v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return _whiskers(vals, q.select("class", F.col("n").cast("bigint").alias("n"), "q1", "median", "q3"))


def amount_box_stats_approx(df: DataFrame, label: str = LABEL, value: str = AMOUNT,
                            accuracy: int = 10_000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch (rank error ≤ n/accuracy),
    exact whiskers and outliers from those quartiles."""
    vals = _amount_values(df, label, value)
    q = vals.groupBy("class").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("qs"))
    q = q.select("class", "n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
                 F.col("qs")[2].alias("q3"))
    return _whiskers(vals, q)


def _numeric_view(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.when(~missing_expr(df, c), F.col(f"`{c}`").cast("double")).alias(c) for c in columns])


def _pairwise_corr(df: DataFrame, cols: list[str], with_last: bool = False) -> DataFrame:
    """Long (col_a, col_b, r) over every pair of ``cols`` in their order, or only those
    with the last one.

    One pass computes the column means; a second pass has every task reduce its
    rows to the co-moment matrices of all pairs with numpy (matrix products
    over the present-value mask), and only those k×k sums are shuffled and
    added. NULL when fewer than two rows or a constant column.
    """
    num = _numeric_view(df, cols)
    stats = num.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    means = [float(stats[f"m{i}"]) if stats[f"m{i}"] is not None else 0.0 for i in range(len(cols))]
    ranges = ["low_x", "high_x", "low_y", "high_y"]
    schema = "a int, b int, n double, sx double, sy double, sxx double, syy double, sxy double, " + \
        ", ".join(f"{c} double" for c in ranges)
    parts = num.mapInPandas(tasks.pair_comoments(cols, means, with_last), schema)
    sums = parts.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ["n", "sx", "sy", "sxx", "syy", "sxy"]],
                                       *[(F.min if c.startswith("low") else F.max)(c).alias(c) for c in ranges])
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")
    r = F.when((F.col("n") >= 2) & (F.col("low_x") < F.col("high_x")) & (F.col("low_y") < F.col("high_y"))
               & (cxx > 0) & (cyy > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cxy / F.sqrt(cxx * cyy))))
    names = F.array(*[F.lit(c) for c in cols])
    return sums.select(F.element_at(names, F.col("a") + 1).alias("col_a"),
                       F.element_at(names, F.col("b") + 1).alias("col_b"),
                       F.when(F.col("a") == F.col("b"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(r).alias("r"))


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson r of every ordered column pair over pairwise-complete rows."""
    cols = columns or [KEY] + FEATURES + [LABEL]
    upper = _pairwise_corr(df, [c for c in cols if c in df.columns])
    lower = upper.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r")
    return upper.unionByName(lower)


def target_correlation_topk(df: DataFrame, k: int = 10, label: str = LABEL,
                            columns: list[str] | None = None, threshold: float = 0.2) -> DataFrame:
    """Columns ranked by |r| with the label, NULL last, ties by name; top k."""
    cols = columns or [c for c in [KEY] + FEATURES if c in df.columns]
    pairs = _pairwise_corr(df, [c for c in cols if c != label] + [label], with_last=True)
    long = pairs.where((F.col("col_b") == label) & (F.col("col_a") != label)).select(
        F.col("col_a").alias("column_name"), F.abs("r").alias("abs_corr"))
    order = [F.col("abs_corr").desc_nulls_last(), F.col("column_name").asc()]
    top = long.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "column_name", "abs_corr",
                      F.coalesce(F.col("abs_corr") > threshold, F.lit(False)).alias("above_threshold"))


GRID_POINTS = 200


def _density_inputs(df: DataFrame, features: list[str], label: str) -> tuple[DataFrame, DataFrame]:
    """Long (f, class, x) values (f = feature index) and per-group bandwidth
    and grid ends. Integer keys keep the large grid aggregation cheap."""
    long = df.select(F.col(label).cast("int").alias("class"),
                     F.explode(F.array(*[F.struct(F.lit(i).alias("f"), F.col(f"`{f}`").cast("double").alias("x"))
                                         for i, f in enumerate(features)])).alias("e")) \
             .select("class", "e.f", "e.x") \
             .where(F.col("class").isNotNull() & F.col("x").isNotNull() & ~F.isnan("x"))
    stats = long.groupBy("f", "class").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("sd"),
        F.min("x").alias("mn"), F.max("x").alias("mx"))
    stats = (stats.where((F.col("n") >= 2) & (F.col("sd") > 0))
             .withColumn("bw", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
             .withColumn("lo", F.col("mn") - 3 * F.col("bw"))
             .withColumn("step", (F.col("mx") + 3 * F.col("bw") - F.col("lo")) / (GRID_POINTS - 1)))
    return long, measured(stats)   # one row per feature and label value


def _feature_name(features: list[str]) -> F.Column:
    return F.element_at(F.array(*[F.lit(f) for f in features]), F.col("f") + 1)


def _grid_x() -> F.Column:
    return F.col("lo") + F.col("point") * F.col("step")


def _kernel(x, center):
    return F.exp(-F.pow((x - center) / F.col("bw"), 2) / 2)


def class_density(df: DataFrame, features: list[str], label: str = LABEL) -> DataFrame:
    """Exact Gaussian KDE on a 200-point grid per (feature, class).

    Every value meets every grid point of its group, and the sums are
    partially aggregated per task before the shuffle, so only
    features × classes × 200 partial sums cross the network.
    """
    long, stats = _density_inputs(df, features, label)
    long = spread(long)
    g = long.join(stats.select("f", "class", "bw", "lo", "step"), ["f", "class"])
    g = g.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(GRID_POINTS - 1))))
    sums = g.groupBy("f", "class", "point").agg(F.sum(_kernel(_grid_x(), F.col("x"))).alias("k"))
    return (sums.join(stats, ["f", "class"])
            .select(_feature_name(features).alias("feature"), "class", F.col("point").cast("int").alias("point"),
                    _grid_x().alias("x"),
                    (F.col("k") / (F.col("n") * F.col("bw") * math.sqrt(2 * math.pi))).alias("density")))


def class_density_binned(df: DataFrame, features: list[str], label: str = LABEL,
                         bins_per_bandwidth: int = 40) -> DataFrame:
    """KDE with values first merged into bins of width bw / bins_per_bandwidth.

    The grid (bandwidth, ends) is exact. Each bin is evaluated once at its mean
    value with its count as weight; the kernel's curvature over a bin that
    narrow keeps the error far below 1 % of the peak, and the work no longer
    grows with the row count.
    """
    long, stats = _density_inputs(df, features, label)
    g = long.join(stats.select("f", "class", "bw", "mn"), ["f", "class"])
    binned = g.groupBy("f", "class",
                       F.floor((F.col("x") - F.col("mn")) / (F.col("bw") / bins_per_bandwidth)).alias("bin")) \
              .agg(F.count(F.lit(1)).alias("w"), F.avg("x").alias("c"))
    e = binned.join(stats.select("f", "class", "bw", "lo", "step"), ["f", "class"])
    e = e.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(GRID_POINTS - 1))))
    sums = e.groupBy("f", "class", "point").agg(F.sum(F.col("w") * _kernel(_grid_x(), F.col("c"))).alias("k"))
    return (sums.join(stats, ["f", "class"])
            .select(_feature_name(features).alias("feature"), "class", F.col("point").cast("int").alias("point"),
                    _grid_x().alias("x"),
                    (F.col("k") / (F.col("n") * F.col("bw") * math.sqrt(2 * math.pi))).alias("density")))


def density_features(df: DataFrame, k: int = 6, label: str = LABEL) -> list[str]:
    """The k most label-correlated columns (a k-row result read on the driver)."""
    return [r["column_name"] for r in target_correlation_topk(df, k=k, label=label).collect()]


def split_balance(split: DataFrame, label: str = LABEL) -> DataFrame:
    """Size and positive rate of the train and test sides."""
    spark = split.sparkSession
    sides = spark.createDataFrame([("train",), ("test",)], "split string")
    agg = split.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_if(F.col(label) == 1).alias("positives"))
    return (sides.join(agg, "split", "left")
            .select("split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
                    F.try_divide(F.col("positives").cast("double"), F.col("rows")).alias("positive_rate")))


# DuckDB SQL stating what these queries return, over a ``card_txns`` view; the tests compare with it.

DUPLICATE_COUNT_SQL = """
SELECT count(*)::BIGINT AS rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_txns)))::BIGINT
       AS duplicate_rows
FROM card_txns
"""

CLASS_DISTRIBUTION_SQL = """
WITH c AS (SELECT Class AS class, count(*) AS rows FROM card_txns WHERE Class IS NOT NULL GROUP BY Class),
b AS (SELECT * FROM (VALUES (0), (1)) t(class)),
total AS (SELECT count(*) AS n FROM card_txns)
SELECT class::INT AS class, coalesce(rows, 0)::BIGINT AS rows,
       CASE WHEN (SELECT n FROM total) > 0 THEN coalesce(rows, 0) * 100.0 / (SELECT n FROM total) END AS percent
FROM (SELECT class FROM c UNION SELECT class FROM b) k LEFT JOIN c USING (class)
"""

AMOUNT_BOX_STATS_SQL = """
WITH v AS (SELECT Class AS class, Amount AS a FROM card_txns
           WHERE Class IS NOT NULL AND Amount IS NOT NULL AND NOT (NOT isfinite(Amount) AND NOT isinf(Amount))),
q AS (SELECT class, count(*)::BIGINT AS n, quantile_cont(a, 0.25) AS q1, quantile_cont(a, 0.5) AS median,
             quantile_cont(a, 0.75) AS q3 FROM v GROUP BY class),
w AS (SELECT q.class, min(a) FILTER (WHERE a >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(a) FILTER (WHERE a <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM v JOIN q USING (class) GROUP BY q.class)
SELECT q.class::INT AS class, q.n, q.q1, q.median, q.q3, w.lower_whisker, w.upper_whisker,
       (SELECT count(*) FROM v WHERE v.class = q.class AND (a < w.lower_whisker OR a > w.upper_whisker))::BIGINT
         AS outliers
FROM q JOIN w USING (class)
"""

TABLE_PROFILE_SQL = """
SELECT count(*)::BIGINT AS rows, 31 AS columns,
       (count(*) * 31 - (count(id) + count(Amount) FILTER (WHERE NOT (NOT isfinite(Amount) AND NOT isinf(Amount))) + count(Class)
        + count(V1) FILTER (WHERE NOT (NOT isfinite(V1) AND NOT isinf(V1))) + count(V2) FILTER (WHERE NOT (NOT isfinite(V2) AND NOT isinf(V2)))
        + count(V3) FILTER (WHERE NOT (NOT isfinite(V3) AND NOT isinf(V3))) + count(V4) FILTER (WHERE NOT (NOT isfinite(V4) AND NOT isinf(V4)))
        + count(V5) FILTER (WHERE NOT (NOT isfinite(V5) AND NOT isinf(V5))) + count(V6) FILTER (WHERE NOT (NOT isfinite(V6) AND NOT isinf(V6)))
        + count(V7) FILTER (WHERE NOT (NOT isfinite(V7) AND NOT isinf(V7))) + count(V8) FILTER (WHERE NOT (NOT isfinite(V8) AND NOT isinf(V8)))
        + count(V9) FILTER (WHERE NOT (NOT isfinite(V9) AND NOT isinf(V9))) + count(V10) FILTER (WHERE NOT (NOT isfinite(V10) AND NOT isinf(V10)))
        + count(V11) FILTER (WHERE NOT (NOT isfinite(V11) AND NOT isinf(V11))) + count(V12) FILTER (WHERE NOT (NOT isfinite(V12) AND NOT isinf(V12)))
        + count(V13) FILTER (WHERE NOT (NOT isfinite(V13) AND NOT isinf(V13))) + count(V14) FILTER (WHERE NOT (NOT isfinite(V14) AND NOT isinf(V14)))
        + count(V15) FILTER (WHERE NOT (NOT isfinite(V15) AND NOT isinf(V15))) + count(V16) FILTER (WHERE NOT (NOT isfinite(V16) AND NOT isinf(V16)))
        + count(V17) FILTER (WHERE NOT (NOT isfinite(V17) AND NOT isinf(V17))) + count(V18) FILTER (WHERE NOT (NOT isfinite(V18) AND NOT isinf(V18)))
        + count(V19) FILTER (WHERE NOT (NOT isfinite(V19) AND NOT isinf(V19))) + count(V20) FILTER (WHERE NOT (NOT isfinite(V20) AND NOT isinf(V20)))
        + count(V21) FILTER (WHERE NOT (NOT isfinite(V21) AND NOT isinf(V21))) + count(V22) FILTER (WHERE NOT (NOT isfinite(V22) AND NOT isinf(V22)))
        + count(V23) FILTER (WHERE NOT (NOT isfinite(V23) AND NOT isinf(V23))) + count(V24) FILTER (WHERE NOT (NOT isfinite(V24) AND NOT isinf(V24)))
        + count(V25) FILTER (WHERE NOT (NOT isfinite(V25) AND NOT isinf(V25))) + count(V26) FILTER (WHERE NOT (NOT isfinite(V26) AND NOT isinf(V26)))
        + count(V27) FILTER (WHERE NOT (NOT isfinite(V27) AND NOT isinf(V27))) + count(V28) FILTER (WHERE NOT (NOT isfinite(V28) AND NOT isinf(V28)))))::BIGINT
         AS missing_cells,
       count(*) < 1000 AS small_sample
FROM card_txns
"""


def _corr_sql(a: str, b: str) -> str:
    both = f"a_{a} IS NOT NULL AND a_{b} IS NOT NULL"
    return (f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
            f"AND var_pop(a_{a}) FILTER (WHERE {both}) > 0 AND var_pop(a_{b}) FILTER (WHERE {both}) > 0 "
            f"THEN greatest(-1.0, least(1.0, corr(a_{a}, a_{b}) FILTER (WHERE {both}))) END")


_ALL_COLUMNS = [KEY] + FEATURES + [LABEL]
_NUMERIC_SQL = ", ".join(f"CASE WHEN isfinite({c}::DOUBLE) OR isinf({c}::DOUBLE) THEN {c}::DOUBLE END AS a_{c}"
                         for c in _ALL_COLUMNS)

TARGET_CORRELATION_TOPK_SQL = (
    f"WITH t AS (SELECT {_NUMERIC_SQL} FROM card_txns), r AS (SELECT "
    + ", ".join(f"{_corr_sql(c, LABEL)} AS r_{c}" for c in [KEY] + FEATURES)
    + " FROM t), l AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, abs(r_{c}) AS abs_corr FROM r" for c in [KEY] + FEATURES)
    + ") SELECT (row_number() OVER (ORDER BY abs_corr DESC NULLS LAST, column_name))::INT AS rank, "
      "column_name, abs_corr, coalesce(abs_corr > 0.2, false) AS above_threshold "
      "FROM l ORDER BY rank LIMIT 10")

CORRELATION_MATRIX_SQL = (
    f"WITH t AS (SELECT {_NUMERIC_SQL} FROM card_txns), r AS (SELECT "
    + ", ".join(f"{_corr_sql(a, b)} AS \"r_{a}_{b}\"" for i, a in enumerate(_ALL_COLUMNS) for b in _ALL_COLUMNS[i:])
    + " FROM t) "
    + " UNION ALL ".join(
        f"SELECT '{x}' AS col_a, '{y}' AS col_b, CASE WHEN '{x}' = '{y}' AND \"r_{a}_{b}\" IS NOT NULL THEN 1.0 "
        f"ELSE \"r_{a}_{b}\" END AS r FROM r"
        for i, a in enumerate(_ALL_COLUMNS) for b in _ALL_COLUMNS[i:]
        for x, y in ([(a, b)] if a == b else [(a, b), (b, a)])))

PREVIEW_ROWS_SQL = (
    "SELECT (row_number() OVER (ORDER BY " + ", ".join(f"{c} ASC NULLS FIRST" for c in _ALL_COLUMNS)
    + "))::INT AS rank, * FROM card_txns ORDER BY rank LIMIT 3")
