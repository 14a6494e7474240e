"""Exact, seeded, stratified splits that are identical on every run and on any
partitioning.

Each stratum gets an exact quota (largest-remainder rounding). Rows of a stratum
are ordered by a portable hash of the seed, a salt and the key, then by the key;
the first ``quota`` rows are selected. Finding that cut is a selection problem,
solved here without any window over a whole stratum:

1. count rows per (stratum, top 16 hash bits) — a histogram of at most 65,536
   rows per stratum — and find the bucket where the quota ends;
2. count rows of that one bucket per full 32-bit hash value and find the hash
   value where it ends;
3. order the few rows sharing that hash value by key.

The cut (one row per stratum) is then broadcast and compared with every row.
Only per-stratum counts, quotas and cuts reach the driver, all bounded by the
number of strata.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions.columns import portable_hash
from cardwise.schema import KEY, LABEL

_TOP_BITS = 16


class SplitError(ValueError):
    """Raised when a stratum is too small to split."""


def largest_remainder(total: int, counts: dict, share_num: int | None = None, *, target: int) -> dict:
    """Split ``target`` rows among strata in proportion to ``counts``: each gets
    floor(target·n_c/n), and the rows still missing go one each to the largest
    fractional remainders, ties to the lower stratum."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: (target * k) // n for c, k in counts.items()}
    rem = {c: (target * k) % n for c, k in counts.items()}
    missing = target - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:missing]:
        base[c] += 1
    return base


def _cut_points(narrow: DataFrame, hist: DataFrame, quotas: dict, stratum: str, key: str) -> DataFrame:
    """One row per stratum with (h_cut, k_cut): the quota-th smallest (h, key).

    ``hist`` counts rows per (stratum, top-bit bucket ``_b``). Strata with
    quota 0 get h_cut = -1 (nothing selected).
    """
    spark = narrow.sparkSession
    q = spark.createDataFrame([(s, int(v)) for s, v in quotas.items()], f"{stratum} int, quota bigint")
    # Level 1: the bucket where each quota ends, from the cached histogram.
    w = Window.partitionBy(stratum).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    h1 = hist.withColumn("upto", F.sum("c").over(w)).join(F.broadcast(q), stratum)
    b1 = [r.asDict() for r in h1.where((F.col("quota") > 0) & (F.col("upto") >= F.col("quota")) &
                                       (F.col("upto") - F.col("c") < F.col("quota")))
          .select(stratum, "_b", "c", (F.col("quota") - (F.col("upto") - F.col("c"))).alias("r1")).collect()]
    cuts = {}
    if b1:
        bounds = spark.createDataFrame([(r[stratum], r["_b"], r["r1"]) for r in b1],
                                       f"{stratum} int, _b bigint, r1 bigint")
        inb = narrow.withColumn("_b", F.shiftright("_h", 32 - _TOP_BITS)).join(F.broadcast(bounds), [stratum, "_b"])
        # Level 2: full hash values inside the boundary bucket only.
        h2 = inb.groupBy(stratum, "_h", "r1").agg(F.count(F.lit(1)).alias("c"))
        w2 = Window.partitionBy(stratum).orderBy("_h").rowsBetween(Window.unboundedPreceding, 0)
        h2 = h2.withColumn("upto", F.sum("c").over(w2))
        b2 = h2.where((F.col("upto") >= F.col("r1")) & (F.col("upto") - F.col("c") < F.col("r1"))) \
               .select(stratum, F.col("_h").alias("h_cut"), (F.col("r1") - (F.col("upto") - F.col("c"))).alias("r_in"))
        inb = narrow.join(F.broadcast(b2), stratum).where(F.col("_h") == F.col("h_cut"))
        # Level 3: rank the few remaining rows.
        w3 = Window.partitionBy(stratum).orderBy(key)
        cut = (inb.withColumn("_r", F.row_number().over(w3)).where(F.col("_r") == F.col("r_in"))
               .select(stratum, F.col("_h").alias("h_cut"), F.col(key).alias("k_cut")))
        cuts = {r[stratum]: (r["h_cut"], r["k_cut"]) for r in cut.collect()}
    rows = [(s, *cuts.get(s, (-1, None))) for s in quotas]
    ktype = narrow.schema[key].dataType.simpleString()
    return spark.createDataFrame(rows, f"{stratum} int, h_cut bigint, k_cut {ktype}")


def _mark_first(df: DataFrame, quotas_of, *, salt: str, seed: int, stratified: bool = True, label: str = LABEL,
                key: str = KEY, out_col: str, names: tuple[str, str]) -> DataFrame:
    """Mark the first rows of each stratum in hash order ``names[0]``, the rest ``names[1]``.

    ``quotas_of`` gives the number of rows to select per stratum from the strata's sizes. With
    one salt and seed, a smaller selection lies within a larger one.
    """
    stratum = "_stratum"
    base = df.withColumn(stratum, F.col(label).cast("int") if stratified else F.lit(0))
    base = base.withColumn("_h", portable_hash(f"{seed}:{salt}", F.col(key)))
    # The cut search reads only (stratum, hash, key): a columnar re-read of two
    # input columns, which at scale is cheaper than caching the projection.
    # Inputs that are expensive to recompute should be written first.
    narrow = base.select(stratum, "_h", key)
    # Histogram of the top hash bits per stratum (at most 65,536 rows each);
    # the stratum sizes are its sums, so no separate counting pass is needed.
    hist = narrow.groupBy(stratum, F.shiftright("_h", 32 - _TOP_BITS).alias("_b")) \
        .agg(F.count(F.lit(1)).alias("c")).persist(StorageLevel.MEMORY_AND_DISK)
    counts = {r[stratum]: r["c"] for r in hist.groupBy(stratum).agg(F.sum("c").alias("c")).collect()}
    # The per-stratum tables below (quotas, boundary buckets, cuts) have one
    # row per stratum, already counted on the driver, so broadcasting them is
    # bounded by that count.
    try:
        cuts = _cut_points(narrow, hist, quotas_of(counts), stratum, key)
    finally:
        hist.unpersist()
    picked = (F.col("_h") < F.col("h_cut")) | ((F.col("_h") == F.col("h_cut")) & (F.col(key) <= F.col("k_cut")))
    out = base.join(F.broadcast(cuts), stratum).withColumn(
        out_col, F.when(picked, F.lit(names[0])).otherwise(F.lit(names[1])))
    return out.drop(stratum, "_h", "h_cut", "k_cut")


def quota_split(df: DataFrame, *, salt: str, seed: int = 42, take: str, size: float,
                stratified: bool = True, label: str = LABEL, key: str = KEY,
                threshold: int | None = None, out_col: str = "split",
                names: tuple[str, str] = ("train", "test")) -> DataFrame:
    """Mark each row ``names[0]`` (selected) or ``names[1]``.

    ``take='rest_of_ceil'``: the selected share is n − ceil(size·n) (a test or
    validation share ``size``). ``take='floor'``: the selected count is
    floor(size·n), applied only when n > ``threshold`` (else all rows).
    """
    def quotas_of(counts: dict) -> dict:
        n = sum(counts.values())
        if stratified and any(c < 2 for c in counts.values()):
            raise SplitError(f"each class needs at least two rows to split, got {counts}")
        # Shares are exact decimals (0.2, 0.25): compute with fractions so that
        # ceil(0.2 * 15) is 3, not 4 as in binary floating point.
        share = Fraction(str(size))
        if take == "rest_of_ceil":
            target = n - math.ceil(share * n)
        elif threshold is not None and n <= threshold:
            target = n
        else:
            target = math.floor(share * n)
        return largest_remainder(n, counts, target=target)

    return _mark_first(df, quotas_of, salt=salt, seed=seed, stratified=stratified, label=label, key=key,
                       out_col=out_col, names=names)


def one_in(rows: DataFrame, parts: int, seed: int = 42, salt: str = "round", label: str = LABEL,
           key: str = KEY) -> DataFrame:
    """A sample with one in ``parts`` rows of each class, rounded up. A sample with more ``parts``
    lies within one with fewer."""
    marked = _mark_first(rows, lambda counts: {c: -(-n // parts) for c, n in counts.items()}, salt=salt, seed=seed,
                         label=label, key=key, out_col="_part", names=("in", "out"))
    return marked.where(F.col("_part") == "in").drop("_part")


def stratified_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, salt: str = "test",
                     label: str = LABEL, key: str = KEY) -> DataFrame:
    """Train/test split with n_test = ceil(test_size·n) and class ratios kept."""
    return quota_split(df, salt=salt, seed=seed, take="rest_of_ceil", size=test_size,
                       label=label, key=key)


def random_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, salt: str = "test",
                 label: str = LABEL, key: str = KEY) -> DataFrame:
    """The same split with a single stratum: membership by hash order only."""
    return quota_split(df, salt=salt, seed=seed, take="rest_of_ceil", size=test_size,
                       stratified=False, label=label, key=key)


def tuning_subsample(train: DataFrame, fraction: float = 0.2, threshold: int = 5000, seed: int = 42,
                     salt: str = "tune", label: str = LABEL, key: str = KEY) -> DataFrame:
    """A stratified fraction of the rows, taken only above ``threshold`` rows."""
    marked = quota_split(train, salt=salt, seed=seed, take="floor", size=fraction, threshold=threshold,
                         label=label, key=key, out_col="_keep", names=("keep", "drop"))
    return marked.where(F.col("_keep") == "keep").drop("_keep")


def validation_holdout(rows: DataFrame, validation_size: float = 0.25, seed: int = 42,
                       salt: str = "holdout", label: str = LABEL, key: str = KEY) -> DataFrame:
    """Stratified fit/validation split (column ``part``)."""
    return quota_split(rows, salt=salt, seed=seed, take="rest_of_ceil", size=validation_size,
                       label=label, key=key, out_col="part", names=("fit", "validation"))


# Copies of a row that are listed at once.
SHARE = 1_000_000


def numbered_copies(df: DataFrame, key: str) -> DataFrame:
    """``df`` with a text ``key`` made from its content and a number among identical rows, for
    splitting tables that have no key of their own.

    Identical rows can't be told apart, so only how many there are matters: they are counted
    with partial sums and written out again. The keys are the same for any order and
    partitioning of the rows, and unrelated to the values.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    content = F.md5(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_content", content)
    shares = counted.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1, F.lit(SHARE).cast("bigint"))))
    numbers = F.sequence("_from", F.least(F.col("_from") + SHARE, "_copies") - 1)
    return shares.select(*columns, "_content", F.explode(numbers).alias("_number")).select(
        *columns, F.concat_ws(":", "_content", "_number").alias(key))
