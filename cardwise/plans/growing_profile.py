"""A profile of a table that grows by CSV files, each of which is read once.

What a file adds is kept as one row of figures that can be summed up, and a sketch of its
amounts. The profile of any number of files is put together from these rows alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwise.functions.columns import is_missing
from cardwise.schema import AMOUNT, FEATURES, KEY, LABEL
from cardwise.session import written
from cardwise.sources.csv_lines import csv_scan
from cardwise.sources.publishing import append_once, names_in

# Size of the sketch of amounts; the median of any number of files is then off by a rank of
# about a quarter percent.
SKETCH = 2048


def file_figures(lines: DataFrame) -> DataFrame:
    """One row of figures per ``file_name`` of the lines, also for a file without a transaction."""
    rows = csv_scan(lines)
    missing = sum((is_missing(c).cast("int") for c in [*FEATURES, LABEL]), F.col(KEY).isNull().cast("int"))
    amount = F.when(~is_missing(AMOUNT) & (F.abs(AMOUNT) < float("inf")), F.col(AMOUNT))
    found = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(missing).alias("missing_cells"),
        F.count_if(F.col(LABEL) == 0).alias("legitimate"), F.count_if(F.col(LABEL) == 1).alias("fraud"),
        F.count(amount).alias("amounts"), F.avg(amount).alias("mean"), F.var_pop(amount).alias("variance"),
        F.kll_sketch_agg_double(amount, SKETCH).alias("sketch"))
    counts = ["rows", "missing_cells", "legitimate", "fraud", "amounts"]
    return (lines.select("file_name").distinct().join(found, "file_name", "left")
            .select("file_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], "mean", "variance", "sketch"))


class GrowingProfile:
    """The profile of all files added so far; what it needs of them is kept in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def add(self, lines: DataFrame) -> None:
        """Reads new files, given as the lines that csv_scan takes. A file that is given again
        replaces what was kept of it. Jobs may add files at the same time."""
        figures = written(file_figures(lines), "file-figures")
        while True:
            number = len(names_in(self.spark, self.folder)) + 1
            if append_once(figures.withColumn("added", F.lit(number)), self.folder, f"{number:08d}.parquet"):
                return

    def history(self) -> DataFrame:
        """One row per file, in the order of their names, with the profile of all files up to it."""
        latest = Window.partitionBy("file_name").orderBy(F.desc("added"))
        files = (self.spark.read.parquet(self.folder).withColumn("_n", F.row_number().over(latest)).where("_n = 1"))
        # A row per file: few enough for one task.
        order = Window.orderBy("file_name")
        so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        # Means are summed as distances from one of them, which keeps small spreads of large amounts exact.
        base = F.first("mean", ignorenulls=True).over(Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        n, shift = F.sum("amounts").over(so_far), F.col("mean") - F.col("_base")
        away = F.try_divide(F.sum(F.col("amounts") * shift).over(so_far), n)
        square = F.try_divide(F.sum(F.col("amounts") * (F.col("variance") + shift * shift)).over(so_far), n)
        total = {c: F.sum(c).over(so_far) for c in ["rows", "missing_cells", "legitimate", "fraud"]}
        merged = F.kll_merge_agg_double("sketch", SKETCH).over(so_far)
        return files.withColumn("_base", base).select(
            "file_name", F.col("rows").alias("file_rows"), *[v.alias(c) for c, v in total.items()],
            (total["rows"] - total["legitimate"] - total["fraud"]).alias("other"),
            (F.col("_base") + away).alias("amount_mean"), F.when(n > 0, F.sqrt(F.greatest(square - away * away, F.lit(0.0)))).alias("amount_std"),
            n.alias("_amounts"), merged.alias("_sketch")).select(
            "file_name", "file_rows", "rows", "missing_cells", "legitimate", "fraud", "other", "amount_mean", "amount_std",
            F.when(F.col("_amounts") > 0, F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5))).alias("amount_median"))
