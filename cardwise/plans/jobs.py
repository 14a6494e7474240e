"""Jobs that write outputs, as functions of (spark, tables_dir). Outputs go to
fresh folders below the session's spark.checkpoint.dir."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators import registry
from cardwise.operators import requests as rq
from cardwise.operators.validate import ValidationError
from cardwise.plans import ingest
from cardwise.plans.growing_profile import GrowingProfile
from cardwise.plans.reports import CHAMPION, champion_form, promotion_decisions
from cardwise.session import scratch_path
from cardwise.sources.csv_lines import csv_scan
from cardwise.sources.documents import document_export
from cardwise.sources.tables import read_table


def csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_scan(read_table(spark, tables_dir, "csv_lines"))


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the CSV ingest job; a failed validation writes nothing and the
    report that caused it is returned."""
    lines = read_table(spark, tables_dir, "csv_lines")
    try:
        return ingest.csv_ingest_snapshot(lines, os.path.join(scratch_path(spark, "csv-ingest"), "snapshot"))
    except ValidationError:
        return ingest.csv_report(lines)[1]


def profile_of_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile after each CSV file, from figures that are kept per file."""
    table = GrowingProfile(spark, scratch_path(spark, "profile"))
    table.add(read_table(spark, tables_dir, "csv_lines"))
    return table.history()


def transaction_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest job on card_txns (documents, then snapshot, when valid)."""
    raw = read_table(spark, tables_dir, "card_txns")
    work = scratch_path(spark, "ingest")
    try:
        report, _ = ingest.ingest_snapshot(raw, os.path.join(work, "snapshot"), os.path.join(work, "documents"))
        return report
    except ValidationError:
        from cardwise.operators.validate import validation_report
        return validation_report(raw)


def export_documents(spark: SparkSession, tables_dir: str, append: bool = False) -> DataFrame:
    n = document_export(read_table(spark, tables_dir, "card_txns"),
                        os.path.join(scratch_path(spark, "documents"), "docs"), append=append)
    return spark.createDataFrame([(n,)], "documents bigint")


def register_candidates(spark: SparkSession, tables_dir: str, registry_dir: str | None = None,
                        metric: str = "f1", min_delta: float = 0.0) -> DataFrame:
    """Apply every name's promotion decision: append the version events of all
    promoted names in one write and write one decision report per name.
    Returns the appended events."""
    work = registry_dir or scratch_path(spark, "register")
    versions = read_table(spark, tables_dir, "model_versions")
    # Materialise the decision once, before anything is appended.
    decisions_path = os.path.join(work, "decisions")
    promotion_decisions(spark, tables_dir, metric, min_delta).write.mode("overwrite").parquet(decisions_path)
    decisions = spark.read.parquet(decisions_path)
    now = dt.datetime.now(dt.timezone.utc)
    events = registry.promotion_events(decisions, versions).withColumn("changed_at", F.lit(now))
    events.write.mode("append").parquet(os.path.join(work, "model_versions_appended"))
    written = spark.read.parquet(os.path.join(work, "model_versions_appended")).where(F.col("changed_at") == F.lit(now))
    new_versions = written.where(F.col("stage") == "Production").select("name", F.col("version").alias("new_version"))
    report = (decisions.join(new_versions, "name", "left")
              .withColumn("promoted", F.col("promoted") & F.col("new_version").isNotNull())
              .withColumn("decided_at", F.lit(now)))
    report.write.mode("overwrite").partitionBy("name").json(os.path.join(work, "reports"))
    return written.select("name", "version", "run_id", "stage")


def score_requests(spark: SparkSession, tables_dir: str, name: str = CHAMPION, registry_dir: str | None = None) -> DataFrame:
    """Answer valid requests with the Production model, of any family; rejected requests and
    their reasons go to a separate output. The registry lies in ``registry_dir`` or beside the requests. Both outputs come from one pass
    over the requests, written as two partitions of one table."""
    work = scratch_path(spark, "requests")
    responses, rejected = rq.request_score(read_table(spark, tables_dir, "score_requests"),
                                           champion_form(spark, registry_dir or tables_dir, name), name)
    both = responses.select(F.lit("answered").alias("outcome"), "*", F.lit(None).cast("string").alias("reason")) \
        .unionByName(rejected.select(F.lit("rejected").alias("outcome"), "*"), allowMissingColumns=True)
    both.write.mode("overwrite").partitionBy("outcome").parquet(os.path.join(work, "outcomes"))
    out = spark.read.parquet(os.path.join(work, "outcomes")).where(F.col("outcome") == "answered")
    return out.select("request_id", "received_at", "model_name", "model_version", "predictions")
