"""Streaming jobs over a folder of tables: each takes (spark, tables_dir), runs
its stream to the end of the available input and returns the final output.
Output and checkpoint go below the session's spark.checkpoint.dir."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators import registry
from cardwise.plans.forms import load_forms, production_forms
from cardwise.session import scratch_path
from cardwise.sources.tables import read_table, table_path
from cardwise.streaming import scoring as ss

CHAMPION = "card-fraud-champion"
SCORE_SCHEMA = "name string, version bigint, id bigint, probability double, label int"


def production_cache(spark: SparkSession, tables_dir: str) -> ss.FormCache:
    """Serving versions are re-read each batch (a registry-sized query); forms
    are rebuilt only when they change."""
    def versions():
        prod = registry.production_versions(read_table(spark, tables_dir, "model_versions"))
        return {r["name"]: r["version"] for r in prod.collect()}

    def forms(serving: dict):
        chosen = spark.createDataFrame(list(serving.items()), "name string, version bigint")
        return load_forms(spark, tables_dir, chosen)
    return ss.FormCache(versions, forms)


def run_transaction_stream(spark: SparkSession, source_path: str, tables_dir: str, work: str,
                           max_files: int | None = None) -> DataFrame:
    """Score every file under ``source_path`` (a folder or a file) as a stream."""
    schema = spark.read.parquet(source_path).schema
    src = ss.file_stream(spark, source_path, schema, max_files)
    q = ss.stream_score(spark, src, production_cache(spark, tables_dir), os.path.join(work, "out"),
                        os.path.join(work, "checkpoint"))
    q.awaitTermination()
    return ss.read_output(spark, os.path.join(work, "out"), SCORE_SCHEMA)


def stream_score(spark: SparkSession, tables_dir: str, registry_dir: str | None = None) -> DataFrame:
    return run_transaction_stream(spark, table_path(tables_dir, "card_txns"), registry_dir or tables_dir,
                                  scratch_path(spark, "stream-score"))


def stream_request_score(spark: SparkSession, tables_dir: str, name: str = CHAMPION,
                         include_rejected: bool = False):
    """Score the request stream with the version serving at each received_at."""
    work = scratch_path(spark, "stream-requests")
    versions = read_table(spark, tables_dir, "model_versions")
    timeline = registry.production_as_of(versions).where(F.col("name") == name)
    used = timeline.select("name", "version").distinct()
    forms = {f.version: f for f in load_forms(spark, tables_dir, used)}
    path = table_path(tables_dir, "score_requests")
    src = ss.file_stream(spark, path, spark.read.parquet(path).schema)
    q = ss.stream_request_score(spark, src, timeline, forms, name, work, os.path.join(work, "checkpoint"))
    q.awaitTermination()
    responses = ss.read_output(spark, os.path.join(work, "responses"), ss.RESPONSE_SCHEMA)
    if include_rejected:
        return responses, ss.read_output(spark, os.path.join(work, "rejected"), ss.REJECT_SCHEMA)
    return responses


def stream_request_rejections(spark: SparkSession, tables_dir: str, name: str = CHAMPION) -> DataFrame:
    """Every request of the stream that got no answer, with its reason."""
    return stream_request_score(spark, tables_dir, name, include_rejected=True)[1]


def stream_request_answers(spark: SparkSession, tables_dir: str, registry_dir: str, name: str = CHAMPION) -> tuple[DataFrame, DataFrame]:
    """Answer the request stream with the model that is in Production when a batch arrives;
    returns the answers and the refused requests with their reasons."""
    work = scratch_path(spark, "stream-answers")
    path = table_path(tables_dir, "score_requests")
    src = ss.file_stream(spark, path, spark.read.parquet(path).schema)
    ss.stream_answers(src, lambda: next(iter(production_forms(spark, registry_dir, name)), None), name, work,
                      os.path.join(work, "checkpoint")).awaitTermination()
    return (ss.read_output(spark, os.path.join(work, "responses"), ss.RESPONSE_SCHEMA),
            ss.read_output(spark, os.path.join(work, "rejected"), ss.REJECT_SCHEMA))
