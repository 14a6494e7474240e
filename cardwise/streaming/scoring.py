"""Streaming scoring with the registry's Production versions.

Both jobs use ``foreachBatch``: each micro-batch is scored and written to a
folder named by its batch id with overwrite, so a batch replayed after a
failure replaces its earlier output instead of doubling it. The checkpoint
holds the source offsets, so a restarted query continues where it stopped.
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators import requests as rq
from cardwise.operators.scoring import LinearForm, batch_score

OUTPUT_COLUMNS = ["name", "version", "id", "probability", "label"]


class FormCache:
    """Production forms keyed by (name, version); reloaded only when the
    serving versions change between batches."""

    def __init__(self, load_versions: Callable[[], dict], load_forms: Callable[[dict], list[LinearForm]]):
        self.load_versions, self.load_forms = load_versions, load_forms
        self.versions: dict | None = None
        self.forms: list[LinearForm] = []
        self.reloads = 0

    def current(self) -> list[LinearForm]:
        serving = self.load_versions()
        if serving != self.versions:
            self.forms = self.load_forms(serving)
            self.versions = serving
            self.reloads += 1
        return self.forms


def stream_score(spark: SparkSession, source: DataFrame, cache: FormCache, out_dir: str,
                 checkpoint: str, available_now: bool = True, max_files: int | None = None):
    """Score a streaming transaction source into ``out_dir/batch=<id>``."""
    def each(batch: DataFrame, batch_id: int):
        scored = batch_score(batch, cache.current())
        scored.select(*OUTPUT_COLUMNS).write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    w = source.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_output(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(out_dir).drop("batch")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)   # no batch has been written


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder, or over one file (its folder,
    filtered to that file name)."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        r = r.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return r.parquet(path)


RESPONSE_SCHEMA = ("request_id bigint, received_at timestamp, model_name string, model_version string, "
                   "predictions array<struct<label:int,probability:double>>")
REJECT_SCHEMA = "request_id bigint, received_at timestamp, reason string"


def serving_versions(batch: DataFrame, timeline: DataFrame) -> DataFrame:
    """Attach the version serving at each row's received_at; NULL when none was.

    Intervals are listed under each day they touch, so the join has the day as its key
    and compares a row only with that day's intervals. Every row is kept once.
    """
    last = F.lit(batch.agg(F.max("received_at")).first()[0]).cast("timestamp")
    days = (timeline.where(F.col("from_ts") <= last)
            .select(F.col("version").alias("serving_version"), "from_ts", "to_ts",
                    F.explode(F.sequence(F.to_date("from_ts"), F.to_date(F.least("to_ts", last)))).alias("_day")))
    serving = (F.to_date("received_at") == F.col("_day")) & (F.col("received_at") >= F.col("from_ts")) & \
        (F.col("to_ts").isNull() | (F.col("received_at") < F.col("to_ts")))
    return batch.join(days, serving, "left").drop("_day")


def score_as_of(requests: DataFrame, timeline: DataFrame, forms: dict[int, LinearForm],
                model_name: str) -> tuple[DataFrame, DataFrame]:
    """Score each accepted request with the version serving at its received_at.

    Returns (answered, refused): refused holds validation failures with their
    reason and accepted requests with no serving version with weights
    (reason ``no_model``).
    """
    p = rq.parse_requests(requests)
    ok = serving_versions(rq.accepted(p), timeline)
    usable = F.col("serving_version").isin(*forms.keys()) if forms else F.lit(False)
    preds = F.lit(None).cast("array<struct<label:int,probability:double>>")
    for v, form in forms.items():
        own = F.col("serving_version") == v
        preds = F.when(own, rq.predictions_array(form, F.when(own, F.col("_maps")))).otherwise(preds)
    answered = ok.where(usable).select("request_id", "received_at", F.lit(model_name).alias("model_name"),
                                       F.col("serving_version").cast("string").alias("model_version"),
                                       preds.alias("predictions"))
    no_model = ok.where(~usable | F.col("serving_version").isNull()).select(
        "request_id", "received_at", F.lit("no_model").alias("reason"))
    bad = rq.rejected(p).select("request_id", "received_at", "reason")
    return answered, bad.unionByName(no_model)


def stream_request_score(spark: SparkSession, source: DataFrame, timeline: DataFrame,
                         forms: dict[int, LinearForm], model_name: str, out_dir: str, checkpoint: str):
    """Score each accepted request with the version serving at its received_at;
    rejected requests (and those with no serving model) go to ``rejected``."""
    return _answer_batches(source, lambda batch: score_as_of(batch, timeline, forms, model_name), out_dir, checkpoint)


def stream_answers(source: DataFrame, production_form: Callable, model_name: str, out_dir: str, checkpoint: str):
    """Answer each accepted request with the form that ``production_form`` gives for its batch."""
    return _answer_batches(source, lambda batch: rq.request_score(batch, production_form(), model_name), out_dir, checkpoint)


def _answer_batches(source: DataFrame, answer: Callable, out_dir: str, checkpoint: str):
    def each(batch: DataFrame, batch_id: int):
        answered, refused = answer(batch)
        answered.write.mode("overwrite").parquet(os.path.join(out_dir, "responses", f"batch={batch_id}"))
        refused.write.mode("overwrite").parquet(os.path.join(out_dir, "rejected", f"batch={batch_id}"))

    return (source.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
