"""Run logging in the tracker's table layout (runs, run_params, run_metrics,
run_tags). A stage keeps its runs in memory (a few dozen rows of metadata) and
writes them once into its own folder, replacing any earlier attempt, so a
re-run stage never logs a run twice."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import SparkSession


class RunLog:
    def __init__(self, registered_model: str, execution_id: str, experiment_id: str = "0"):
        self.registered_model = registered_model
        self.execution_id = execution_id
        self.experiment_id = experiment_id
        self.runs, self.params, self.metrics, self.tags = [], [], [], []

    def start(self, run_name: str, parent: str | None = None, tags: dict | None = None) -> str:
        rid = uuid.uuid4().hex
        now = dt.datetime.now(dt.timezone.utc)
        self.runs.append([rid, self.experiment_id, run_name, parent, "FINISHED", "active", now, now])
        base = {"sys.run_name": run_name, "registered_model": self.registered_model,
                "execution_id": self.execution_id}
        if parent:
            base["sys.parent_run_id"] = parent
        base.update(tags or {})
        self.tags += [(rid, k, str(v)) for k, v in base.items()]
        return rid

    def log_params(self, rid: str, params: dict):
        self.params += [(rid, k, v if isinstance(v, str) else repr(v)) for k, v in params.items()]

    def log_metrics(self, rid: str, metrics: dict, step: int = 0):
        now = dt.datetime.now(dt.timezone.utc)
        self.metrics += [(rid, k, float(v), step, now) for k, v in metrics.items() if v is not None]

    def write(self, spark: SparkSession, folder: str):
        spark.createDataFrame(self.runs, "run_id string, experiment_id string, run_name string, "
                              "parent_run_id string, status string, lifecycle_stage string, "
                              "started_at timestamp, ended_at timestamp").write.mode("overwrite").parquet(
            os.path.join(folder, "runs"))
        spark.createDataFrame(self.params, "run_id string, key string, value string").write.mode(
            "overwrite").parquet(os.path.join(folder, "run_params"))
        spark.createDataFrame(self.metrics, "run_id string, key string, value double, step bigint, "
                              "logged_at timestamp").write.mode("overwrite").parquet(
            os.path.join(folder, "run_metrics"))
        spark.createDataFrame(self.tags, "run_id string, key string, value string").write.mode(
            "overwrite").parquet(os.path.join(folder, "run_tags"))
