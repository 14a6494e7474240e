"""The staged training run: ingest → preprocess → tune → train → register.

Each stage reads the previous stage's written output and writes its own, then
records a completion marker holding a fingerprint of its inputs and
parameters. Restarting the run skips every stage whose marker matches and
re-runs a changed stage and all later ones, so no run, version event or report
is written twice.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators import metrics, models, registry, sampling
from cardwise.operators.scaling import scaler_values
from cardwise.plans import ingest as ingest_job
from cardwise.plans import preprocess as prep
from cardwise.plans.tracking_log import RunLog
from cardwise.schema import AMOUNT, FAMILIES, KEY, LABEL, METRICS
from cardwise.session import written

DECISION_SCHEMA = ("candidate_family string, candidate_metric double, incumbent_version bigint, "
                   "incumbent_metric double, metric string, min_delta double, promoted boolean, "
                   "new_version bigint, reason_code string")


REPORT_SCHEMA = DECISION_SCHEMA + ", decided_at timestamp, candidate_run_id string, explanation string"


# What later stages and readers need of each stage.
OUTPUTS = {"ingest": ["snapshot"], "preprocess": ["split", "scaler"], "tune": ["best_params"],
           "train": ["manifest"], "register": ["events", "report"]}


class StageError(RuntimeError):
    """Raised when a stage cannot run (e.g. a family was never tuned)."""


def _checked(families) -> list[str]:
    families = list(families)
    if not families:
        raise ValueError("no model families to tune")
    return [models.check_family(f) for f in families]


def _draws(family: str, n_trials: int, seed: int) -> list[dict]:
    rng = random.Random(f"{seed}:{family}")
    return [models.draw_params(family, rng) for _ in range(n_trials)]


def _tuning_rows(spark: SparkSession, train: DataFrame, work: str, seed: int) -> tuple[DataFrame, DataFrame]:
    """The fit and validation rows that all trials share, from a stratified subsample, written once."""
    sub = sampling.tuning_subsample(train.select(KEY, *[c for c in train.columns if c not in (KEY, "split")]),
                                    seed=seed)
    hold_path = os.path.join(work, "holdout")
    sampling.validation_holdout(sub, seed=seed).write.mode("overwrite").parquet(hold_path)
    hold = spark.read.parquet(hold_path)
    return hold.where(F.col("part") == "fit").drop("part"), hold.where(F.col("part") == "validation").drop("part")


def _validation_f1(trials: list[tuple[str, dict]], fit_rows: DataFrame, n_fit: int, val_rows: DataFrame, seed: int,
                   parallelism: int) -> list[float]:
    """The validation F1 of each family and parameters, fitted to the same rows."""
    def f1(fitted: models.FittedModel) -> float:
        scored = fitted.score(val_rows, keep=[KEY, LABEL]).withColumnRenamed(LABEL, "label")
        r = metrics.threshold_metrics(scored, []).first()
        return float(r["f1"]) if r is not None else 0.0

    fitted = models.fit_each(trials, fit_rows, seed=seed, n_rows=n_fit, parallelism=parallelism)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(f1, fitted))


def tune_models(spark: SparkSession, train: DataFrame, work: str, families=FAMILIES, n_trials: int = 5,
                seed: int = 42, log: RunLog | None = None, parallelism: int = 8) -> tuple[DataFrame, dict]:
    """Random search per family on a stratified subsample, scored by validation F1.

    The fit/validation holdout is computed once and written, then every trial
    reads it. Trials of boosted trees share their passes over the rows.
    Returns (one row per family and trial, best parameters per family).
    """
    families = _checked(families)
    fit_rows, val_rows = _tuning_rows(spark, train, work, seed)
    n_fit = fit_rows.count()
    jobs = [(fam, k, params) for fam in families for k, params in enumerate(_draws(fam, n_trials, seed))]

    scores = _validation_f1([(fam, params) for fam, _, params in jobs], fit_rows, n_fit, val_rows, seed, parallelism)
    results = [(*job, f1) for job, f1 in zip(jobs, scores)]

    best: dict = {}
    rows = []
    for fam in families:
        trials = [r for r in results if r[0] == fam]
        top = min(trials, key=lambda r: (-r[3], r[1]))
        best[fam] = top[2]
        study = log.start(f"{fam}_study") if log else None
        for _, k, params, f1 in trials:
            rows.append((fam, k, models.params_as_text(params), f1, k == top[1]))
            if log:
                rid = log.start(f"{fam}_trial_{k}", parent=study)
                log.log_params(rid, params)
                log.log_metrics(rid, {"val_f1": f1})
        if log:
            log.log_params(study, top[2])
            log.log_metrics(study, {"best_val_f1": top[3]})
    out = spark.createDataFrame(rows, "family string, trial int, params map<string,string>, "
                                      "val_f1 double, is_best boolean")
    return out, best


# One in so many rows is fitted on in each round of an elimination, by as many trials.
ROUNDS = (9, 3, 1)


def tune_by_elimination(spark: SparkSession, train: DataFrame, work: str, families=FAMILIES, rounds=ROUNDS,
                        seed: int = 42, log: RunLog | None = None, parallelism: int = 8) -> tuple[DataFrame, dict]:
    """Random search that gives more rows only to the settings that did best on fewer.

    A round with number r in ``rounds`` fits r trials per family on one in r of the fit rows of
    each class; those of an earlier round are among them. The best go on, ties to the lower
    trial, so all rounds together fit on ``len(rounds)`` times the fit rows. Every trial is
    scored on all validation rows.
    Returns (one row per family, round and trial fitted; best parameters per family).
    """
    families = _checked(families)
    fit_rows, val_rows = _tuning_rows(spark, train, work, seed)
    params = {(fam, k): p for fam in families for k, p in enumerate(_draws(fam, rounds[0], seed))}
    left, rows = list(params), []
    for number, (parts, goes_on) in enumerate(zip(rounds, [*rounds[1:], 1]), 1):
        sample = written(sampling.one_in(fit_rows, parts, seed), "tuning-round") if parts > 1 else fit_rows
        n = sample.count()
        scores = dict(zip(left, _validation_f1([(t[0], params[t]) for t in left], sample, n, val_rows, seed, parallelism)))
        kept = {t for fam in families
                for t in sorted((t for t in left if t[0] == fam), key=lambda t: (-scores[t], t[1]))[:goes_on]}
        rows += [(fam, number, k, models.params_as_text(params[fam, k]), n, scores[fam, k], (fam, k) in kept) for fam, k in left]
        left = [t for t in left if t in kept]
    best = {fam: params[fam, k] for fam, k in left}
    if log:
        for fam in families:
            study, runs = log.start(f"{fam}_study"), {}
            for _, number, k, _, _, f1, _ in [r for r in rows if r[0] == fam]:
                if k not in runs:
                    runs[k] = log.start(f"{fam}_trial_{k}", parent=study)
                    log.log_params(runs[k], params[fam, k])
                log.log_metrics(runs[k], {"val_f1": f1}, step=number)
            log.log_params(study, best[fam])
            log.log_metrics(study, {"best_val_f1": scores[next(t for t in left if t[0] == fam)]})
    out = spark.createDataFrame(rows, "family string, round int, trial int, params map<string,string>, rows bigint, "
                                      "val_f1 double, kept boolean")
    return out, best


def write_best_params(spark: SparkSession, best: dict, path: str) -> None:
    """Best parameters per family, as logged text."""
    spark.createDataFrame([(f, models.params_as_text(v)) for f, v in best.items()],
                          "family string, params map<string,string>").write.mode("overwrite").parquet(path)


def with_scaler(fitted: models.FittedModel, scaler: tuple[float, float]) -> PipelineModel:
    """The fitted pipeline preceded by the amount standardisation, so the saved
    unit scores raw rows."""
    mean, scale = scaler
    pre = [SQLTransformer(statement=f"SELECT *, ({AMOUNT} - {mean!r}) / {scale!r} AS _scaled FROM __THIS__"),
           SQLTransformer(statement=f"SELECT * EXCEPT ({AMOUNT}, _scaled), _scaled AS {AMOUNT} FROM __THIS__")]
    return PipelineModel(stages=pre + list(fitted.model.stages))


def train_candidates(spark: SparkSession, split: DataFrame, scaler: tuple[float, float], best: dict,
                     work: str, families=FAMILIES, seed: int = 42, log: RunLog | None = None,
                     parallelism: int = 3) -> DataFrame:
    """Refit every family with its best parameters on all training rows, evaluate
    on the test rows and mark the best by F1. Saves each model with its scaler
    and a manifest."""
    families = list(families)
    missing = [f for f in families if f not in best]
    if missing:
        raise StageError(f"no tuned parameters for: {', '.join(missing)}")
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    n_train = train.count()

    chosen = [(fam, dict(best[fam], **({"max_iter": 1000} if fam == "logistic_regression" else {}))) for fam in families]
    refitted = models.fit_each(chosen, train, seed=seed, n_rows=n_train, parallelism=parallelism)

    def run(trial, fitted):
        fam, params = trial
        path = os.path.join(work, "models", fam)
        with_scaler(fitted, scaler).write().overwrite().save(path)
        scored = fitted.score(test, keep=[KEY, LABEL]).select(
            F.lit(fam).alias("family"), F.col(LABEL).alias("label"), "prediction",
            F.col("probability").alias("score"))
        return fam, params, path, scored

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fitted = list(pool.map(run, chosen, refitted))
    scored = fitted[0][3]
    for f in fitted[1:]:
        scored = scored.unionByName(f[3])
    bundle = {r["family"]: r for r in metrics.metric_bundle(scored, ["family"]).collect()}
    rows = []
    for fam, params, path, _ in fitted:
        m = bundle.get(fam)
        vals = [None if m is None else m[k] for k in METRICS]
        rows.append([fam] + vals + [path, models.params_as_text(params)])
        if log:
            rid = log.start(f"{fam}_final", tags={"stage": "candidate", "model_name": fam})
            log.log_params(rid, params)
            log.log_metrics(rid, dict(zip(METRICS, vals)))
            rows[-1].append(rid)
        else:
            rows[-1].append(None)
    order = {f: i for i, f in enumerate(families)}
    winner = min(rows, key=lambda r: (r[4] is None, -(r[4] or 0.0), order[r[0]]))[0]
    manifest = spark.createDataFrame(
        [r[:7] + [r[0] == winner, r[7], r[8], r[9]] for r in rows],
        "family string, accuracy double, precision double, recall double, f1 double, roc_auc double, "
        "avg_precision double, is_best boolean, model_uri string, params map<string,string>, run_id string")
    manifest.write.mode("overwrite").parquet(os.path.join(work, "manifest"))
    return spark.read.parquet(os.path.join(work, "manifest"))


def register_candidate(spark: SparkSession, manifest: DataFrame, versions: DataFrame, run_metrics: DataFrame,
                       name: str, work: str, metric: str = "f1", min_delta: float = 0.0) -> DataFrame:
    """Decide on the manifest's best candidate against the name's Production
    version; on promotion append the new-version, Production and Archived
    events in one write; always write the decision report."""
    best = manifest.orderBy(F.desc_nulls_last(metric), F.desc("is_best"), "family").first()
    lookup = registry.production_lookup(versions, run_metrics, metric=metric).where(F.col("name") == name).first()
    inc_v = None if lookup is None else lookup["version"]
    inc_m = None if lookup is None else lookup["metric_value"]
    cand_m = None if best is None else best[metric]
    if best is None or cand_m is None:
        raise StageError("no candidate with a metric to register")
    promoted = inc_m is None or (float(cand_m) - float(inc_m)) >= float(min_delta)
    reason = "no_production" if inc_m is None else ("beats" if promoted else "did_not_beat")
    top = versions.where(F.col("name") == name).agg(F.max("version").alias("v")).first()["v"]
    new_version = (top or 0) + 1 if promoted else None
    events = []
    if promoted:
        events = [(name, new_version, best["run_id"], "None"), (name, new_version, best["run_id"], "Production")]
        if inc_v is not None:
            events.append((name, inc_v, lookup["run_id"], "Archived"))
    now = dt.datetime.now(dt.timezone.utc)
    last = versions.agg(F.max("event_id")).first()[0] or 0
    ev = spark.createDataFrame([(last + i, *e, now) for i, e in enumerate(events, 1)],
                               "event_id bigint, name string, version bigint, run_id string, stage string, "
                               "changed_at timestamp")
    ev.write.mode("overwrite").parquet(os.path.join(work, "events"))
    stored = spark.read.parquet(os.path.join(work, "events"))
    # The report is derived from what was written, not from the intent.
    done = stored.where(F.col("stage") == "Production").count() > 0
    outcome = f"version {new_version} goes to Production" if promoted else "the Production version stays"
    against = ("there is no Production model with this metric" if inc_m is None else
               f"Production has {inc_m:.6f}, a gain of {cand_m - inc_m:+.6f} where {min_delta:+.6f} is needed")
    explanation = f"The candidate's {metric} is {cand_m:.6f}; {against}: {outcome}."
    report = spark.createDataFrame(
        [(best["family"], float(cand_m), inc_v, inc_m, metric, float(min_delta), bool(promoted and done),
          new_version if done else None, reason, now, best["run_id"], explanation)],
        REPORT_SCHEMA)
    report.coalesce(1).write.mode("overwrite").json(os.path.join(work, "report"))
    return report.select(*[c.split()[0] for c in DECISION_SCHEMA.split(", ")])


def _fingerprint(*parts) -> str:
    return hashlib.sha256(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()[:32]


def content_fingerprint(df: DataFrame) -> str:
    """Row count and an order-independent hash sum of all rows (one scan)."""
    cells = [F.col(f"`{c}`") for c in df.columns]   # the hash alone passes over NULLs
    r = df.agg(F.count(F.lit(1)).alias("n"),
               F.sum(F.xxhash64(*cells, *[c.isNull() for c in cells]).cast("decimal(38,0)")).alias("h")).first()
    return f"{r['n']}:{r['h']}"


class TrainingRun:
    """One resumable execution of the training job in ``work``."""

    STAGES = ["ingest", "preprocess", "tune", "train", "register"]

    def __init__(self, spark: SparkSession, work: str, name: str, *, seed: int = 42, test_size: float = 0.2,
                 n_trials: int = 5, families=FAMILIES, metric: str = "f1", min_delta: float = 0.0,
                 document_target: str | None = None):
        self.spark, self.work, self.name = spark, work, name
        self.params = dict(seed=seed, test_size=test_size, n_trials=n_trials, families=list(families),
                           metric=metric, min_delta=min_delta)
        self.document_target = document_target
        self.execution_id = "ex-" + _fingerprint(work, name)[:10]
        self.ran: list[str] = []
        self.skipped: list[str] = []

    def _dir(self, stage):
        return os.path.join(self.work, stage)

    def _marker(self, stage):
        try:
            r = self.spark.read.json(os.path.join(self._dir(stage), "_stage")).first()
            return None if r is None else r["fingerprint"]
        except Exception:
            return None

    def _mark(self, stage, fp):
        self.spark.createDataFrame([(stage, fp)], "stage string, fingerprint string").coalesce(1) \
            .write.mode("overwrite").json(os.path.join(self._dir(stage), "_stage"))

    def _complete(self, stage) -> bool:
        """Whether all outputs of a stage can still be read."""
        try:
            for output in OUTPUTS[stage]:
                path = self.folder(stage, output)
                self.spark.read.text(path) if output == "report" else self.spark.read.parquet(path)
        except AnalysisException:
            return False
        return True

    def _stage(self, stage, fp, fn):
        if self._marker(stage) == fp and self._complete(stage):
            self.skipped.append(stage)
            return
        fn()
        self._mark(stage, fp)
        self.ran.append(stage)

    def run(self, raw: DataFrame, versions: DataFrame, run_metrics: DataFrame, stop_after: str | None = None):
        """Run every stage not already done; returns the decision DataFrame, or
        None when stopped early by ``stop_after``."""
        p, sp = self.params, self.spark
        fp = _fingerprint("ingest", content_fingerprint(raw))

        def ingest():
            ingest_job.ingest_snapshot(raw, os.path.join(self._dir("ingest"), "snapshot"),
                                       self.document_target, snapshot_format="parquet")
        self._stage("ingest", fp, ingest)
        if stop_after == "ingest":
            return None

        fp = _fingerprint(fp, "preprocess", p["seed"], p["test_size"])

        def preprocess():
            snap = sp.read.parquet(os.path.join(self._dir("ingest"), "snapshot"))
            prep.preprocess_split_write(snap, self._dir("preprocess"), p["test_size"], p["seed"])
        self._stage("preprocess", fp, preprocess)
        if stop_after == "preprocess":
            return None

        fp = _fingerprint(fp, "tune", p["seed"], p["n_trials"], p["families"])

        def tune():
            log = RunLog(self.name, self.execution_id)
            train = prep.split_side(sp, self._dir("preprocess"), "train")
            _, best = tune_models(sp, train, self._dir("tune"), p["families"], p["n_trials"], p["seed"], log)
            log.write(sp, os.path.join(self._dir("tune"), "tracker"))
            write_best_params(sp, best, os.path.join(self._dir("tune"), "best_params"))
        self._stage("tune", fp, tune)
        if stop_after == "tune":
            return None

        fp = _fingerprint(fp, "train")

        def train():
            log = RunLog(self.name, self.execution_id)
            best = {r["family"]: models.params_from_text(r["family"], r["params"])
                    for r in sp.read.parquet(os.path.join(self._dir("tune"), "best_params")).collect()}
            split = prep.read_split_table(sp, self._dir("preprocess"))
            scaler = scaler_values(prep.read_scaler(sp, self._dir("preprocess")))
            train_candidates(sp, split, scaler, best, self._dir("train"), p["families"], p["seed"], log)
            log.write(sp, os.path.join(self._dir("train"), "tracker"))
        self._stage("train", fp, train)
        if stop_after == "train":
            return None

        fp = _fingerprint(fp, "register", content_fingerprint(versions), content_fingerprint(run_metrics),
                          p["metric"], p["min_delta"])

        def register():
            manifest = sp.read.parquet(os.path.join(self._dir("train"), "manifest"))
            register_candidate(sp, manifest, versions, run_metrics, self.name, self._dir("register"),
                               p["metric"], p["min_delta"])
        self._stage("register", fp, register)
        return self.decision()

    def folder(self, stage: str, *inside: str) -> str:
        """Where a stage writes its outputs."""
        return os.path.join(self._dir(stage), *inside)

    def decision(self, with_run: bool = False) -> DataFrame:
        """The promotion decision; ``with_run`` adds the candidate's run id."""
        # NULL fields are left out of JSON, so the report is read by schema.
        rep = self.spark.read.schema(REPORT_SCHEMA).json(os.path.join(self._dir("register"), "report"))
        cols = [c.split() for c in DECISION_SCHEMA.split(", ")]
        return rep.select(*[F.col(n).cast(t).alias(n) for n, t in cols], *["candidate_run_id"] * with_run)
