"""Query functions over a folder of tables: each takes (spark, tables_dir),
reads the tables it needs and returns the result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators import calibration, metrics, monitoring, profile, registry, requests, scoring, tracking, validate
from cardwise.plans.forms import load_forms, production_forms
from cardwise.schema import FEATURES, KEY, LABEL
from cardwise.session import written
from cardwise.sources.tables import read_table

CHAMPION = "card-fraud-champion"


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


# Validation and profiling of the transaction table.

def required_columns_of_transactions(spark, d, required=None):
    return validate.required_column_check(_t(spark, d, "card_txns"), required)


def invalid_labels_of_transactions(spark, d):
    return validate.invalid_target_values(_t(spark, d, "card_txns"))


def validation_report_of_transactions(spark, d):
    return validate.validation_report(_t(spark, d, "card_txns"))


def features_of_transactions(spark, d):
    return validate.feature_projection(_t(spark, d, "card_txns"))


def profile_of_transactions(spark, d):
    return profile.table_profile(_t(spark, d, "card_txns"))


def duplicates_of_transactions(spark, d):
    return profile.duplicate_count(_t(spark, d, "card_txns"))


def preview_of_transactions(spark, d, n=3):
    return profile.preview_rows(_t(spark, d, "card_txns"), n)


def classes_of_transactions(spark, d):
    return profile.class_distribution(_t(spark, d, "card_txns"))


def amount_boxes(spark, d):
    return profile.amount_box_stats(_t(spark, d, "card_txns"))


def amount_boxes_approx(spark, d):
    return profile.amount_box_stats_approx(_t(spark, d, "card_txns"))


def correlations_of_transactions(spark, d):
    return profile.correlation_matrix(_t(spark, d, "card_txns"))


def label_correlation_ranking(spark, d, k=10):
    return profile.target_correlation_topk(_t(spark, d, "card_txns"), k)


def class_densities(spark, d):
    t = _t(spark, d, "card_txns")
    return profile.class_density(t, profile.density_features(t, 6))


def class_densities_binned(spark, d):
    t = _t(spark, d, "card_txns")
    return profile.class_density_binned(t, profile.density_features(t, 6))


# Evaluation of logged predictions.

def run_threshold_metrics(spark, d):
    return metrics.threshold_metrics(_t(spark, d, "predictions"), ["run_id"])


def run_operating_thresholds(spark, d):
    return metrics.operating_threshold(_t(spark, d, "predictions"), ["run_id"])


def run_roc_auc(spark, d):
    return metrics.roc_auc(_t(spark, d, "predictions"), ["run_id"])


def run_average_precision(spark, d):
    return metrics.average_precision(_t(spark, d, "predictions"), ["run_id"])


def run_metric_bundle(spark, d):
    return metrics.metric_bundle(_t(spark, d, "predictions"), ["run_id"])


def run_roc_auc_binned(spark, d):
    return metrics.roc_auc(_t(spark, d, "predictions"), ["run_id"], exact=False)


def run_average_precision_binned(spark, d):
    return metrics.average_precision(_t(spark, d, "predictions"), ["run_id"], exact=False)


def run_calibration(spark, d):
    return calibration.calibrated_scores(_t(spark, d, "predictions"))


# Run tracker.

def current_run_metrics(spark, d):
    return tracking.latest_run_metrics(_t(spark, d, "run_metrics"))


def _candidates(spark, d):
    return tracking.candidates(_t(spark, d, "runs"), _t(spark, d, "run_tags"), _t(spark, d, "run_metrics"))


def best_candidates(spark, d, metric="f1"):
    return tracking.pick_best(_candidates(spark, d), metric)


def candidate_leaderboard(spark, d):
    return tracking.model_leaderboard(_candidates(spark, d))


def run_history_table(spark, d):
    return tracking.run_history(_t(spark, d, "runs"), _t(spark, d, "run_params"),
                                _t(spark, d, "run_metrics"), _t(spark, d, "run_tags"))


def execution_summaries(spark, d):
    return tracking.execution_summary(_t(spark, d, "runs"), _t(spark, d, "run_tags"),
                                      _t(spark, d, "run_metrics"), _t(spark, d, "model_versions"))


# Registry.

def registry_versions(spark, d):
    return registry.registry_state(_t(spark, d, "model_versions"))


def version_stage_history(spark, d):
    return registry.stage_history(_t(spark, d, "model_versions"))


def serving_timeline(spark, d):
    return registry.production_as_of(_t(spark, d, "model_versions"))


def production_models(spark, d, stage="Production", metric="f1"):
    return registry.production_lookup(_t(spark, d, "model_versions"), _t(spark, d, "run_metrics"), stage, metric)


def executions_of(runs: DataFrame, run_tags: DataFrame) -> DataFrame:
    """(execution_id, registered_model, started_at) of each training execution."""
    tags = tracking.run_tag_columns(run_tags, ["registered_model", "execution_id"])
    return (runs.join(tags.where(F.col("execution_id").isNotNull()), "run_id")
            .groupBy("execution_id").agg(F.max("registered_model").alias("registered_model"),
                                         F.min("started_at").alias("started_at")))


def promotion_decisions(spark, d, metric="f1", min_delta=0.0):
    runs, tags, mets = _t(spark, d, "runs"), _t(spark, d, "run_tags"), _t(spark, d, "run_metrics")
    best = tracking.pick_best(tracking.candidates(runs, tags, mets), metric)
    lookup = registry.production_lookup(_t(spark, d, "model_versions"), mets, metric=metric)
    return registry.promotion_gate(best, executions_of(runs, tags), lookup, metric, min_delta)


def promotion_history(spark, d, metric="f1", min_delta=0.0):
    """Every training execution's winner against the version serving when its candidates ended."""
    runs, tags, mets = _t(spark, d, "runs"), _t(spark, d, "run_tags"), _t(spark, d, "run_metrics")
    of = tracking.run_tag_columns(tags).where(F.col("stage") == "candidate").select("run_id", "execution_id")
    decided = runs.join(of, "run_id").groupBy("execution_id").agg(F.max("ended_at").alias("decided_at"))
    winners = tracking.pick_best(tracking.candidates(runs, tags, mets), metric)
    return registry.promotion_audit(winners, decided, _t(spark, d, "model_versions"), mets, metric, min_delta)


# Scoring with registered versions.

def registered_forms(spark, d):
    """Linear forms of every registered version that has weights."""
    return scoring.version_forms(_t(spark, d, "model_weights"), _t(spark, d, "model_scalers"),
                                 _t(spark, d, "model_versions"))


def production_performance(spark, d):
    """Monthly metrics of labelled transactions scored with the version then in Production."""
    versions, txns = _t(spark, d, "model_versions"), _t(spark, d, "card_txns")
    names = [r["name"] for r in versions.select("name").distinct().orderBy("name").collect()]
    rows = (txns.where(scoring.complete_rows(txns) & F.col(LABEL).isin(0, 1))
            .join(_t(spark, d, "txn_times"), KEY)
            .withColumn("month", monitoring.utc_month(F.col("occurred_at"))).withColumnRenamed(LABEL, "label"))
    scored = scoring.score_as_served(rows, registry.production_as_of(versions), names, registered_forms(spark, d),
                                     "occurred_at", ["month", "label"])
    return monitoring.monthly_performance(written(scored, "as-served"))


def version_drift(spark, d):
    return monitoring.version_score_drift(_t(spark, d, "card_txns"), _t(spark, d, "txn_times"), registered_forms(spark, d))


def serving_input_drift(spark, d):
    """Monthly distance between the features sent for scoring and the labelled transactions."""
    served = requests.request_defaults(_t(spark, d, "score_requests"))
    served = written(served.select(monitoring.utc_month(F.col("received_at")).alias("month"), *FEATURES), "served-inputs")
    return monitoring.input_drift(_t(spark, d, "card_txns"), served)


def production_batch_score(spark, d, registry_dir=None):
    """All transactions scored with each name's Production version, of any family; the registry
    is that of ``registry_dir`` or lies beside the transactions."""
    return scoring.batch_score(_t(spark, d, "card_txns"), production_forms(spark, registry_dir or d))


def reasons_of_flags(spark, d):
    """The features that raised the score of every transaction that a Production version flags. Boosted
    trees have no contributions that add up by feature, so their versions are left out."""
    forms = [f for f in production_forms(spark, d) if isinstance(f, scoring.LinearForm)]
    return scoring.flag_reasons(_t(spark, d, "card_txns"), forms)


def champion_form(spark, registry_dir, name=CHAMPION):
    return next(iter(production_forms(spark, registry_dir, name)), None)


# Scoring requests.

def validated_requests(spark, d):
    return requests.request_validation(_t(spark, d, "score_requests"))


def expanded_requests(spark, d):
    return requests.request_defaults(_t(spark, d, "score_requests"))


def answered_requests(spark, d, name=CHAMPION):
    responses, _ = requests.request_score(_t(spark, d, "score_requests"), champion_form(spark, d, name), name)
    return responses


def rejected_requests_per_day(spark, d):
    return requests.rejection_summary(requests.request_validation(_t(spark, d, "score_requests")))


def repeated_requests(spark, d):
    return requests.duplicate_requests(_t(spark, d, "score_requests"))


def serving_daily(spark, d, name=CHAMPION):
    """Daily summary of what the serving versions of ``name`` answered, each
    request scored with the version in Production at its received_at."""
    from cardwise.streaming.scoring import score_as_of
    versions = _t(spark, d, "model_versions")
    timeline = registry.production_as_of(versions).where(F.col("name") == name)
    used = timeline.select("name", "version").distinct()
    forms = {f.version: f for f in load_forms(spark, d, used)}
    answered, _ = score_as_of(_t(spark, d, "score_requests"), timeline, forms, name)
    return requests.serving_daily_summary(answered)
