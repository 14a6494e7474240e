"""The model registry as an append-only table of stage-change events.

A version's current stage is the stage of its latest event (by changed_at, then
event_id). Everything below is derived from that rule, for every registered
name at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions import tasks

PRODUCTION = "Production"


def registry_state(versions: DataFrame) -> DataFrame:
    """Current stage and history bounds of every (name, version)."""
    latest = F.max_by(F.struct("run_id", "stage", "changed_at"), F.struct("changed_at", "event_id"))
    s = versions.groupBy("name", "version").agg(
        latest.alias("l"), F.min("changed_at").alias("created_at"),
        F.count_distinct("stage", "changed_at").alias("events"))
    return s.select("name", "version", F.col("l.run_id").alias("run_id"),
                    F.col("l.stage").alias("current_stage"), "created_at",
                    F.col("l.changed_at").alias("last_changed_at"),
                    F.col("events").cast("bigint").alias("events"))


def production_versions(versions: DataFrame, stage: str = PRODUCTION) -> DataFrame:
    """Per name, the highest version whose current stage is ``stage``."""
    cur = registry_state(versions).where(F.col("current_stage") == stage)
    return cur.groupBy("name").agg(F.max_by(F.struct("version", "run_id"), "version").alias("v")) \
              .select("name", F.col("v.version").alias("version"), F.col("v.run_id").alias("run_id"))


def _dedup_events(versions: DataFrame) -> DataFrame:
    """Events with repeated (stage, changed_at) pairs of a version merged into
    their earliest record."""
    return versions.groupBy("name", "version", "stage", "changed_at").agg(
        F.min("event_id").alias("event_id"), F.max_by("run_id", "event_id").alias("run_id"))


def stage_history(versions: DataFrame) -> DataFrame:
    """Intervals each version spent in each stage; consecutive equal stages merge."""
    ev = _dedup_events(versions)
    w = Window.partitionBy("name", "version").orderBy("changed_at", "event_id")
    ev = ev.withColumn("_prev", F.lag("stage").over(w))
    kept = ev.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("stage")))
    return kept.select("name", "version", "stage", F.col("changed_at").alias("from_ts"),
                       F.lead("changed_at").over(w).alias("to_ts"))


def production_as_of(versions: DataFrame) -> DataFrame:
    """Maximal intervals [from_ts, to_ts) during which a name's serving version
    (highest version in Production) stays the same.

    The serving version is a maximum over a changing set, which window
    functions cannot maintain, so each name's event log (registry-sized, one
    group per registered name) is swept in a pandas task.
    """
    ev = versions.select("name", "version", "stage", "changed_at", "event_id")
    return ev.groupBy("name").applyInPandas(
        tasks.serving_timeline, "name string, version bigint, from_ts timestamp, to_ts timestamp")


def promotion_gate(cands_best: DataFrame, executions: DataFrame, lookup: DataFrame,
                   metric: str = "f1", min_delta: float = 0.0) -> DataFrame:
    """Per name: does the newest execution's best candidate replace Production?

    ``cands_best``: pick_best winners (execution_id, registered_model, run_id,
    family, value); ``executions``: (execution_id, registered_model, started_at);
    ``lookup``: production_lookup. The comparison is in double precision.
    """
    w = Window.partitionBy("registered_model").orderBy(F.col("started_at").desc(), F.col("execution_id").desc())
    newest = (executions.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1)
              .select("execution_id"))
    cand = (cands_best.join(newest, "execution_id")
            .where(F.col("value").isNotNull())
            .select(F.col("registered_model").alias("name"), F.col("run_id").alias("candidate_run_id"),
                    F.col("family").alias("candidate_family"), F.col("value").alias("candidate_metric")))
    inc = lookup.select("name", F.col("version").alias("incumbent_version"),
                        F.col("metric_value").alias("incumbent_metric"))
    j = cand.join(inc, "name", "left")
    delta = F.lit(float(min_delta)).cast("double")
    promoted = F.col("incumbent_metric").isNull() | \
        ((F.col("candidate_metric") - F.col("incumbent_metric")) >= delta)
    return j.select("name", "candidate_run_id", "candidate_family", "candidate_metric",
                    "incumbent_version", "incumbent_metric", F.lit(metric).alias("metric"),
                    delta.alias("min_delta"), promoted.alias("promoted"),
                    F.when(F.col("incumbent_metric").isNull(), F.lit("no_production"))
                     .when(promoted, F.lit("beats")).otherwise(F.lit("did_not_beat")).alias("reason_code"))


def promotion_events(decisions: DataFrame, versions: DataFrame) -> DataFrame:
    """Version events a promotion appends: the new version as None and as
    Production, and the previous Production version as Archived."""
    top = versions.groupBy("name").agg(F.max("version").alias("_max"))
    prom = decisions.where(F.col("promoted")).join(top, "name", "left") \
        .withColumn("new_version", F.coalesce("_max", F.lit(0)) + 1)
    new_none = prom.select("name", F.col("new_version").alias("version"),
                           F.col("candidate_run_id").alias("run_id"), F.lit("None").alias("stage"))
    new_prod = prom.select("name", F.col("new_version").alias("version"),
                           F.col("candidate_run_id").alias("run_id"), F.lit(PRODUCTION).alias("stage"))
    prev = production_versions(versions).select("name", F.col("version").alias("pv"), F.col("run_id").alias("prun"))
    archived = prom.join(prev, "name").select("name", F.col("pv").alias("version"),
                                              F.col("prun").alias("run_id"), F.lit("Archived").alias("stage"))
    events = new_none.unionByName(new_prod).unionByName(archived)
    # Ids go on from the last one: a new version is None before it is in Production.
    last = versions.agg(F.coalesce(F.max("event_id"), F.lit(0)).alias("_last"))
    order = Window.orderBy("name", F.array_position(F.array(*map(F.lit, ("None", PRODUCTION, "Archived"))), F.col("stage")))
    return (events.crossJoin(F.broadcast(last))
            .select((F.col("_last") + F.row_number().over(order)).alias("event_id"), "name", "version", "run_id", "stage"))


# DuckDB SQL stating what these queries return, over views model_versions and run_metrics; the tests compare with it.

_CURRENT_SQL = """
cur AS (SELECT name, version, run_id, stage, changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY name, version ORDER BY changed_at DESC, event_id DESC) AS rk
  FROM model_versions) WHERE rk = 1)"""

REGISTRY_STATE_SQL = f"""
WITH {_CURRENT_SQL},
b AS (SELECT name, version, min(changed_at) AS created_at,
             count(DISTINCT (stage, changed_at))::BIGINT AS events
      FROM model_versions GROUP BY name, version)
SELECT cur.name, cur.version, cur.run_id, cur.stage AS current_stage, b.created_at,
       cur.changed_at AS last_changed_at, b.events
FROM cur JOIN b USING (name, version)
"""

PRODUCTION_LOOKUP_SQL = f"""
WITH {_CURRENT_SQL},
prod AS (SELECT name, max(version) AS version FROM cur WHERE stage = 'Production' GROUP BY name),
pv AS (SELECT p.name, p.version, c.run_id FROM prod p JOIN cur c USING (name, version)),
lm AS (SELECT run_id, value FROM (
         SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY step DESC, logged_at DESC, value DESC) AS rk
         FROM run_metrics WHERE key = 'f1') WHERE rk = 1),
names AS (SELECT DISTINCT name FROM model_versions)
SELECT n.name, pv.version, pv.run_id, CASE WHEN NOT isnan(lm.value) THEN lm.value END AS metric_value
FROM names n LEFT JOIN pv USING (name) LEFT JOIN lm ON lm.run_id = pv.run_id
"""

STAGE_HISTORY_SQL = """
WITH d AS (SELECT name, version, stage, changed_at, min(event_id) AS event_id
           FROM model_versions GROUP BY name, version, stage, changed_at),
o AS (SELECT *, lag(stage) OVER (PARTITION BY name, version ORDER BY changed_at, event_id) AS prev FROM d),
k AS (SELECT * FROM o WHERE prev IS NULL OR prev <> stage)
SELECT name, version, stage, changed_at AS from_ts,
       lead(changed_at) OVER (PARTITION BY name, version ORDER BY changed_at, event_id) AS to_ts
FROM k
"""

PRODUCTION_AS_OF_SQL = """
WITH pts AS (SELECT DISTINCT name, changed_at AS t FROM model_versions),
st AS (SELECT p.name, p.t, e.version, e.stage,
              row_number() OVER (PARTITION BY p.name, p.t, e.version ORDER BY e.changed_at DESC, e.event_id DESC) AS rk
       FROM pts p JOIN model_versions e ON e.name = p.name AND e.changed_at <= p.t),
serv AS (SELECT name, t, max(version) FILTER (WHERE stage = 'Production' AND rk = 1) AS v FROM st GROUP BY name, t),
chg AS (SELECT *, lag(v) OVER (PARTITION BY name ORDER BY t) AS pv,
               row_number() OVER (PARTITION BY name ORDER BY t) AS i FROM serv),
starts AS (SELECT name, t, v FROM chg WHERE (i = 1 AND v IS NOT NULL) OR (i > 1 AND v IS DISTINCT FROM pv)),
iv AS (SELECT name, v AS version, t AS from_ts, lead(t) OVER (PARTITION BY name ORDER BY t) AS to_ts FROM starts)
SELECT name, version, from_ts, to_ts FROM iv WHERE version IS NOT NULL
"""
