"""Scoring with the linear form of registered model versions.

A version's form is an intercept and one weight per feature, with Amount first
standardised by the version's scaler. The forms of the versions in use are
registry metadata (30 numbers each); they are read once on the driver and
compiled into plain column arithmetic, so scoring is a projection inside
whole-stage codegen with no join and no Python in the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.functions.columns import is_missing, sigmoid
from cardwise.schema import AMOUNT, FEATURES


@dataclass(frozen=True)
class LinearForm:
    name: str
    version: int
    intercept: float
    weights: dict
    mean: float | None
    scale: float | None

    def margin(self, value_of) -> Column:
        """intercept + Σ weight × value; ``value_of(feature)`` gives the column."""
        z = F.lit(self.intercept)
        for f in FEATURES:
            w = self.weights.get(f)
            if w is None:
                continue
            x = value_of(f)
            if f == AMOUNT and self.mean is not None:
                x = (x - F.lit(self.mean)) / F.lit(self.scale)
            z = z + F.lit(w) * x
        return z

    def probability(self, value_of=F.col) -> Column:
        return sigmoid(self.margin(value_of))

    def probabilities(self, items: Column, value_of) -> Column:
        """One probability per element of an array; ``value_of(element, feature)`` gives its values."""
        return F.transform(items, lambda m: self.probability(lambda f: value_of(m, f)))


def version_forms(weights: DataFrame, scalers: DataFrame, chosen: DataFrame) -> list[LinearForm]:
    """Linear forms of the chosen (name, version) rows that have weights.

    The result is one small record per version; reading it on the driver is
    reading the models themselves.
    """
    w = (weights.join(chosen.select("name", "version").distinct(), ["name", "version"])
         .groupBy("name", "version").agg(F.map_from_entries(F.collect_set(F.struct("term", "weight"))).alias("w")))
    s = scalers.where(F.col("column_name") == AMOUNT).groupBy("name", "version").agg(
        F.first("mean").alias("mean"), F.first("scale").alias("scale"))
    rows = w.join(s, ["name", "version"], "left").orderBy("name", "version").collect()
    return [LinearForm(r["name"], int(r["version"]), float(r["w"].get("intercept", 0.0)),
                       {k: float(v) for k, v in r["w"].items() if k != "intercept"},
                       None if r["mean"] is None else float(r["mean"]),
                       None if r["scale"] is None else float(r["scale"]))
            for r in rows]


def complete_rows(txns: DataFrame) -> Column:
    """Rows whose features are all present and not NaN."""
    ok = F.lit(True)
    for f in FEATURES:
        ok = ok & ~is_missing(f)
    return ok


def _form_params(f: LinearForm) -> Column:
    return F.struct(F.lit(f.name).alias("name"), F.lit(f.version).cast("bigint").alias("version"),
                    F.lit(f.intercept).cast("double").alias("b"),
                    F.array(*[F.lit(f.weights.get(c)).cast("double") for c in FEATURES]).alias("w"),
                    F.lit(f.mean).cast("double").alias("mean"), F.lit(f.scale).cast("double").alias("scale"))


def _inputs() -> list[Column]:
    return [F.col(c).alias(f"_x{i}") for i, c in enumerate(FEATURES)]


def _pair_probability(form: str = "_f") -> Column:
    """The probability that the parameters in column ``form`` give the inputs of the same row;
    NULL without a form."""
    z = F.col(f"{form}.b")
    for i, c in enumerate(FEATURES):
        x = F.col(f"_x{i}")
        if c == AMOUNT:
            x = F.when(F.col(f"{form}.mean").isNull(), x).otherwise((x - F.col(f"{form}.mean")) / F.col(f"{form}.scale"))
        z = z + F.coalesce(F.col(f"{form}.w")[i] * x, F.lit(0.0))
    return sigmoid(z)


def score_with_forms(rows: DataFrame, forms: list[LinearForm], keep: list[str]) -> DataFrame:
    """One output row per (input row, form): name, version, kept columns, p.

    Each row is paired with every form's parameters by exploding a literal
    array (no join), then one 29-term expression scores the pair; the generated
    code stays small however many forms there are. A missing weight counts 0.
    With no form the result is empty with the same schema.
    """
    if not forms:
        return rows.select(F.lit(None).cast("string").alias("name"), F.lit(None).cast("bigint").alias("version"),
                           *keep, F.lit(None).cast("double").alias("probability")).where(F.lit(False))
    pairs = rows.select(*keep, *_inputs(), F.explode(F.array(*[_form_params(f) for f in forms])).alias("_f"))
    # Emitted through a one-element generator: later steps read the computed
    # probability instead of inlining the 29-term expression at every use.
    out = F.struct(F.col("_f.name").alias("name"), F.col("_f.version").alias("version"),
                   *[F.col(k) for k in keep], _pair_probability().alias("probability"))
    return pairs.select(F.inline(F.array(out)))


def score_rivals(rows: DataFrame, rivals: list[tuple[LinearForm, LinearForm]], keep: list[str]) -> DataFrame:
    """One output row per (input row, pair of forms of one name): name, kept columns, and the
    probabilities ``champion`` and ``challenger``."""
    if not rivals:
        none = F.lit(None).cast("double")
        return rows.select(F.lit(None).cast("string").alias("name"), *keep, none.alias("champion"),
                           none.alias("challenger")).where(F.lit(False))
    forms = F.array(*[F.struct(_form_params(a).alias("a"), _form_params(b).alias("b")) for a, b in rivals])
    pairs = rows.select(*keep, *_inputs(), F.explode(forms).alias("_f"))
    out = F.struct(F.col("_f.a.name").alias("name"), *[F.col(k) for k in keep],
                   _pair_probability("_f.a").alias("champion"), _pair_probability("_f.b").alias("challenger"))
    return pairs.select(F.inline(F.array(out)))


def score_as_served(rows: DataFrame, timeline: DataFrame, names: list[str], forms: list[LinearForm],
                    at: str, keep: list[str]) -> DataFrame:
    """Each row once per registered name, scored with the version that served the name
    at the row's time ``at``: name, version, kept columns, probability.

    ``timeline`` has the intervals of ``production_as_of``. The probability is NULL when
    no version was serving or the serving one has no form. A name's intervals and their
    forms travel with its rows as one short array, so nothing is shuffled.
    """
    form_of = {(f.name, f.version): f for f in forms}
    spans = [F.struct(F.lit(r["name"]).alias("name"), F.lit(r["version"]).cast("bigint").alias("version"),
                      F.lit(r["a"]).cast("bigint").alias("a"), F.lit(r["b"]).cast("bigint").alias("b"),
                      _form_params(form_of[r["name"], r["version"]]).alias("form"))
             for r in timeline.select("name", "version", F.unix_micros("from_ts").alias("a"),
                                      F.unix_micros("to_ts").alias("b")).collect()
             if (r["name"], r["version"]) in form_of]
    time = F.unix_micros(at)
    serving = F.lit(None)
    if spans:
        serving = F.get(F.filter(F.array(*spans), lambda s: (s["name"] == F.col("_name")) & (s["a"] <= time)
                                 & (s["b"].isNull() | (time < s["b"]))), F.lit(0))["form"]
    named = rows.select(*dict.fromkeys([*keep, at]), *_inputs(), F.explode(F.array(*map(F.lit, names))).alias("_name"))
    if not spans:
        return named.select(F.col("_name").alias("name"), F.lit(None).cast("bigint").alias("version"), *keep,
                            F.lit(None).cast("double").alias("probability"))
    pairs = named.withColumn("_f", F.explode(F.array(serving)))
    return pairs.select(F.col("_name").alias("name"), F.col("_f.version").alias("version"), *keep,
                        _pair_probability().alias("probability"))


def batch_score(txns: DataFrame, forms: list, key: str = "id") -> DataFrame:
    """Every complete row scored by each form, linear or trees: name, version, id,
    probability, label = probability ≥ 0.5."""
    rows = txns.where(complete_rows(txns))
    scored = score_with_forms(rows, [f for f in forms if isinstance(f, LinearForm)], [key])
    for f in forms:
        if not isinstance(f, LinearForm):
            scored = scored.unionByName(rows.select(F.lit(f.name).alias("name"), F.lit(f.version).cast("bigint").alias("version"),
                                                    key, f.probability().alias("probability")))
    return scored.select("name", "version", key, "probability",
                         (F.col("probability") >= 0.5).cast("int").alias("label"))


def flag_reasons(txns: DataFrame, forms: list[LinearForm], top: int = 3, key: str = "id") -> DataFrame:
    """Why rows are flagged: for each form and each row with probability ≥ 0.5, the ``top`` features
    that raised its log-odds most above the mean of all scored rows, in order.

    A feature's contribution is its weight times the distance of its value from the mean; ties
    keep the training order. Rows with finite features are scored, repeated ones each time.
    """
    # One condition per column: the optimizer multiplies out what it knows of several at once.
    finite = reduce(Column.__and__, [F.abs(c) < float("inf") for c in FEATURES])
    rows = txns.where(complete_rows(txns) & finite)
    means = rows.agg(*[F.avg(c).alias(c) for c in FEATURES]).first()
    if not forms or means[0] is None:
        forms, means = [], dict.fromkeys(FEATURES, 0.0)
    scored = score_with_forms(rows, forms, [key, *FEATURES]).where("probability >= 0.5")
    # The amount's mean falls out of the difference of two standardised values, its scale does not.
    slope, mean, names = F.array(*[F.lit(0.0)] * len(FEATURES)), F.array(*[F.lit(means[c]) for c in FEATURES]), F.array(*map(F.lit, FEATURES))
    for f in forms:
        own = [f.weights.get(c, 0.0) / (f.scale if c == AMOUNT and f.mean is not None else 1.0) for c in FEATURES]
        slope = F.when((F.col("name") == f.name) & (F.col("version") == f.version), F.array(*map(F.lit, own))).otherwise(slope)
    parts = F.transform(F.array(*FEATURES), lambda x, i: F.struct((F.get("_slope", i) * (F.get(mean, i) - x)).alias("less"), i.alias("place")))
    ranked = scored.withColumn("_slope", slope).select(
        "name", "version", key, "probability", F.posexplode(F.slice(F.array_sort(parts), 1, top)).alias("_at", "_part"))
    return ranked.select("name", "version", key, "probability", (F.col("_at") + 1).alias("rank"),
                         F.get(names, F.col("_part.place")).alias("feature"), (F.lit(0.0) - F.col("_part.less")).alias("contribution"))


def _evaluate(rows: DataFrame, forms: list[LinearForm], label: str) -> DataFrame:
    from cardwise.operators.metrics import metric_bundle
    scored = score_with_forms(rows, forms, [label]).select(
        "name", "version", F.col(label).alias("label"),
        (F.col("probability") > 0.5).cast("int").alias("prediction"), F.col("probability").alias("score"))
    return metric_bundle(scored, ["name", "version"])


def version_backtest(rows: DataFrame, forms: list[LinearForm], label: str = "Class") -> DataFrame:
    """The six metrics of every form over the same labelled rows (prediction =
    probability > 0.5), one row per (name, version)."""
    return _evaluate(rows, forms, label)


def rivals(forms: list[LinearForm], production: DataFrame) -> list[tuple[LinearForm, LinearForm]]:
    """Per name: the forms of its Production version and of its highest other version. Names
    without both are left out."""
    by_name: dict[str, dict[int, LinearForm]] = {}
    for f in forms:
        by_name.setdefault(f.name, {})[f.version] = f
    found = []
    for r in production.orderBy("name").collect():
        have = by_name.get(r["name"], {})
        others = [v for v in have if v != r["version"]]
        if r["version"] in have and others:
            found.append((have[r["version"]], have[max(others)]))
    return found


def champion_challenger(rows: DataFrame, forms: list[LinearForm], production: DataFrame,
                        label: str = "Class") -> DataFrame:
    """Per name: the Production version against the highest other version with
    a scoring form, both evaluated on the same rows."""
    found = rivals(forms, production)
    pairs = [(a.name, a.version, b.version) for a, b in found]
    chosen = [f for pair in found for f in pair]
    spark = rows.sparkSession
    ev = _evaluate(rows, chosen, label)
    p = spark.createDataFrame(pairs, "name string, champion_version bigint, challenger_version bigint")
    ch = ev.select("name", F.col("version").alias("champion_version"), F.col("f1").alias("champion_f1"),
                   F.col("roc_auc").alias("champion_roc_auc"))
    cl = ev.select("name", F.col("version").alias("challenger_version"), F.col("f1").alias("challenger_f1"),
                   F.col("roc_auc").alias("challenger_roc_auc"))
    out = p.join(ch, ["name", "champion_version"]).join(cl, ["name", "challenger_version"])
    return out.select("name", "champion_version", "challenger_version", "champion_f1", "challenger_f1",
                      "champion_roc_auc", "challenger_roc_auc",
                      (F.col("challenger_f1") - F.col("champion_f1")).alias("f1_delta"))


# DuckDB SQL stating what these queries return, over the transaction and registry views; the tests compare with it.

_FEATURE_ORDER = FEATURES


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR NOT (isfinite({c}) OR isinf({c})))"


BATCH_SCORE_SQL = (
    "WITH cur AS (SELECT name, version, stage FROM (SELECT *, row_number() OVER (PARTITION BY name, version "
    "ORDER BY changed_at DESC, event_id DESC) AS rk FROM model_versions) WHERE rk = 1), "
    "prod AS (SELECT name, max(version) AS version FROM cur WHERE stage = 'Production' GROUP BY name), "
    "w AS (SELECT name, version, term, any_value(weight) AS weight FROM model_weights GROUP BY name, version, term), "
    "sc AS (SELECT name, version, any_value(mean) AS mean, any_value(scale) AS scale FROM model_scalers "
    "WHERE column_name = 'Amount' GROUP BY name, version), "
    "f AS (SELECT p.name, p.version, coalesce(max(CASE WHEN term = 'intercept' THEN weight END), 0) AS b, "
    + ", ".join(f"max(CASE WHEN term = '{c}' THEN weight END) AS w_{c}" for c in _FEATURE_ORDER)
    + " FROM prod p JOIN w USING (name, version) GROUP BY p.name, p.version), "
    "t AS (SELECT * FROM card_txns WHERE NOT (" + " OR ".join(_missing_sql(c) for c in _FEATURE_ORDER) + ")), "
    "z AS (SELECT f.name, f.version, t.id, b"
    + "".join(f" + coalesce(w_{c} * " + (
        "CASE WHEN sc.mean IS NULL THEN Amount ELSE (Amount - sc.mean) / sc.scale END" if c == "Amount" else c)
        + ", 0)" for c in _FEATURE_ORDER)
    + " AS z FROM f LEFT JOIN sc USING (name, version) CROSS JOIN t) "
    "SELECT name, version, id, 1 / (1 + exp(-z)) AS probability, (1 / (1 + exp(-z)) >= 0.5)::INT AS label FROM z")
