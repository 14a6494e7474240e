"""The whole exploratory analysis of a transaction table as one long table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.operators import profile


def exploration_report(txns: DataFrame, split: DataFrame | None = None, k: int = 10) -> DataFrame:
    """One row per result row of every section: (section, record as JSON).

    Sections: profile, duplicates, classes, amount boxes, correlation ranking,
    densities of the six most label-correlated features, and split balance
    when a split is given. Each section is its own distributed query.
    """
    sections = {
        "profile": profile.table_profile(txns),
        "duplicates": profile.duplicate_count(txns),
        "classes": profile.class_distribution(txns),
        "amount_boxes": profile.amount_box_stats(txns),
        "correlation_ranking": profile.target_correlation_topk(txns, k),
        "densities": profile.class_density(txns, profile.density_features(txns, 6)),
    }
    if split is not None:
        sections["split_balance"] = profile.split_balance(split)
    out = None
    for name, df in sections.items():
        part = df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("record"))
        out = part if out is None else out.unionByName(part)
    return out
