"""The scoring forms of registered versions, linear or trees, read from a registry folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwise.operators import registry, scoring, trees
from cardwise.sources.tables import read_optional, read_table


def load_forms(spark: SparkSession, registry_dir: str, chosen: DataFrame) -> list:
    """Forms of the chosen (name, version) rows; versions with neither weights nor trees have none."""
    scalers = read_table(spark, registry_dir, "model_scalers")
    linear = scoring.version_forms(read_table(spark, registry_dir, "model_weights"), scalers, chosen)
    return linear + trees.tree_forms(read_optional(spark, registry_dir, "model_trees", trees.TREES_SCHEMA), scalers, chosen)


def production_forms(spark: SparkSession, registry_dir: str, name: str | None = None) -> list:
    """Forms of the version in Production of ``name``, or of every name."""
    serving = registry.production_versions(read_table(spark, registry_dir, "model_versions"))
    return load_forms(spark, registry_dir, serving if name is None else serving.where(serving["name"] == name))
