"""Column expressions shared by the operators (all JVM-side built-ins)."""

from cardwise.functions.columns import (
    is_missing,
    portable_hash,
    sigmoid,
    safe_ratio,
    nan_as_null,
)

__all__ = ["is_missing", "portable_hash", "sigmoid", "safe_ratio", "nan_as_null"]
