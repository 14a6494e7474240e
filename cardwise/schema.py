"""Column roles of the transaction table and names shared across modules."""

from __future__ import annotations

# The 28 anonymised components, then the amount: the model input, in training order.
V_COLUMNS = [f"V{i}" for i in range(1, 29)]
AMOUNT = "Amount"
FEATURES = V_COLUMNS + [AMOUNT]
LABEL = "Class"
KEY = "id"

# Columns a transaction table must carry before it may be staged.
REQUIRED = FEATURES + [LABEL]
# Column order of a written snapshot.
STANDARD_COLUMNS = [KEY] + FEATURES + [LABEL]

# Model families in their fixed order; the order breaks metric ties.
FAMILIES = ["logistic_regression", "xgboost", "lightgbm"]

# Evaluation metrics in report order.
METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc", "avg_precision"]

# Terms of a linear scoring form.
TERMS = ["intercept"] + FEATURES
