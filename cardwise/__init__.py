"""cardwise: distributed data work for card-payment fraud models on Spark.

The package validates and profiles labelled transaction tables, makes exact
seeded splits, fits the amount scaler, trains and tunes MLlib classifiers,
computes exact (and bounded-error) evaluation metrics, reads the run tracker
and the model registry as tables, decides promotions, and scores transactions
in batch or with Structured Streaming.

Every operator is a function from DataFrames to a DataFrame; jobs in
``cardwise.plans`` chain them and write their outputs.
"""

__version__ = "0.1.0"
