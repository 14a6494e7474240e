"""DataFrame-to-DataFrame operators. Each module covers one area of the work:
validation, profiling, sampling, scaling, metrics, the run tracker, the model
registry, scoring, scoring requests and model fitting."""
