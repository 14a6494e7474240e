"""Jobs: query functions of (spark, tables_dir) over the named tables, and the
staged training jobs (ingest, preprocess, tune, train, register)."""
