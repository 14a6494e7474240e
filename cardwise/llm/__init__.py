"""Preparing text corpora for language-model training: mixing, secret scans,
deduplication, scoring, chat formatting, URL filters, packing and quality rules."""
