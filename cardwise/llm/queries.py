"""The corpus operators over the tables of a folder: functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwise.llm import byte_bpe, exact_dedup, lm_scoring, mixing, packing, quality, secret_scan, simhash, token_counts, url_filter
from cardwise.sources.tables import read_table


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mixing.mixed_words(read_table(spark, tables_dir, "documents"))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    return secret_scan.secret_report(read_table(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_dedup.mark_copies(read_table(spark, tables_dir, "documents"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lm_scoring.score_documents(read_table(spark, tables_dir, "documents"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece went, with a checksum in place of its token ids."""
    return packing.pack(read_table(spark, tables_dir, "documents")).drop("ids")


def context_limit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_counts.context_limits(read_table(spark, tables_dir, "documents"))


def rated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    return quality.rate_documents(docs, quality.fit_line_field(docs, read_table(spark, tables_dir, "labels")))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return simhash.link_documents(read_table(spark, tables_dir, "documents"))


def encoded_and_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return byte_bpe.round_trip_digests(read_table(spark, tables_dir, "documents"))
