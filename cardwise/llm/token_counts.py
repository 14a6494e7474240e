"""Token totals for every context limit from an exact length histogram."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.tables import parts, staged, text_bytes, total_before
from cardwise.llm.tokens import TOKENIZER, word_ids


def length_histogram(docs: DataFrame, tokenizer: str = TOKENIZER) -> DataFrame:
    """``length`` in tokens and ``documents`` that have it; a null text has length 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        for batch in parts(batches):
            lengths, n = np.unique([len(encoder.encode(x)) for x in text_bytes(batch.column("text"))],
                                   return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(lengths.astype(np.int64)), pa.array(n)], ["length", "documents"])

    return (docs.select("text").mapInArrow(count, "length bigint, documents bigint")
            .groupBy("length").agg(F.sum("documents").alias("documents")))


def context_limits(docs: DataFrame, tokenizer: str = TOKENIZER) -> DataFrame:
    """What each context limit keeps of the corpus, for every length that occurs.

    ``documents`` have exactly ``max_tokens`` tokens, ``longer_documents`` more;
    ``truncated_tokens`` is the total when every text is cut at the limit, ``lost_tokens``
    what that drops, ``quantile`` the share of documents that fit. Between two rows only
    ``truncated_tokens`` changes, by ``longer_documents`` per token. No rows for an empty
    table.
    """
    lengths = staged(length_histogram(docs, tokenizer), "lengths").withColumn("tokens", F.expr("length * documents"))
    falling = -F.shiftright("length", 10)
    above = total_before(lengths, [], falling, [F.desc("length")], "documents", "longer_documents")
    above = total_before(above, [], falling, [F.desc("length")], "tokens", "longer_tokens")
    totals = lengths.agg(F.sum("documents").alias("all_documents"), F.sum("tokens").alias("all_tokens"))
    lost = F.col("longer_tokens") - F.col("length") * F.col("longer_documents")
    return above.crossJoin(F.broadcast(totals)).select(
        F.col("length").alias("max_tokens"), "documents", "longer_documents", (F.col("all_tokens") - lost).alias("truncated_tokens"),
        lost.alias("lost_tokens"), (1 - F.col("longer_documents") / F.col("all_documents")).alias("quantile"))
