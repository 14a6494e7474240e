"""Joining large tables with small ones whose size is measured first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a table is sent to every task.
BROADCAST_ROWS = 20_000


def measured(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``table``, computed once and marked for a broadcast join if it has at most ``most``
    rows, so that the other side of the join is not shuffled. A larger one is returned
    as it is and joins by a shuffle."""
    rows = table.limit(most + 1).toArrow()
    if rows.num_rows > most:
        return table
    return F.broadcast(table.sparkSession.createDataFrame(rows, table.schema))
