"""Intermediate tables in the shared work folder, and joins whose broadcast side is measured first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.session import materialize

#: Rows of a narrow table (a few numbers each, about 64 bytes in a hash table) that may be broadcast.
BROADCAST_ROWS = 1_000_000


#: Rows with whole texts that a Python task gets at a time.
TEXT_ROWS = 1_000
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to a new shared folder and read it back: lost executors lose nothing."""
    return materialize(df, name)


def stored_from_texts(df: DataFrame, name: str, rows: int = TEXT_ROWS) -> DataFrame:
    """`stored` for a table that Python tasks make of whole texts: they hold at most `rows` texts at a time."""
    conf = df.sparkSession.conf
    usual = conf.get(_BATCH)
    conf.set(_BATCH, str(min(rows, int(usual)) if int(usual) > 0 else rows))
    try:
        return stored(df, name)
    finally:
        conf.set(_BATCH, usual)


def narrow_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored narrow table for broadcast if it has at most `rows` rows; else it is shuffled."""
    return F.broadcast(df) if df.count() <= rows else df
