"""Parquet table access.

Each table is one Parquet dataset named ``<base>/<name>.parquet``.  Callers
select only the columns they need; Catalyst prunes the scan to them and
pushes filters into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    spark.conf.set("spark.sql.session.timeZone", "UTC")  # hours and days of every job are UTC
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def stream_source(base_dir: str, name: str) -> str:
    """Path pattern for reading a table as a file stream.

    File streams need a folder or a glob; the one-character class matches the
    table whether it is stored as a single file or as a folder of files.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"
