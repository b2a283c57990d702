"""Keyed upserts into versioned Parquet tables.

A stored table is a folder of complete snapshots `v=000001`, `v=000002`, ...
An upsert merges new rows into the current snapshot and writes the result as
the next snapshot; readers always take the newest snapshot with a `_SUCCESS`
marker, so a snapshot is published only when complete and no path that may
be being read is ever overwritten.  One writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODES = ("update", "ignore", "replace")


def merge_rows(old: DataFrame, new: DataFrame, key: list[str], mode: str = "update",
               columns: list[str] | None = None) -> DataFrame:
    """Every key of `old` or `new` once; keys in both resolved by `mode`.

    update: listed columns (default all non-key columns) from `new`, others
    from `old`; ignore: `old` row; replace: `new` row.  A null new value
    overwrites in update and replace.  Keys are compared null-safely.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    measures = [c for c in old.columns if c not in key]
    listed = set(columns or measures)
    o = old.select(*[F.col(k).alias(f"_ok_{k}") for k in key], *[F.col(c).alias(f"_o_{c}") for c in measures],
                   F.lit(True).alias("_in_old"))
    n = new.select(*[F.col(k).alias(f"_nk_{k}") for k in key], *[F.col(c).alias(f"_n_{c}") for c in measures],
                   F.lit(True).alias("_in_new"))
    cond = None
    for k in key:
        c = F.col(f"_ok_{k}").eqNullSafe(F.col(f"_nk_{k}"))
        cond = c if cond is None else cond & c
    j = o.join(n, cond, "full_outer")
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))

    def pick(c):
        take_new = (~in_old) | (in_new & (F.lit(mode == "replace") | (F.lit(mode == "update") & F.lit(c in listed))))
        return F.when(take_new, F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}")).alias(c)
    keys = [F.when(in_old, F.col(f"_ok_{k}")).otherwise(F.col(f"_nk_{k}")).alias(k) for k in key]
    return j.select(*keys, *[pick(c) for c in measures]).select(*old.columns)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = _fs(spark, path)
    return fs.exists(target)


def publish(df: DataFrame, path: str) -> bool:
    """Write `df` to the new folder `path`; False, with nothing written, if it exists.

    The folder gets its name only when it is complete, so an interrupted write leaves the name free.
    """
    return publish_tables({"": df}, path)


def publish_tables(tables: dict[str, DataFrame], path: str) -> bool:
    """Like `publish`, for several tables in subfolders of `path` that appear together."""
    spark = next(iter(tables.values())).sparkSession
    fs, target = _fs(spark, path)
    if fs.exists(target):
        return False
    staged = f"{path.rstrip('/').rsplit('/', 1)[0]}/_writing-{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.parquet(f"{staged}/{name}".rstrip("/"))
    if not fs.rename(_fs(spark, staged)[1], target):
        raise OSError(f"{path} can't be published")
    return True


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running job wrote itself."""
    fs, target = _fs(spark, path)
    fs.delete(target, True)


def published_versions(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> list[int]:
    """Complete snapshot numbers under `root`, ascending; `marker` is a file that each of them holds."""
    fs, _ = _fs(spark, root)
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/v=*/{marker}"))
    return sorted(int(str(s.getPath()).rsplit("/v=", 1)[1].split("/")[0]) for s in found or [])


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    versions = published_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/v={versions[-1]:06d}")


def upsert(spark: SparkSession, root: str, new: DataFrame, key: list[str], mode: str = "update",
           columns: list[str] | None = None) -> int:
    """Merge `new` into the table at `root` and publish the result as a new snapshot; returns its number."""
    versions = published_versions(spark, root)
    current = read_current(spark, root)
    merged = new if current is None else merge_rows(current, new.select(*current.columns), key, mode, columns)
    nxt = (versions[-1] + 1) if versions else 1
    while not publish(merged, f"{root.rstrip('/')}/v={nxt:06d}"):
        nxt += 1
    return nxt
