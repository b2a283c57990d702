"""Tables stored by month, so that an upsert rewrites only the months whose rows change.

Rows lie in immutable folders, one per month.  A manifest names the folder of every month; an upsert
writes new folders for changed months and then publishes the next manifest.  Readers follow the newest
complete manifest: a broken-off upsert changes nothing for them, and months that it left alone keep
their files.  One writer per table is assumed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from payguard.operators.upsert import merge_rows, publish, published_versions, read_current, remove_folder

MANIFEST = "period int, path string, rows long, content string, inputs string"


def manifest(spark: SparkSession, root: str) -> list[Row]:
    """One row per stored month (year * 100 + month): its folder, row count, content and inputs."""
    newest = read_current(spark, f"{root}/manifest")
    return newest.collect() if newest else []


def read_periods(spark: SparkSession, root: str) -> DataFrame | None:
    """All rows of the table at `root`; None if it holds none."""
    entries = manifest(spark, root)
    return spark.read.parquet(*[e.path for e in entries]) if entries else None


def _content(rows: DataFrame) -> Column:
    """Sum of all row hashes; doubles count to 13 digits, since the order of additions moves their last ones."""
    values = [F.format_string("%.12e", f.name) if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name) for f in rows.schema]
    return F.sum(F.xxhash64(*values).cast("decimal(38,0)")).cast("string")


def upsert_periods(spark: SparkSession, root: str, new: DataFrame, key: list[str], mode: str = "update",
                   columns: list[str] | None = None, inputs: str = "") -> list[int]:
    """Merge `new` into the table at `root` by `key` and return the months that were rewritten.

    `key` holds year and month; modes and `columns` are those of `merge_rows`.  `inputs` says what the
    table is now built from.
    """
    root = root.rstrip("/")
    old = {e.period: e.asDict() for e in manifest(spark, root)}
    month = (F.col("year") * 100 + F.col("month")).cast("int").alias("period")
    written = f"{root}/months/{uuid.uuid4().hex[:12]}"
    if old:
        arrived = {r.period for r in new.select(month).distinct().collect()}
        stored = [e["path"] for p, e in old.items() if p in arrived]
        if stored:
            current = spark.read.parquet(*stored)
            new = merge_rows(current, new.select(*current.columns), key, mode, columns)
    new.select("*", month).write.partitionBy("period").parquet(written)
    rows = spark.read.schema(new.select("*", month).schema).parquet(written)
    found = rows.groupBy("period").agg(F.count("*").alias("rows"), _content(rows.drop("period")).alias("content")).collect()
    changed = []
    for r in found:
        path = f"{written}/period={r.period}"
        if r.period in old and (old[r.period]["rows"], old[r.period]["content"]) == (r.rows, r.content):
            remove_folder(spark, path)
        else:
            changed.append(r.period)
            old[r.period] = {"period": r.period, "path": path, "rows": r.rows, "content": r.content}
    entries = [(e["period"], e["path"], e["rows"], e["content"], inputs) for e in old.values()]
    number = max(published_versions(spark, f"{root}/manifest"), default=0) + 1
    if not publish(spark.createDataFrame(entries, MANIFEST).coalesce(1), f"{root}/manifest/v={number:06d}"):
        raise RuntimeError(f"another run has changed {root}")
    return sorted(changed)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the names, sizes and times of all files under `paths`: it changes when any of them does."""
    hadoop, found = spark.sparkContext._jvm.org.apache.hadoop.fs, []
    for path in map(hadoop.Path, paths):
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()
