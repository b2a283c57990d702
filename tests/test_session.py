import time

from pyspark.sql import functions as F

from payguard.session import materialize


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    counts = materialize(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count())
    end = time.time() + 20
    while _shuffle_files(spark) - before and time.time() < end:
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
    assert counts.count() == 100 and counts.agg(F.sum("count")).first()[0] == 10_000
