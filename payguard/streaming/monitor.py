"""Hourly event-time monitor over the decision log, maintained as a stream.

The decision log is read as a file stream of the per-batch decision folders.
Event time is the client's event time, or arrival time when absent, with a
watermark four days behind the newest event so aggregation state stays
bounded.  Each micro-batch emits the windows it changed (update mode) into a
folder named by its batch id; the current value of a window is the one from
the newest batch that emitted it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payguard.streaming.ingest import path_exists

WATERMARK = "4 days"


def hourly_counts(decisions: DataFrame) -> DataFrame:
    """Watermarked 1-hour tumbling counts of events, blocks, reviews and alerts."""
    t = F.coalesce(F.col("event_time"), F.col("received_at"))
    d = decisions.withColumn("event_ts", t).withWatermark("event_ts", WATERMARK)
    return d.groupBy(F.window("event_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("decision") == "block", 1)).alias("blocked"),
        F.count(F.when(F.col("decision") == "review", 1)).alias("review"),
        F.count(F.when(F.col("alert"), 1)).alias("alerts"),
    ).select(F.col("w.start").alias("window_start"), "events", "blocked", "review", "alerts")


def run_monitor_stream(spark: SparkSession, decisions_dir: str, out_dir: str, schema,
                       max_files_per_trigger: int | None = None) -> None:
    reader = spark.readStream.schema(schema).option("basePath", decisions_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(f"{decisions_dir}/batch_id=*")

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/windows/batch_id={batch_id}"
        if not path_exists(batch.sparkSession, f"{path}/_SUCCESS"):
            batch.write.mode("overwrite").parquet(path)

    q = hourly_counts(stream).writeStream.outputMode("update").foreachBatch(write) \
        .option("checkpointLocation", f"{out_dir}/_checkpoint/monitor").trigger(availableNow=True).start()
    q.awaitTermination()


def monitor_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current value of every window: the row from the newest batch that emitted it."""
    rows = spark.read.option("basePath", f"{out_dir}/windows").parquet(f"{out_dir}/windows/batch_id=*")
    newest = Window.partitionBy("window_start").orderBy(F.desc("batch_id"))
    return rows.withColumn("_r", F.row_number().over(newest)).where("_r = 1").select(
        "window_start", F.col("events").cast("long"), F.col("blocked").cast("long"),
        F.col("review").cast("long"), F.col("alerts").cast("long"))
