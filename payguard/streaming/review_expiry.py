"""Review expiry as a checkpointed stream-stream join.

Queue items (REVIEW-zone ingest events) are left-outer-joined to analyst
verdicts on the transaction id within the review deadline
(received_at <= decided_at <= received_at + 15 minutes).  Both sides carry
watermarks, so join state is dropped once the deadline has passed; an item
with no verdict in time is emitted with a null verdict when the watermark
passes its deadline.  The join writes to a file sink, whose commit log makes
the output exactly-once across retries and restarts.

At the end of a bounded run, items still waiting in join state (their
deadline is within the watermark delay of the newest event) are closed by
the same rule evaluated in batch over the stored inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.operators import decisions, review
from payguard.sources import payloads
from payguard.streaming.ingest import REQUEST_SCHEMA

DEADLINE = "INTERVAL 15 MINUTES"
QUEUE_WATERMARK = "1 hour"
VERDICT_WATERMARK = "1 hour"

VERDICT_SCHEMA = ("verdict_id long, external_transaction_id string, reviewer string, verdict string, "
                  "corrected_label int, review_reason string, decided_at timestamp")


def review_requests(requests: DataFrame) -> DataFrame:
    """REVIEW-zone ingest events with a transaction id and their deadline (stateless, stream-safe)."""
    ev = payloads.parse_requests(requests).where(F.col("channel") == "ingest")
    z = decisions.zone_decisions(ev).where((F.col("zone") == "REVIEW") & F.col("external_transaction_id").isNotNull())
    return z.select("request_id", "received_at", "external_transaction_id", "expires_at")


def join_verdicts(queue: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Queue requests left-joined to recognised verdicts decided by the deadline."""
    v = review.recognised_verdicts(verdicts).select(
        F.col("external_transaction_id").alias("v_txn"), "verdict_id", "verdict", "decided_at")
    cond = (F.col("external_transaction_id") == F.col("v_txn")) & (F.col("decided_at") >= F.col("received_at")) \
        & (F.col("decided_at") <= F.col("expires_at"))
    return queue.join(v, cond, "leftOuter").drop("v_txn")


def outcomes(joined: DataFrame) -> DataFrame:
    """One row per transaction: its earliest request's first in-time verdict, else EXPIRED."""
    per_request = joined.groupBy("request_id", "received_at", "external_transaction_id", "expires_at").agg(
        F.min(F.when(F.col("verdict_id").isNotNull(), F.struct("decided_at", "verdict_id", "verdict"))).alias("v"))
    first = per_request.groupBy("external_transaction_id").agg(
        F.min_by(F.struct("expires_at", "v"), F.struct("received_at", "request_id")).alias("r"))
    return first.select("external_transaction_id", F.col("r.expires_at").alias("expires_at"),
                        F.coalesce(F.col("r.v.verdict"), F.lit("EXPIRED")).alias("outcome"),
                        F.col("r.v.decided_at").alias("decided_at"))


def run_expiry_stream(spark: SparkSession, requests_path: str, verdicts_path: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> None:
    def reader(schema):
        r = spark.readStream.schema(schema)
        return r.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else r
    queue = review_requests(reader(REQUEST_SCHEMA).parquet(requests_path)).withWatermark("received_at",
                                                                                         QUEUE_WATERMARK)
    verdicts = reader(VERDICT_SCHEMA).parquet(verdicts_path).withWatermark("decided_at", VERDICT_WATERMARK)
    q = join_verdicts(queue, verdicts).writeStream.format("parquet").outputMode("append") \
        .option("path", f"{out_dir}/joined").option("checkpointLocation", f"{out_dir}/_checkpoint/expiry") \
        .trigger(availableNow=True).start()
    q.awaitTermination()


def final_outcomes(spark: SparkSession, out_dir: str, requests: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Outcomes from the stream's output, with the rest of the queue closed in batch at the end of input.

    The stream knows neither verdicts given before their request arrived nor those that came in behind
    the watermark, so requests without a verdict and early verdicts are joined again from storage.
    """
    emitted = spark.read.parquet(f"{out_dir}/joined").where("verdict_id is not null")
    queue = review_requests(requests)
    open_ = join_verdicts(queue.join(emitted.select("request_id").distinct(), "request_id", "left_anti"), verdicts)
    given = review.recognised_verdicts(verdicts).select("external_transaction_id", "verdict_id", "verdict", "decided_at")
    early = queue.join(given, "external_transaction_id").where("decided_at < received_at")
    return outcomes(emitted.unionByName(open_).unionByName(early.select(*emitted.columns)))
