"""Each payment once, although clients resend requests.

A resend carries the transaction id of an event that was kept at most some hours before it.  Every
micro-batch is sorted by id and time inside Spark and walked once, starting from the last kept event
of each id, so a busy id needs no more memory than a rare one.  The kept events and the ids still
within reach appear together in one folder per batch id: a retried or restarted batch finds its folder
and changes nothing.  Batches must come in arrival order, which an arrival-ordered request log provides.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.operators.upsert import publish_tables
from payguard.session import materialize
from payguard.sources import payloads
from payguard.streaming.ingest import REQUEST_SCHEMA, path_exists

HOURS = 24
COLUMNS = ["request_id", "received_at", "external_transaction_id", "external_user_id", "card_fingerprint",
           "amount", "currency", "event_time"]
STATE = "external_transaction_id string, at long"


def first_sent(events: DataFrame, kept: DataFrame, hours: float = HOURS) -> DataFrame:
    """(request_id, external_transaction_id, at) of the events that no kept event precedes within `hours`.

    `kept` holds the last kept event of earlier batches by id; `at` is the time of arrival in
    microseconds.  Events need an id and a time.
    """
    reach = int(hours * 3_600_000_000)
    rows = events.select("external_transaction_id", F.unix_micros("received_at").alias("at"), "request_id")
    rows = rows.unionByName(kept.select("external_transaction_id", "at"), allowMissingColumns=True)

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, last = None, 0
        for frame in frames:
            keep = []
            for txn, at in zip(frame.external_transaction_id, frame["at"]):
                new = txn != name or at - last > reach
                if new:
                    name, last = txn, at
                keep.append(new)
            yield frame[keep]

    # A carried event sorts before new ones of its time, as its request_id is null.
    ordered = rows.repartition("external_transaction_id").sortWithinPartitions("external_transaction_id", "at", "request_id")
    return ordered.mapInPandas(walk, f"{STATE}, request_id long").where("request_id is not null")


class UniquePaymentWriter:
    """`foreachBatch` body: writes `payments` and `state` of each batch id once."""

    def __init__(self, out_dir: str, hours: float = HOURS):
        self.out, self.hours = out_dir.rstrip("/"), hours

    def folder(self, batch_id: int) -> str:
        return f"{self.out}/batches/batch_id={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if path_exists(spark, self.folder(batch_id)):
            return
        events = materialize(payloads.parse_requests(batch).where("channel = 'ingest'").select(*COLUMNS))
        before = next((b for b in range(batch_id - 1, -1, -1) if path_exists(spark, self.folder(b))), None)
        state = spark.createDataFrame([], STATE) if before is None else spark.read.parquet(f"{self.folder(before)}/state")
        known = "external_transaction_id is not null and received_at is not null"
        first = materialize(first_sent(events.where(known), state, self.hours))
        payments = events.where(f"not ({known})").unionByName(events.where(known).join(first.select("request_id"), "request_id", "left_semi"))
        last = state.unionByName(first.drop("request_id")).groupBy("external_transaction_id").agg(F.max("at").alias("at"))
        newest = events.agg(F.max(F.unix_micros("received_at"))).first()[0]
        if newest is not None:
            last = last.where(F.col("at") >= newest - int(self.hours * 3_600_000_000))
        publish_tables({"payments": payments, "state": last}, self.folder(batch_id))


def run_unique_payments(spark: SparkSession, source: str, out_dir: str, hours: float = HOURS,
                        max_files_per_trigger: int | None = None) -> None:
    """Process the request files that the checkpoint in `out_dir` doesn't know yet."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader.parquet(source).writeStream.foreachBatch(UniquePaymentWriter(out_dir, hours)) \
        .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start().awaitTermination()


def unique_payments(spark: SparkSession, out_dir: str) -> DataFrame:
    """All payments passed on so far."""
    return spark.read.parquet(f"{out_dir}/batches/batch_id=*/payments").select(*COLUMNS)
