"""Seven-day error rates of decisions, kept up to date while requests and verdicts stream in.

Both streams meet in one stateful operator keyed by transaction id.  It remembers the earliest request
in review and the first verdict, however far apart they come, and reports only what a micro-batch
changes: the old outcome leaves its day and the new one enters.  Totals per day are therefore the same
for every order and cut of the input.  Each batch id publishes its totals and the drift log once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.functions.columns import fallback_score
from payguard.operators import decisions, review
from payguard.operators.upsert import publish_tables
from payguard.sources import payloads
from payguard.streaming.ingest import REQUEST_SCHEMA, path_exists
from payguard.streaming.review_expiry import VERDICT_SCHEMA

WINDOW_DAYS = 7
FP_ALERT, FN_ALERT = 0.10, 0.20
DAY = 86_400_000_000
TOTALS = "day long, n long, fp long, fn long"
#: Sorts before every time: an event without one.
NO_TIME = -(1 << 62)


def sightings(requests: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Requests in review (side 0) and recognised verdicts (side 1) with their labels; -1 is no label."""
    zoned = decisions.zone_decisions(payloads.parse_requests(requests).where("channel = 'ingest'"))
    queue = zoned.where("zone = 'REVIEW' and external_transaction_id is not null").select(
        "external_transaction_id", F.lit(0).alias("side"), F.unix_micros("received_at").alias("at"),
        F.col("request_id").alias("id"), (fallback_score("amount") >= 0.5).cast("int").alias("label"))
    given = review.recognised_verdicts(verdicts).where("external_transaction_id is not null").select(
        "external_transaction_id", F.lit(1).alias("side"), F.unix_micros("decided_at").alias("at"),
        F.col("verdict_id").alias("id"), F.coalesce("corrected_label", (F.col("verdict") == "REJECTED").cast("int")).alias("label"))
    return queue.unionByName(given).fillna({"at": NO_TIME, "id": NO_TIME, "label": -1})


def daily_changes(seen: DataFrame) -> DataFrame:
    """What new sightings change in the totals of the day (counted from 1970, ending at midnight) of each outcome."""
    day, no_time, absent = DAY, NO_TIME, 1 << 62

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        def outcome(first: list) -> tuple | None:
            (asked, _, original), (decided, _, corrected) = first
            if absent in (asked, decided) or decided == no_time:
                return None
            return -(-decided // day), 1, int((original, corrected) == (1, 0)), int((original, corrected) == (0, 1))

        held = state.get if state.exists else (absent, 0, 0, absent, 0, 0)
        first = [tuple(held[:3]), tuple(held[3:])]
        old = outcome(first)
        for frame in frames:
            for side, *event in zip(frame.side, frame["at"], frame["id"], frame.label):
                first[side] = min(first[side], tuple(map(int, event)))
        state.update((*first[0], *first[1]))
        new = outcome(first)
        if new != old:
            rows = ([(old[0], *(-x for x in old[1:]))] if old else []) + ([new] if new else [])
            yield pd.DataFrame(rows, columns=["day", "n", "fp", "fn"])

    return seen.groupBy("external_transaction_id").applyInPandasWithState(
        follow, TOTALS, "a long, b long, c int, d long, e long, f int", "append", "NoTimeout")


def drift_windows(totals: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Error rates and alerts of every window of `window_days` days, ending at midnight, that holds an outcome."""
    ends = totals.withColumn("end", F.explode(F.sequence("day", F.col("day") + window_days - 1)))
    sums = ends.groupBy("end").agg(*(F.sum(c).alias(c) for c in ("n", "fp", "fn"))).where("n > 0")
    fp, fn = F.col("fp") / F.col("n"), F.col("fn") / F.col("n")
    return sums.select(F.timestamp_micros(F.col("end") * DAY).alias("window_end"), "n", F.col("fp").alias("fp_count"),
                       F.col("fn").alias("fn_count"), F.round(fp, 4).alias("fp_rate"), F.round(fn, 4).alias("fn_rate"),
                       (fp > FP_ALERT).alias("fp_alert"), (fn > FN_ALERT).alias("fn_alert"))


def run_error_drift(spark: SparkSession, requests: str, verdicts: str, out_dir: str, window_days: int = WINDOW_DAYS,
                    max_files_per_trigger: int | None = None) -> None:
    """Process the files of both tables that the checkpoint in `out_dir` doesn't know yet."""
    folder = lambda batch_id: f"{out_dir}/drift/batch_id={batch_id}"

    def source(schema, path: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(path)

    def write(changes: DataFrame, batch_id: int) -> None:
        session = changes.sparkSession
        if path_exists(session, folder(batch_id)):
            return
        before = next((b for b in range(batch_id - 1, -1, -1) if path_exists(session, folder(b))), None)
        if before is not None:
            changes = changes.unionByName(session.read.parquet(f"{folder(before)}/totals"))
        totals = changes.groupBy("day").agg(*(F.sum(c).alias(c) for c in ("n", "fp", "fn"))).persist()
        publish_tables({"totals": totals, "windows": drift_windows(totals, window_days)}, folder(batch_id))
        totals.unpersist()

    seen = sightings(source(REQUEST_SCHEMA, requests), source(VERDICT_SCHEMA, verdicts))
    daily_changes(seen).writeStream.outputMode("append").foreachBatch(write) \
        .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start().awaitTermination()


def latest_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The drift log as the newest batch left it: one row per window."""
    log = spark.read.option("basePath", f"{out_dir}/drift").parquet(f"{out_dir}/drift/batch_id=*/windows")
    newest = max(int(f.rsplit("batch_id=", 1)[1].split("/")[0]) for f in log.inputFiles())
    return spark.read.parquet(f"{out_dir}/drift/batch_id={newest}/windows")
