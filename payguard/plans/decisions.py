"""Decision, scoring, evaluation and review jobs over the scoring-API request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payguard.operators import blocklist, decisions, evaluation, review, signals
from payguard.operators.upsert import upsert
from payguard.session import checkpoint_root, materialize, work_folder
from payguard.sources import payloads
from payguard.sources.tables import read_table
from payguard.streaming import ingest

DECISION_LOG_COLUMNS = ["request_id", "received_at", "external_transaction_id", "external_user_id",
                        "card_fingerprint", "amount", "currency", "event_time", "fraud_score", "is_fraud_prediction",
                        "decision", "reasons", "policy_change_id", *decisions.POLICY_FIELDS, "alert_severity"]


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ingest_requests")


def _ingest(spark, base):
    return payloads.ingest_events(requests(spark, base))


def _changes(spark, base):
    return read_table(spark, base, "policy_changes")


def _seed(spark, base):
    return read_table(spark, base, "blocklist_seed")


def payload_scan(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed payment events from JSON request bodies; the others go to the table `rejects` in `out_dir`."""
    out = (out_dir or work_folder(spark, "payloads")).rstrip("/")
    upsert(spark, f"{out}/rejects", payload_rejects(spark, base_dir), ["request_id"])
    return payloads.payload_events(requests(spark, base_dir))


def payload_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests whose body is not a JSON object."""
    return payloads.payload_rejects(requests(spark, base_dir))


def policy_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policy in force at each ingest event's arrival."""
    ev = _ingest(spark, base_dir).select("request_id", "received_at")
    return decisions.attach_policy(ev, _changes(spark, base_dir)).select(
        "request_id", "policy_change_id", *decisions.POLICY_FIELDS)


def blocklist_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Starting-blocklist hits per ingest event."""
    ev = _ingest(spark, base_dir).select("request_id", "external_user_id", "card_fingerprint")
    s = decisions.screen_blocklist(ev, decisions.active_seed_entries(_seed(spark, base_dir)))
    return s.select("request_id", "user_hit", "card_hit",
                    decisions.hit_reasons(F.col("user_hit"), F.col("card_hit")).alias("reasons"))


def policy_decision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow, review or block per ingest event from score, policy and starting-list hits."""
    d = decisions.policy_decisions(_ingest(spark, base_dir), _changes(spark, base_dir), _seed(spark, base_dir))
    return d.select("request_id", "fraud_score", "decision", "is_fraud_prediction", "alert", "alert_severity",
                    "reasons")


def replayed_decisions(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    checkpoint_root(spark)
    return blocklist.replay_blocklist(_ingest(spark, base_dir), _changes(spark, base_dir), _seed(spark, base_dir))


def blocklist_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest events replayed in arrival order against the self-growing blocklist.

    The final list is written to a new folder under the shared checkpoint root.
    """
    d, added = replayed_decisions(spark, base_dir)
    final = blocklist.final_blocklist(_seed(spark, base_dir), added)
    final.write.mode("errorifexists").parquet(work_folder(spark, "blocklist") + "/final")
    return d.select("request_id", "fraud_score", "decision", "blocked_by_list", "alert", "alert_severity")


def policy_backtest(spark: SparkSession, base_dir: str, percents: tuple[int, ...] = (10, 20, 30, 40, 50, 60, 70, 80, 90)) -> DataFrame:
    """Blocks, reviews and cost of errors of all ingest events under candidate fraud thresholds."""
    checkpoint_root(spark)
    return blocklist.policy_backtest(_ingest(spark, base_dir), _changes(spark, base_dir), _seed(spark, base_dir),
                                     review.true_labels(_verdicts(spark, base_dir)), list(percents))


def blocklist_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit trail of the self-growing blocklist: each entry an event wrote, and the request behind it."""
    return blocklist.blocklist_changes(replayed_decisions(spark, base_dir)[0])


def linked_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rings of users and cards that shared payments connect, with how many of them are listed."""
    checkpoint_root(spark)
    return blocklist.linked_accounts(_ingest(spark, base_dir), decisions.active_seed_entries(_seed(spark, base_dir)))


def decision_log(spark: SparkSession, base_dir: str, log_dir: str | None = None) -> DataFrame:
    """Append decisions on new requests to the log in `log_dir` (default a new folder) and return the log.

    Every row keeps the policy it was decided under.  Alerts and the blocklist are stored beside it.
    """
    checkpoint_root(spark)
    log_dir = log_dir or work_folder(spark, "decision-log")
    ingest.append_decisions(requests(spark, base_dir), _changes(spark, base_dir), _seed(spark, base_dir), log_dir)
    return ingest.decision_log(spark, log_dir).select(
        *DECISION_LOG_COLUMNS, F.when(F.col("alert"), "open").alias("alert_status"),
        F.when(F.col("alert"), F.array_join("reasons", "; ")).alias("alert_message"))


def zone_decision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-zone decision with adjusted thresholds and review deadline per ingest event."""
    return decisions.zone_decisions(_ingest(spark, base_dir)).select(
        "request_id", "low", "high", "zone", "reasons", "expires_at")


def zone_distribution(spark: SparkSession, base_dir: str,
                      pairs: list[tuple[float, float]] | None = None) -> DataFrame:
    """Zone counts and shares for a grid of threshold pairs."""
    ev = _ingest(spark, base_dir).select(evaluation.fallback_score("amount").alias("fraud_score"))
    return decisions.zone_distribution(ev, pairs)


def _scored_batch(spark, base, threshold=0.5):
    return evaluation.score_rows(payloads.batch_rows(requests(spark, base)), threshold)


def batch_score(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Probability, prediction, confidence and uncertainty for every batch-request row."""
    return _scored_batch(spark, base_dir, threshold).select(
        "request_id", "batch_id", "input_index", "fraud_probability", "is_fraud_prediction", "confidence",
        "uncertainty", "truth")


def confusion_metrics(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts and rates per batch request."""
    return evaluation.confusion_metrics(_scored_batch(spark, base_dir, threshold))


def ranking_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC-AUC and average precision per batch request."""
    return evaluation.ranking_metrics(_scored_batch(spark, base_dir))


def confidence_summary(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confidence and calibration summary per batch request."""
    return evaluation.confidence_summary(_scored_batch(spark, base_dir, threshold))


def score_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC and precision-recall points at every distinct score."""
    return evaluation.score_curves(_scored_batch(spark, base_dir))


def error_cases(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """FP/FN totals and the first 30 misclassified batch rows."""
    return evaluation.error_cases(_scored_batch(spark, base_dir, threshold))


def behaviour_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing-hour velocity, first-seen device and location, and night flag per event."""
    return signals.behaviour_signals(_ingest(spark, base_dir))


def risk_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered risk reason codes per event."""
    ev = _ingest(spark, base_dir)
    return signals.risk_reasons(signals.behaviour_signals(ev), ev)


def _queue(spark, base):
    return review.review_queue(decisions.zone_decisions(_ingest(spark, base)))


def _verdicts(spark, base):
    return read_table(spark, base, "review_verdicts")


def review_feedback(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Verdicts applied to the review queue: status, labels and error flags.

    `out_dir` (default a new folder) gets the status of every queue item, a feedback row for each decided
    one, and an audit row for each verdict; a second run updates them.
    """
    out = (out_dir or work_folder(spark, "reviews")).rstrip("/")
    queue, verdicts = materialize(_queue(spark, base_dir)), _verdicts(spark, base_dir)
    fb = materialize(review.review_feedback(queue, verdicts).select(
        "external_transaction_id", "status", "reviewer", "decided_at", "original_label", "corrected_label", "is_false_positive",
        "is_false_negative"))
    upsert(spark, f"{out}/queue_status", fb.select("external_transaction_id", "status", "reviewer", "decided_at"), ["external_transaction_id"])
    upsert(spark, f"{out}/feedback_pool", fb.where("status != 'PENDING'"), ["external_transaction_id"])
    upsert(spark, f"{out}/audit", review.review_audit(queue, verdicts), ["transaction_id", "event_time", "event_hash"])
    return fb


def decision_override(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Analyst overrides of automatic decisions; audit rows and the feedback pool go to `out_dir`."""
    checkpoint_root(spark)
    out = (out_dir or work_folder(spark, "overrides")).rstrip("/")
    rows = materialize(review.decision_overrides(decisions.zone_decisions(_ingest(spark, base_dir)), _verdicts(spark, base_dir)))
    upsert(spark, f"{out}/audit", review.override_audit(rows), ["verdict_id"])
    rows = rows.drop("review_reason")
    upsert(spark, f"{out}/feedback_pool", rows.where("in_feedback"), ["verdict_id"])
    return rows


def review_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashed audit rows for every recognised verdict on a queued transaction."""
    return review.review_audit(_queue(spark, base_dir), _verdicts(spark, base_dir))


def review_worklist(spark: SparkSession, base_dir: str, as_of=None, low: float = 0.35,
                    high: float = 0.65) -> DataFrame:
    """Pending review items in a score band at `as_of` (default the latest arrival)."""
    return review.review_worklist(_queue(spark, base_dir), _verdicts(spark, base_dir), as_of, low, high)


def error_drift(spark: SparkSession, base_dir: str, as_of=None, window_days: int = 7) -> DataFrame:
    """FP and FN rates over a trailing window of analyst feedback (default ending at the latest verdict)."""
    fb = review.review_feedback(_queue(spark, base_dir), _verdicts(spark, base_dir))
    return review.error_drift(fb, as_of, window_days)


def decision_counters(spark: SparkSession, base_dir: str, as_of=None, log_dir: str | None = None) -> DataFrame:
    """Totals, blocks, reviews, last-24-hour volume and open alerts up to `as_of` (default the latest)."""
    log = decision_log(spark, base_dir, log_dir)
    if as_of is None:
        as_of = log.agg(F.max("received_at")).first()[0]
    log = log.withColumn("_as_of", F.lit(as_of).cast("timestamp"))
    log = log.where(F.col("received_at") <= F.col("_as_of"))
    day_ago = F.col("_as_of") - F.expr("INTERVAL 24 HOURS")
    n = lambda c: F.count(F.when(c, F.lit(1))).cast("long")
    return log.agg(F.count(F.lit(1)).cast("long").alias("total"), n(F.col("decision") == "block").alias("blocked"),
                   n(F.col("decision") == "review").alias("review"), n(F.col("received_at") > day_ago).alias("last_24h"),
                   n(F.col("alert_status") == "open").alias("open_alerts"))


def latest_activity(spark: SparkSession, base_dir: str, limit: int = 25, log_dir: str | None = None) -> DataFrame:
    """Newest decisions and newest alerts (top-k, limit clamped to 1..200)."""
    k = max(1, min(200, int(limit)))
    log = decision_log(spark, base_dir, log_dir)
    cols = ["request_id", "received_at", "decision", "alert_severity"]
    newest = log.orderBy(F.desc("received_at"), F.desc("request_id")).limit(k).select(*cols)
    alerts = log.where("alert_severity is not null").orderBy(F.desc("received_at"), F.desc("request_id")).limit(k).select(*cols)
    w = Window.orderBy(F.desc("received_at"), F.desc("request_id"))
    # both inputs hold at most `k` rows here
    a = newest.select(F.lit("decision").alias("kind"), F.row_number().over(w).cast("int").alias("rank"), *cols)
    b = alerts.select(F.lit("alert").alias("kind"), F.row_number().over(w).cast("int").alias("rank"), *cols)
    return a.unionByName(b)


def decision_search(spark: SparkSession, base_dir: str, decisions_set=("allow", "review", "block"),
                    severities=None, q: str | None = None, log_dir: str | None = None) -> DataFrame:
    """Decision log filtered by decision, severity and id or reason text, newest first."""
    log = decision_log(spark, base_dir, log_dir).where(F.col("decision").isin(list(decisions_set)))
    if severities:
        log = log.where(F.col("alert_severity").isin(list(severities)))
    if q:
        needle = q.lower()
        hit = F.lower(F.coalesce("external_transaction_id", F.lit(""))).contains(needle) \
            | F.lower(F.coalesce("external_user_id", F.lit(""))).contains(needle) \
            | F.lower(F.coalesce("card_fingerprint", F.lit(""))).contains(needle) \
            | F.exists("reasons", lambda r: F.lower(r).contains(needle))
        log = log.where(hit)
    return log.orderBy(F.desc("received_at"), F.desc("request_id")).select(
        "request_id", "received_at", "external_transaction_id", "decision", "alert_severity")
