"""Training-data and model jobs over the card transaction and identity tables."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.functions.columns import fallback_score, period_columns
from payguard.functions.ordering import exact_quantiles
from payguard.operators import blocklist, drift, explanations, models, period_store, review, saved_models
from payguard.operators import features as feat
from payguard.operators.decisions import zone_decisions
from payguard.operators.upsert import exists, publish
from payguard.plans import decisions
from payguard.session import materialize, shared_folder, spread, work_folder
from payguard.sources import payloads
from payguard.sources.csv_tables import write_csv
from payguard.sources.tables import read_table, table_path

SAMPLE_COLUMNS = ["TransactionID", "isFraud", "TransactionDT", "TransactionAmt"]


def card_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "card_txns")


def card_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identity rows with legacy 'id-NN' headers renamed to 'id_NN'."""
    df = read_table(spark, base_dir, "card_identity")
    renames = {c: c.replace("-", "_") for c in df.columns if c.startswith("id-")}
    return df.withColumnsRenamed(renames) if renames else df


def master_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card transactions joined to identities (duplicate keys rejected)."""
    return feat.identity_join(card_txns(spark, base_dir), card_identity(spark, base_dir))


def split_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined master table with time-split labels, published once for all training jobs.

    It is kept under a digest of its input files: unchanged inputs are not joined again, changed ones
    are.  Positions are computed on the two key columns only and joined back.
    """
    inputs = period_store.fingerprint(spark, [table_path(base_dir, t) for t in ("card_txns", "card_identity")])
    path = shared_folder(spark, f"card-master/{inputs}")
    if not exists(spark, path):
        publish(_split_master(spark, base_dir), path)
    return spark.read.parquet(path)


def _split_master(spark: SparkSession, base_dir: str) -> DataFrame:
    keys = feat.temporal_split(card_txns(spark, base_dir).select("TransactionID", "TransactionDT")) \
        .select("TransactionID", "position", "split")
    return master_table(spark, base_dir).join(keys, "TransactionID")


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key coverage, identity nulls, row counts and fraud share of the training data."""
    tx, ident = card_txns(spark, base_dir), card_identity(spark, base_dir)
    # one full outer join on the key, then one aggregate for every statistic
    both = tx.select("TransactionID", "isFraud", F.lit(True).alias("_tx")).join(
        ident.select("TransactionID", "id_01", F.lit(True).alias("_id")), "TransactionID", "full_outer")
    in_tx, in_id = F.coalesce("_tx", F.lit(False)), F.coalesce("_id", F.lit(False))
    one = both.agg(F.count(F.when(in_tx, 1)).alias("n_transactions"), F.count(F.when(in_id, 1)).alias("n_identity"),
                   F.count(F.when(in_tx & in_id, 1)).alias("_m"),
                   F.count(F.when(in_tx & F.col("id_01").isNull(), 1)).alias("_null_id01"),
                   F.count(F.when(in_tx & (F.col("isFraud") == 1), 1)).alias("fraud_count"))
    only_ident = len([c for c in ident.columns if c != "TransactionID" and c not in tx.columns])
    pct = lambda a, b, places: F.when(F.col(b) > 0, F.round(F.lit(100.0) * F.col(a) / F.col(b), places)) \
        .otherwise(F.lit(0.0))
    return one.select(F.col("n_transactions").cast("long"), F.col("n_identity").cast("long"),
                      pct("_m", "n_identity", 2).alias("identity_match_pct"),
                      pct("_null_id01", "n_transactions", 2).alias("joined_null_id01_pct"),
                      F.col("fraud_count").cast("long"), pct("fraud_count", "n_transactions", 4).alias("fraud_pct"),
                      F.lit(only_ident).cast("int").alias("columns_only_in_identity"))


def transaction_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour, day, week and log amount per card transaction."""
    tx = card_txns(spark, base_dir)
    return tx.select("TransactionID", *feat.transaction_features(tx))


def entity_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entity key per joined transaction."""
    m = master_table(spark, base_dir)
    return m.select("TransactionID", feat.entity_key(m).alias("entity_key"))


def card_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earlier transactions, spending and pause of the card behind each transaction; no row sees its future."""
    return feat.card_history(read_table(spark, base_dir, "card_txns", ["TransactionID", "card1", "TransactionDT", "TransactionAmt"]))


def temporal_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train / validation / test split by time (70 / 15 / 15)."""
    return feat.temporal_split(card_txns(spark, base_dir).select("TransactionID", "TransactionDT")) \
        .select("TransactionID", "position", "split")


def fraction_sample(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Seeded, key-stable sample of card transactions."""
    return feat.fraction_sample(card_txns(spark, base_dir).select(*SAMPLE_COLUMNS), fraction, seed)


def class_resample(spark: SparkSession, base_dir: str, target_rows: int = 2000, ratio: float | None = None,
                   seed: int = 42) -> DataFrame:
    """Evaluation set of fixed size and fraud ratio."""
    tx = card_txns(spark, base_dir).select(*SAMPLE_COLUMNS, "ProductCD")
    return feat.class_resample(tx, target_rows, ratio, seed)


def impute_ordinal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median / mode imputation and ordinal codes fitted on the train split, long form."""
    return models.impute_ordinal(split_master(spark, base_dir))


def scale_onehot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised numerics and one-hot text indicators fitted on the train split, long form."""
    return models.scale_onehot(split_master(spark, base_dir))


def encoded_master(spark: SparkSession, base_dir: str):
    m = split_master(spark, base_dir)
    numeric, text = models.split_feature_columns(m)
    enc = models.fit_encoding(m, numeric, text)
    return models.apply_ordinal(m, enc), enc


def fitted_candidates(spark: SparkSession, base_dir: str, params: models.CandidateParams = models.CandidateParams()):
    encoded, enc = encoded_master(spark, base_dir)
    encoded = encoded.transform(materialize)
    fitted = models.fit_candidates(encoded, enc.columns, params)
    return fitted, encoded, enc


def train_classifiers(spark: SparkSession, base_dir: str,
                      params: models.CandidateParams = models.CandidateParams()) -> DataFrame:
    """Fraud probability of every candidate model for every transaction."""
    fitted, encoded, _ = fitted_candidates(spark, base_dir, params)
    return models.predict(fitted, encoded).select("model_name", "TransactionID", "split", "fraud_probability")


def model_comparison(spark: SparkSession, base_dir: str,
                     params: models.CandidateParams = models.CandidateParams()) -> DataFrame:
    """Validation utility, overfit gaps and champion of the candidate models."""
    fitted, encoded, _ = fitted_candidates(spark, base_dir, params)
    return models.model_comparison(models.evaluate_predictions(materialize(models.predict(fitted, encoded))))


def feature_importance(spark: SparkSession, base_dir: str,
                       params: models.CandidateParams = models.CandidateParams()) -> DataFrame:
    """Top 15 features of each candidate model."""
    fitted, _, enc = fitted_candidates(spark, base_dir, params)
    return models.feature_importance(spark, fitted, enc.columns)


def anomaly_score(spark: SparkSession, base_dir: str, n_trees: int = 100, contamination: float = 0.035,
                  seed: int = 42) -> DataFrame:
    """Isolation-forest anomaly score per card transaction with the top 3.5% flagged."""
    encoded, enc = encoded_master(spark, base_dir)
    cols = enc.numeric
    forest = models.fit_isolation_forest(encoded, cols, n_trees=n_trees, seed=seed).toPandas()
    raw = models.score_isolation_forest(encoded, cols, forest).transform(materialize)
    rng = raw.agg(F.min("raw_score").alias("lo"), F.max("raw_score").alias("hi")).first()
    span = (rng.hi - rng.lo) if rng.hi is not None else 0.0
    scaled = raw.select("TransactionID", (F.lit(0.0) if not span else (F.col("raw_score") - rng.lo) / span)
                        .alias("anomaly_score"))
    cut = exact_quantiles(scaled, [], "anomaly_score", {"q": 1 - contamination}).first()
    return scaled.withColumn("is_anomaly", F.col("anomaly_score") >= F.lit(cut.q if cut else 1.0))


def feature_align(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed ingest events conformed to the model's feature columns."""
    ev = payloads.parse_requests(decisions.requests(spark, base_dir))
    model_columns = [c for c in master_table(spark, base_dir).columns if c not in ("TransactionID", "isFraud")]
    return feat.align_events(ev, model_columns).select(
        "request_id", "TransactionAmt", "TransactionDT", "ProductCD", "card1", "addr1", "DeviceInfo",
        "hour", "day", "week", "log_amount", "entity_key")


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly drift of live payments from the training split, to see when the fraud model needs retraining."""
    numbers, texts = ["TransactionAmt", "card1", "addr1", "hour"], ["ProductCD", "DeviceInfo"]
    train = split_master(spark, base_dir).where("split = 'train'")
    base = train.select("TransactionAmt", "card1", "addr1", *texts, feat.transaction_features(train)[0])
    events = payloads.ingest_events(decisions.requests(spark, base_dir))
    aligned = feat.align_events(events, ["TransactionAmt", "TransactionDT", "card1", "addr1", *texts], keep=["received_at"])
    live = aligned.select(*numbers, *texts, *period_columns(F.col("received_at")))
    return drift.feature_drift(base, live, numbers, texts, ["year", "month"])


def model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored master rows with their split, derived time and amount features and the entity key."""
    return materialize(feat.with_features(split_master(spark, base_dir)))


def train_fraud_model(spark: SparkSession, base_dir: str, params: models.CandidateParams = models.CandidateParams(),
                      out_dir: str | None = None) -> DataFrame:
    """Training job: master table, features, time split, candidates, champion and published artifacts.

    `out_dir` (default a new folder under the checkpoint root) is a model registry: the champion is
    saved there with its encoding and becomes its next version.  Each run adds a folder of validation
    statistics, the champion's predictions per split (CSV), and a JSON report of metrics and class counts.
    """
    return _train(spark, base_dir, model_rows(spark, base_dir), params, out_dir or work_folder(spark, "fraud-model"))


def _train(spark: SparkSession, base_dir: str, master: DataFrame, params: models.CandidateParams, root: str,
           names: list[str] | None = None) -> DataFrame:
    run = f"{root.rstrip('/')}/runs/{uuid.uuid4().hex[:12]}"
    dataset_profile(spark, base_dir).write.json(f"{run}/validation")
    enc = models.fit_encoding(master, *models.split_feature_columns(master))
    encoded = materialize(models.apply_ordinal(master, enc))
    fitted = models.fit_candidates(encoded, enc.columns, params, names)
    pred = materialize(models.predict(fitted, encoded))
    metrics = materialize(models.evaluate_predictions(pred))
    flags = models.model_comparison(metrics).select("model_name", "is_champion")
    best = flags.where("is_champion").first().model_name
    write_csv(pred.where(F.col("model_name") == best).drop("model_name"), f"{run}/predictions", ["split"])
    metrics.write.json(f"{run}/report/metrics")
    encoded.groupBy("split", "isFraud").count().write.json(f"{run}/report/class_counts")
    path = saved_models.save_model(saved_models.SavedModel(best, enc, fitted[best]), root)
    held = metrics.where((F.col("model_name") == best) & (F.col("split") == "val")).first()
    saved_models.add_version(spark, root, best, path, held.asDict())
    return metrics.join(flags, "model_name").select(
        "model_name", "split", F.col("n_rows").cast("long"), "n_fraud", "precision", "recall", "f1", "roc_auc",
        "pr_auc", "is_champion")


def _moment(at: str | datetime | None) -> datetime | None:
    """A point in time; text without an offset is UTC."""
    at = datetime.fromisoformat(at) if isinstance(at, str) else at
    return at.replace(tzinfo=timezone.utc) if at and not at.tzinfo else at


def _feedback(spark: SparkSession, base_dir: str, overrides: bool) -> DataFrame:
    """Stored labels from analysts: (source, external_transaction_id, request_id, decided_at, isFraud).

    Decided reviews count, and with `overrides` also corrected automatic decisions.
    """
    events = payloads.ingest_events(decisions.requests(spark, base_dir))
    zoned, verdicts = zone_decisions(events), read_table(spark, base_dir, "review_verdicts")
    found = review.review_feedback(review.review_queue(zoned), verdicts).where(F.col("status").isin(review.VERDICTS)).select(
        F.lit("review").alias("source"), "external_transaction_id", "request_id", "decided_at", F.col("corrected_label").alias("isFraud"))
    if overrides:
        first = events.groupBy("external_transaction_id").agg(F.min_by("request_id", F.struct("received_at", "request_id")).alias("request_id"))
        found = found.unionByName(review.decision_overrides(zoned, verdicts).where("in_feedback").join(first, "external_transaction_id").select(
            F.lit("override").alias("source"), "external_transaction_id", "request_id", F.col("override_at").alias("decided_at"),
            F.col("corrected_label").alias("isFraud")))
    return materialize(found)


def _as_training_rows(spark: SparkSession, base_dir: str, feedback: DataFrame, master: DataFrame) -> DataFrame:
    """Feedback as rows of the training split, with the features of its event; missing numbers are 0."""
    events = payloads.parse_requests(decisions.requests(spark, base_dir)).join(feedback.select("request_id"), "request_id", "left_semi")
    aligned = feat.align_events(events, [c for c in master.columns if c not in ("TransactionID", "isFraud", "split", "position")])
    rows = feedback.select("request_id", "isFraud").join(aligned, "request_id") \
        .withColumn("TransactionID", -F.col("request_id")).withColumn("split", F.lit("train")).withColumn("position", F.lit(None))
    # Columns that a request can't fill are untyped nulls until they are cast.
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in master.schema]) \
        .fillna(0, subset=models.split_feature_columns(master)[0])


def _challenge(spark: SparkSession, base_dir: str, root: str, master: DataFrame, feedback: DataFrame, minimum: int, run_at,
               params: models.CandidateParams) -> tuple[dict, dict]:
    """Fit a challenger of the champion's kind, with the unused `feedback` if there is enough, and record it.

    Returns the version rows of the champion of that time and of the challenger.
    """
    holder = saved_models.champion(spark, root).asDict()
    fresh = materialize(saved_models.unused_feedback(spark, root, feedback))
    n = fresh.count()
    rows = master.unionByName(_as_training_rows(spark, base_dir, fresh, master)) if n >= minimum else master
    enc = saved_models.load_model(spark, holder["model_path"]).encoding
    encoded = materialize(models.apply_ordinal(rows, enc))
    name = holder["model_name"]
    fitted = models.fit_candidates(encoded, enc.columns, params, names=[name])
    held = models.evaluate_predictions(materialize(models.predict(fitted, encoded.where("split = 'val'")))).first()
    path = saved_models.save_model(saved_models.SavedModel(name, enc, fitted[name]), root)
    return holder, saved_models.add_version(spark, root, name, path, held.asDict(), run_at, fresh if n >= minimum else None, n)


def feedback_retrain(spark: SparkSession, base_dir: str, as_of=None, min_feedback: int = 100,
                     model_name: str = "logreg", params: models.CandidateParams = models.CandidateParams(),
                     out_dir: str | None = None) -> DataFrame:
    """Retrain a challenger with recent unused analyst feedback and promote it if no worse than the champion.

    Feedback decided in the 7 days up to `as_of` (default the latest verdict) is merged only when there
    are at least `min_feedback` rows.  `out_dir` is a model registry; an empty or new one first gets a
    `model_name` model as its champion.  Promotion swaps the champion and marks the feedback used.
    """
    root = out_dir or work_folder(spark, "retrain")
    master = model_rows(spark, base_dir)
    if saved_models.champion(spark, root) is None:
        _train(spark, base_dir, master, params, root, [model_name])
    feedback = _feedback(spark, base_dir, overrides=False)
    as_of = _moment(as_of) or feedback.agg(F.max("decided_at")).first()[0]
    end = F.lit(as_of).cast("timestamp")
    recent = feedback.where((F.col("decided_at") > end - F.expr("INTERVAL 7 DAYS")) & (F.col("decided_at") <= end))
    old, new = _challenge(spark, base_dir, root, master, recent, min_feedback, as_of, params)
    row = (new["n_feedback"], new["merged"], *[r[m] for m in ("f1", "recall", "fpr") for r in (old, new)], new["promoted"])
    return spark.createDataFrame([row], "n_feedback long, merged boolean, champion_f1 double, challenger_f1 double, "
                                        "champion_recall double, challenger_recall double, champion_fpr double, "
                                        "challenger_fpr double, promoted boolean")


def champion_registry(spark: SparkSession, base_dir: str, runs: tuple[str, ...] = ("2024-07-01", "2024-10-01", "2025-01-01", "2025-04-01"),
                      days: int = 180, minimum: int = 100, params: models.CandidateParams = models.CandidateParams(),
                      out_dir: str | None = None) -> DataFrame:
    """Version history over successive retraining runs: one champion at a time, each feedback row used once.

    A new registry starts with the champion of a full training.  Every run takes the unused feedback of
    the `days` before it, reviews and corrected automatic decisions alike.
    """
    root = out_dir or work_folder(spark, "registry")
    master = model_rows(spark, base_dir)
    if saved_models.champion(spark, root) is None:
        _train(spark, base_dir, master, params, root)
    feedback = _feedback(spark, base_dir, overrides=True)
    for run_at in map(_moment, runs):
        recent = feedback.where((F.col("decided_at") >= F.lit(run_at - timedelta(days=days))) & (F.col("decided_at") < F.lit(run_at)))
        _challenge(spark, base_dir, root, master, recent, minimum, run_at, params)
    return saved_models.model_versions(spark, root).select(
        "version", "run_at", "n_feedback", "merged", "f1", "recall", "precision", "pr_auc", "fpr", "promoted", "is_champion")


def _new_registry(spark: SparkSession, base_dir: str, params: models.CandidateParams) -> str:
    root = work_folder(spark, "fraud-model")
    train_fraud_model(spark, base_dir, params, root)
    return root


def score_explanation(spark: SparkSession, base_dir: str, registry: str | None = None,
                      params: models.CandidateParams = models.CandidateParams()) -> DataFrame:
    """What each request field added to or took from the fraud score of every ingest event.

    Scores are those of `model_decisions` with the same `registry`; one without a model explains the fallback.
    """
    registry = registry or _new_registry(spark, base_dir, params)
    holder = saved_models.champion(spark, registry)
    model = saved_models.load_model(spark, holder.model_path) if holder else None

    def score(events: DataFrame) -> DataFrame:
        if model is None:
            return events.select("request_id", fallback_score("amount").alias("fraud_score"))
        return saved_models.fraud_scores(model, feat.align_events(events, model.encoding.columns), "request_id")
    return explanations.explain_scores(payloads.ingest_events(decisions.requests(spark, base_dir)), score)


def model_decisions(spark: SparkSession, base_dir: str, registry: str | None = None,
                    params: models.CandidateParams = models.CandidateParams()) -> DataFrame:
    """Decide every ingest event with the score of the registry's champion instead of the amount fallback.

    Without a `registry` a model is trained into a new one first; a registry that holds no model leaves
    the fallback in place.
    """
    registry = registry or _new_registry(spark, base_dir, params)
    events, holder = payloads.ingest_events(decisions.requests(spark, base_dir)), saved_models.champion(spark, registry)
    if holder:
        model = saved_models.load_model(spark, holder.model_path)
        aligned = feat.align_events(spread(events, "request_id"), model.encoding.columns)
        events = events.join(materialize(saved_models.fraud_scores(model, aligned, "request_id")), "request_id")
    decided, _ = blocklist.replay_blocklist(events, read_table(spark, base_dir, "policy_changes"), read_table(spark, base_dir, "blocklist_seed"))
    return decided.select("request_id", F.lit(holder.model_name if holder else "rule-fallback").alias("model_name"), "fraud_score",
                          "fraud_threshold", "decision", "is_fraud_prediction", "alert_severity", "reasons")
