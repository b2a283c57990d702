"""Fraud decisions for ingest events: policy in force, blocklist, score policy and zones.

Two decision systems exist side by side:

* the policy decision (single threshold, five switches, self-growing
  blocklist) used by the ingest path, and
* the three-zone decision (ALLOW / REVIEW / BLOCK with amount- and
  tier-adjusted thresholds) used for analyst review.

Scores come from the model when one is supplied, otherwise from the
amount-based fallback min(1, max(amount, 0) / 5000).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payguard.functions.columns import clean_amount, fallback_score

# Policy used when no accepted change precedes an event or the policy is inactive.
DEFAULT_POLICY = {"fraud_threshold": 0.5, "block_transaction": True, "ban_user": False,
                  "block_card_fingerprint": True, "manual_review": True, "send_email_alert": False}
POLICY_FIELDS = list(DEFAULT_POLICY)
BLOCK_TYPES = ["user_id", "card_fingerprint"]

REVIEW_MINUTES = 15


def policy_versions(changes: DataFrame) -> DataFrame:
    """Policy state after each accepted change, with the interval it is in force.

    A change whose threshold is set but not strictly inside (0, 1) is rejected
    whole.  Accepted changes set their non-null fields; the state carries the
    last non-null value of each field.  The change log is a small settings
    table, so the windows here run over a handful of rows.
    """
    thr = F.col("fraud_threshold")
    ok = changes.where(thr.isNull() | ((thr > 0) & (thr < 1)))
    w = Window.orderBy("changed_at", "change_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = ok.select(
        F.col("change_id").alias("policy_change_id"), F.col("changed_at").alias("valid_from"),
        *[F.last(f, ignorenulls=True).over(w).alias(f"_{f}") for f in POLICY_FIELDS + ["is_active"]])
    nxt = Window.orderBy("valid_from", "policy_change_id")
    state = state.withColumn("valid_to", F.lead("valid_from").over(nxt))
    inactive = F.col("_is_active") == F.lit(False)
    return state.select(
        "policy_change_id", "valid_from", "valid_to",
        *[F.when(inactive, F.lit(DEFAULT_POLICY[f])).otherwise(F.coalesce(F.col(f"_{f}"), F.lit(DEFAULT_POLICY[f])))
          .alias(f) for f in POLICY_FIELDS])


def attach_policy(events: DataFrame, changes: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Add the policy in force at each event's time (as-of join on the change log).

    Each version is expanded to the calendar days it covers, and events join
    on the day (an equi-join) with the exact interval test as a join
    condition.  Days after the newest version's first day are folded onto
    that day, so the open-ended newest version needs one row.  The expanded
    table has one row per covered day and version, bounded by the calendar.
    """
    versions = policy_versions(changes)
    last_start = versions.agg(F.max(F.to_date("valid_from"))).first()[0]
    t = F.col(time_col)
    if last_start is None:
        return events.select(*events.columns, F.lit(None).cast("long").alias("policy_change_id"),
                             *[F.lit(DEFAULT_POLICY[f]).alias(f) for f in POLICY_FIELDS])
    last_day = F.lit(last_start).cast("date")
    days = versions.select("*", F.explode(F.sequence(
        F.to_date("valid_from"), F.least(F.to_date(F.coalesce("valid_to", "valid_from")), last_day))).alias("_day"))
    keyed = events.withColumn("_day", F.least(F.to_date(t), last_day))
    cond = (keyed["_day"] == days["_day"]) & (t >= days["valid_from"]) \
        & (days["valid_to"].isNull() | (t < days["valid_to"]))
    joined = keyed.join(days, cond, "left")
    return joined.select(
        *[keyed[c] for c in events.columns], days["policy_change_id"],
        *[F.coalesce(days[f], F.lit(DEFAULT_POLICY[f])).alias(f) for f in POLICY_FIELDS])


def active_seed_entries(seed: DataFrame) -> DataFrame:
    """Active starting entries: the latest row per (block_type, block_value) decides, ties to the larger id."""
    latest = seed.where(F.col("block_type").isin(BLOCK_TYPES)).groupBy("block_type", "block_value").agg(
        F.max_by("is_active", F.struct("updated_at", "entry_id")).alias("is_active"))
    return latest.where(F.col("is_active") & F.col("block_value").isNotNull() & (F.col("block_value") != "")) \
        .select("block_type", "block_value")


def screen_blocklist(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Add user_hit and card_hit against a list of (block_type, block_value) entries."""
    users = entries.where(F.col("block_type") == "user_id").select(
        F.col("block_value").alias("external_user_id"), F.lit(True).alias("_uh")).distinct()
    cards = entries.where(F.col("block_type") == "card_fingerprint").select(
        F.col("block_value").alias("card_fingerprint"), F.lit(True).alias("_ch")).distinct()
    out = events.join(users, "external_user_id", "left").join(cards, "card_fingerprint", "left")
    return out.select(*events.columns, F.coalesce("_uh", F.lit(False)).alias("user_hit"),
                      F.coalesce("_ch", F.lit(False)).alias("card_hit"))


def hit_reasons(user_hit: Column, card_hit: Column) -> Column:
    return F.array_compact(F.array(F.when(user_hit, F.lit("blocklisted_user")),
                                   F.when(card_hit, F.lit("blocklisted_card"))))


def decide(score: Column, hit: Column) -> dict[str, Column]:
    """Policy decision columns for events carrying policy fields; `hit` is a list hit."""
    thr = F.col("fraud_threshold")
    over = score >= thr
    decision = F.when(hit, "block").when(score < thr, "allow") \
        .when(F.col("block_transaction"), "block").when(F.col("manual_review"), "review").otherwise("allow")
    alert = hit | (over & (decision.isin("block", "review") | F.col("send_email_alert")))
    severity = F.when(alert & (decision == "block"), "high").when(alert, "medium")
    return {"decision": decision, "is_fraud_prediction": over, "alert": alert, "alert_severity": severity}


def policy_decisions(events: DataFrame, changes: DataFrame, seed: DataFrame) -> DataFrame:
    """Decision per event from the fallback score, the policy in force and starting-list hits."""
    e = attach_policy(events.withColumn("fraud_score", fallback_score("amount")), changes)
    e = screen_blocklist(e, active_seed_entries(seed))
    hit = F.col("user_hit") | F.col("card_hit")
    d = decide(F.col("fraud_score"), hit)
    reasons = F.when(hit, hit_reasons(F.col("user_hit"), F.col("card_hit"))) \
        .when(F.col("fraud_score") >= F.col("fraud_threshold"), F.array(F.lit("score_at_or_above_threshold"))) \
        .otherwise(F.array(F.lit("score_below_threshold")))
    return e.select("*", *[v.alias(k) for k, v in d.items()], reasons.alias("reasons"))


def zone_thresholds(amount: Column, tier: Column) -> tuple[Column, Column, Column]:
    """Amount- and tier-adjusted (low, high) thresholds and the adjustment reasons."""
    a = clean_amount(amount)
    low, high = F.lit(0.35), F.lit(0.65)
    small, large = a < 50, a > 1000
    low = F.when(small, F.least(low * 1.2, F.lit(0.9))).when(large, F.greatest(low * 0.7, F.lit(0.1))).otherwise(low)
    high = F.when(small, F.least(high * 1.2, F.lit(0.95))).when(large, F.greatest(high * 0.7, F.lit(0.3))) \
        .otherwise(high)
    factor = F.when(tier == "VIP", F.lit(1.3)).when(tier == "NEW", F.lit(0.8)).otherwise(F.lit(1.0))
    low, high = low * factor, high * factor
    low = F.least(low, high * 0.9)
    reasons = F.array_compact(F.array(
        F.when(small, F.lit("small_amount")).when(large, F.lit("large_amount")),
        F.when(tier == "VIP", F.lit("tier_vip")).when(tier == "NEW", F.lit("tier_new")),
        F.lit("score")))
    return F.round(low, 4), F.round(high, 4), reasons


def zone_decisions(events: DataFrame, score: Column | None = None) -> DataFrame:
    """ALLOW / REVIEW / BLOCK per event with a 15-minute review deadline."""
    p = score if score is not None else fallback_score("amount")
    p = F.least(F.lit(1.0), F.greatest(F.lit(0.0), p))
    tier = F.when(F.col("customer_tier").isin("VIP", "NEW"), F.col("customer_tier")).otherwise(F.lit("NORMAL"))
    low, high, reasons = zone_thresholds(F.col("amount"), tier)
    e = events.select("*", p.alias("fraud_score"), low.alias("low"), high.alias("high"), reasons.alias("reasons"))
    zone = F.when(F.col("fraud_score") < F.col("low"), "ALLOW").when(F.col("fraud_score") < F.col("high"), "REVIEW") \
        .otherwise("BLOCK")
    e = e.withColumn("zone", zone)
    return e.withColumn("expires_at", F.when(F.col("zone") == "REVIEW",
                                             F.col("received_at") + F.expr(f"INTERVAL {REVIEW_MINUTES} MINUTES")))


def zone_distribution(scores: DataFrame, pairs: list[tuple[float, float]] | None = None) -> DataFrame:
    """Count and share per zone for each (low, high) threshold pair; zero counts included.

    Scores are first reduced to (score, count), so the pair grid multiplies
    distinct scores, not events.  The grid of pairs and zones is a small
    parameter table, so every zone appears even without events.
    """
    pairs = pairs or [(0.35, 0.65)]
    spark = scores.sparkSession
    dist = scores.select(F.coalesce(F.col("fraud_score"), F.lit(0.0)).alias("s")).groupBy("s") \
        .agg(F.count(F.lit(1)).alias("c"))
    grid = F.array(*[F.struct(F.lit(float(lo)).alias("low"), F.lit(float(hi)).alias("high")) for lo, hi in pairs])
    x = dist.select("s", "c", F.explode(grid).alias("g")).select("s", "c", "g.low", "g.high")
    zone = F.when(F.col("s") < F.col("low"), "ALLOW").when(F.col("s") < F.col("high"), "REVIEW").otherwise("BLOCK")
    counts = x.groupBy("low", "high", zone.alias("zone")).agg(F.sum("c").alias("n"))
    total = dist.agg(F.sum("c")).first()[0] or 0
    cells = spark.createDataFrame([(float(lo), float(hi), z) for lo, hi in pairs for z in ("ALLOW", "REVIEW", "BLOCK")],
                                  "low double, high double, zone string")
    out = cells.join(counts, ["low", "high", "zone"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return out.select("low", "high", "zone", F.col("n").cast("long").alias("count"),
                      (F.lit(100.0) * F.col("n") / F.lit(total) if total else F.lit(0.0)).alias("pct"))
