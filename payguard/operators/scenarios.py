"""What-if analysis over the marts: one row per group and scenario.

Scenario parameters are small lists supplied by the analyst.  Lists keyed by
a mart column (payment type, segment) are turned into a DataFrame and joined
on that key; lists that apply to every row (discounts, conversion rates) are
attached as a literal array and exploded, so no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.functions.columns import safe_ratio

DEFAULT_FEE_SCENARIOS = [("fee_up", "PAYMENT", 0.02), ("fee_down", "PAYMENT", 0.01),
                         ("transfer_free", "TRANSFER", 0.001), ("cash_out_up", "CASH_OUT", 0.015)]
DEFAULT_LIMIT_SCENARIOS = [("tighter", "PAYMENT", 50_000_000.0), ("looser", "PAYMENT", 150_000_000.0),
                           ("cash_out_cut", "CASH_OUT", 15_000_000.0), ("transfer_same", "TRANSFER", 200_000_000.0)]
DEFAULT_BUDGET_SCENARIOS = [
    ("digital", 1_000_000_000.0, [("Social", 0.5), ("In-app", 0.3), ("Search Ads", 0.2)]),
    ("balanced", 1_000_000_000.0, [("Email", 1.0), ("Display", 1.0), ("Affiliate", 1.0), ("Video", 1.0)]),
]
DEFAULT_CREDIT_SCENARIOS = [("tighten_students", "Student", -0.1, 1.0), ("expand_business", "Small Business", 0.2, -0.5),
                            ("retiree_rate_cut", "Retiree", 0.0, -1.0)]
DEFAULT_DISCOUNTS = [5.0, 10.0, 15.0, 20.0]
DEFAULT_CONVERSION_RATES = [0.1, 0.25, 0.5]
UNKNOWN_CHANNEL_CAC = 500_000.0


def _frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def fee_impact(summary: DataFrame, products: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Revenue under a new fee rate with a volume response of -0.5 x the relative fee change."""
    old = products.select("transaction_type", F.col("fee_rate").alias("old_rate"))
    j = summary.join(scenarios, "transaction_type").join(old, "transaction_type")
    v = F.try_divide(F.lit(-0.5) * (F.col("new_rate") - F.col("old_rate")), F.col("old_rate"))
    old_rev = F.col("total_amount") * F.col("old_rate")
    new_rev = F.col("total_amount") * F.col("new_rate") * (F.lit(1.0) + v)
    out = j.select("scenario_id", "year", "month", "transaction_type", old_rev.alias("old_revenue"),
                   new_rev.alias("new_revenue"), (F.lit(100.0) * v).alias("volume_change_pct"))
    out = out.withColumn("revenue_change", F.col("new_revenue") - F.col("old_revenue"))
    return out.select("scenario_id", "year", "month", "transaction_type", "old_revenue", "new_revenue",
                      "revenue_change",
                      (F.lit(100.0) * safe_ratio("revenue_change", "old_revenue")).alias("percent_change"),
                      "volume_change_pct")


def limit_impact(summary: DataFrame, products: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Fraud loss and affected payments when a type's transaction limit changes."""
    lim = products.select("transaction_type", "txn_limit")
    j = summary.join(scenarios, "transaction_type").join(lim, "transaction_type")
    r = F.try_divide(F.col("new_limit"), F.col("txn_limit"))
    loss = F.col("fraud_amount")
    new_loss = F.when(r < 1, loss * (F.lit(1.0) - F.least(F.lit(0.8), 1.5 * (1 - r)))) \
        .otherwise(loss * (F.lit(1.0) + F.least(F.lit(0.3), 0.3 * (r - 1))))
    share = F.least(F.lit(0.15), F.greatest(F.lit(0.02), F.lit(0.05) - 0.1 * (r - 1)))
    known = r.isNotNull()
    return j.select("scenario_id", "year", "month", "transaction_type", r.alias("ratio"), loss.alias("loss"),
                    F.when(known, new_loss).alias("new_loss"),
                    F.when(known, F.floor(F.col("total_count") * share)).cast("long").alias("affected"))


def budget_impact(campaign: DataFrame, scenarios: Sequence[tuple[str, float, Sequence[tuple[str, float]]]]) -> DataFrame:
    """New users per period and budget split: blended CAC, per-channel CAC, verification and activation.

    A channel without campaign rows in a period costs 500,000 per user; one that cost nothing adds no
    users of its own, as their number has no bound.
    """
    flat = [(sid, budget, ch, w) for sid, budget, mix in scenarios for ch, w in mix]
    scen = F.array(*[F.struct(F.lit(sid).alias("scenario_id"), F.lit(float(b)).alias("budget"),
                              F.lit(ch).alias("channel"), F.lit(float(w)).alias("weight")) for sid, b, ch, w in flat])
    periods = campaign.select("year", "month").distinct()
    grid = periods.select("year", "month", F.explode(scen).alias("s")).select(
        "year", "month", "s.scenario_id", "s.budget", F.lower(F.col("s.channel")).alias("_ch"), "s.weight")
    cac = campaign.groupBy("year", "month", F.lower("channel").alias("_ch")).agg(F.avg("avg_cac").alias("cac"))
    g = grid.join(cac, ["year", "month", "_ch"], "left") \
        .withColumn("cac", F.coalesce("cac", F.lit(UNKNOWN_CHANNEL_CAC)))
    wsum = g.groupBy("scenario_id", "year", "month").agg(F.sum("weight").alias("_wsum"))
    g = g.join(wsum, ["scenario_id", "year", "month"]).withColumn("w", F.col("weight") / F.col("_wsum"))
    agg = g.groupBy("scenario_id", "year", "month").agg(
        F.first("budget").alias("budget"), F.sum(F.col("w") * F.col("cac")).alias("_blend"),
        F.sum(F.try_divide(F.col("budget") * F.col("w"), F.col("cac"))).alias("_per_channel"),
        F.sum(F.when(F.col("_ch") == "in-app", F.col("w")).otherwise(F.lit(0.0))).alias("_inapp"))
    verified = F.floor("_per_channel") * (F.lit(0.5) + 0.2 * F.col("_inapp"))
    return agg.select("scenario_id", F.col("year").cast("int"), F.col("month").cast("int"),
                      F.floor(F.try_divide("budget", "_blend")).cast("long").alias("blended_users"),
                      F.floor("_per_channel").cast("long").alias("channel_users"),
                      verified.alias("verified"), (verified * 0.75).alias("activated"))


def credit_stress(summary: DataFrame, scenarios: DataFrame, k: float = 15.0) -> DataFrame:
    """NPL, interest income and margin per period and segment under limit and rate changes."""
    j = summary.join(scenarios, "segment")
    shifted = F.col("npl_rate") + F.lit(k) * F.col("limit_change")
    new_npl = F.when(shifted.isNull(), F.lit(None).cast("double")) \
        .otherwise(F.greatest(F.lit(0.1), shifted) + 0.1 * F.col("rate_change"))
    new_rate = F.col("interest_rate") + F.col("rate_change")
    new_interest = F.when(F.col("interest_rate") == 0, F.col("revenue_interest")) \
        .otherwise(F.col("revenue_interest") * new_rate / F.col("interest_rate"))
    out = j.select("scenario_id", "year", "month", "segment", new_npl.alias("new_npl"),
                   new_interest.alias("new_interest"), "total_outstanding")
    return out.select("scenario_id", "year", "month", "segment", "new_npl", "new_interest",
                      (F.col("new_interest") - F.col("total_outstanding") * F.col("new_npl") / 100).alias("margin"))


def bundle_impact(rules: DataFrame, discounts: Sequence[float] = DEFAULT_DISCOUNTS) -> DataFrame:
    """Revenue lost on service A, gain on partner B and margin ROI for every ordered pair and discount."""
    d_arr = F.array(*[F.lit(float(d)) for d in discounts])
    x = rules.select("*", F.explode(d_arr).alias("discount_pct"))
    d = F.col("discount_pct")
    loss_a = F.col("revenue_a") * d / 100
    gain_b = F.col("revenue_b") * (F.col("lift") - 1) * (d / 10) * F.col("confidence") * (F.lit(1.0) + 0.03 * d)
    x = x.select("year", "month", "service_a", "service_b", "discount_pct", loss_a.alias("loss_a"),
                 gain_b.alias("gain_b"), "profit_margin_a", "profit_margin_b")
    cost = F.col("loss_a") * F.col("profit_margin_a")
    roi = (F.col("gain_b") * F.col("profit_margin_b") - cost) / F.greatest(cost, F.lit(1.0))
    return x.select("year", "month", "service_a", "service_b", "discount_pct", "loss_a", "gain_b", roi.alias("roi"))


def conversion_impact(profiles: DataFrame, rates: Sequence[float] = DEFAULT_CONVERSION_RATES) -> DataFrame:
    """Converted suspected merchants, yearly fees and yearly tax per period and conversion rate."""
    sus = F.col("is_suspected_merchant")
    per = profiles.groupBy("year", "month").agg(
        F.count(F.when(sus, F.lit(1))).alias("suspects"),
        F.avg(F.when(sus, F.col("monthly_volume"))).alias("_vol"),
        F.avg(F.when(sus, F.col("est_tax_collectable"))).alias("_tax"))
    x = per.select("*", F.explode(F.array(*[F.lit(float(r)) for r in rates])).alias("rate"))
    conv = F.floor(F.col("suspects") * F.col("rate")).cast("long")
    return x.select("year", "month", "rate", F.col("suspects").cast("long"), conv.alias("converted"),
                    F.coalesce(conv * F.col("_vol") * 0.02 * 12, F.lit(0.0)).alias("yearly_fees"),
                    F.coalesce(conv * F.col("_tax") * 12, F.lit(0.0)).alias("yearly_tax"))


def fee_scenarios(spark: SparkSession, rows=DEFAULT_FEE_SCENARIOS) -> DataFrame:
    return _frame(spark, rows, "scenario_id string, transaction_type string, new_rate double")


def limit_scenarios(spark: SparkSession, rows=DEFAULT_LIMIT_SCENARIOS) -> DataFrame:
    return _frame(spark, rows, "scenario_id string, transaction_type string, new_limit double")


def credit_scenarios(spark: SparkSession, rows=DEFAULT_CREDIT_SCENARIOS) -> DataFrame:
    return _frame(spark, rows, "scenario_id string, segment string, limit_change double, rate_change double")
