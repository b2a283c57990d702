"""Business KPIs derived from the monthly marts.

Inputs are mart rows (one per period and small grouping key), so the
aggregates here are cheap; windows over periods touch at most one row per
month.  Operators that reach back to per-account rows use range-partitioned
ordering or top-k window limits rather than whole-period windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payguard.functions.columns import count_if, null_ratio, period_index, safe_ratio, sum0
from payguard.functions.ordering import exact_quantiles, global_positions
from payguard.session import materialize

PERIOD = ["year", "month"]

# Share of a region's amount and accounts per area (urban, rural, border, island).
AREA_WEIGHTS = {
    "North": (0.5, 0.3, 0.15, 0.05),
    "Central": (0.3, 0.4, 0.1, 0.2),
    "South": (0.6, 0.25, 0.05, 0.1),
}
AREA_WEIGHTS_OTHER = (0.5, 0.3, 0.1, 0.1)
AREAS = ("urban", "rural", "border", "island")


def latest_targets(targets: DataFrame) -> DataFrame:
    """One target per (year, domain, kpi_name): the row with the latest updated_at."""
    return targets.groupBy("target_year", "domain", "kpi_name").agg(
        F.max_by("target_value", "updated_at").alias("target_value")) \
        .withColumnRenamed("target_year", "year")


def _target(targets: DataFrame, domain: str, kpi: str, name: str) -> DataFrame:
    return latest_targets(targets).where((F.col("domain") == domain) & (F.col("kpi_name") == kpi)) \
        .select(F.col("year").cast("int").alias("year"), F.col("target_value").alias(name))


def payment_summary(mart: DataFrame) -> DataFrame:
    """Per (year, month, type): region sums, unweighted mean rates, amount share and band."""
    by_type = mart.groupBy("year", "month", "transaction_type").agg(
        F.sum("total_count").cast("long").alias("total_count"), sum0("total_amount").alias("total_amount"),
        F.sum("revenue_estimated").alias("revenue_estimated"), F.sum("fraud_count").cast("long").alias("fraud_count"),
        sum0("fraud_amount").alias("fraud_amount"), F.avg("fraud_rate").alias("mean_fraud_rate"),
        F.avg("avg_score").alias("mean_avg_score"))
    per_period = mart.groupBy(*PERIOD).agg(sum0("total_amount").alias("_period_amount"))
    out = by_type.join(per_period, PERIOD)
    band = F.when(F.col("mean_fraud_rate") > 0.01, "high").when(F.col("mean_fraud_rate") > 0.005, "medium") \
        .otherwise("low")
    return out.select(
        "year", "month", "transaction_type", "total_count", "total_amount", "revenue_estimated", "fraud_count",
        "fraud_amount", "mean_fraud_rate", "mean_avg_score",
        (F.lit(100.0) * safe_ratio("total_amount", "_period_amount")).alias("amount_share"),
        safe_ratio("total_amount", "total_count").alias("avg_order_value"),
        band.alias("fraud_band"))


def region_summary(mart: DataFrame) -> DataFrame:
    """Per (year, month, region): sums and pooled fraud rate, largest amount first."""
    out = mart.groupBy("year", "month", "region").agg(
        F.sum("total_count").cast("long").alias("total_count"), sum0("total_amount").alias("total_amount"),
        F.sum("revenue_estimated").alias("revenue_estimated"), F.sum("fraud_count").cast("long").alias("fraud_count"),
        sum0("fraud_amount").alias("fraud_amount"))
    return out.withColumn("fraud_rate", safe_ratio("fraud_count", "total_count")) \
        .orderBy("year", "month", F.desc("total_amount"), "region")


def area_allocation(regions: DataFrame, region_accounts: DataFrame) -> DataFrame:
    """Spread each region's amount and accounts over four areas with fixed weights.

    regions: region_summary rows; region_accounts: (year, month, region, accounts).
    The weight table is a literal expression per row, so no join is needed.
    """
    def weights_for(i: int):
        expr = None
        for region, w in AREA_WEIGHTS.items():
            cond = F.col("region") == region
            expr = F.when(cond, F.lit(w[i])) if expr is None else expr.when(cond, F.lit(w[i]))
        return expr.otherwise(F.lit(AREA_WEIGHTS_OTHER[i]))

    base = regions.select("year", "month", "region", "total_amount", "fraud_rate") \
        .join(region_accounts, ["year", "month", "region"], "left")
    spread = base.select(
        "year", "month", "total_amount", "fraud_rate", F.coalesce("accounts", F.lit(0)).alias("accounts"),
        F.explode(F.array(*[F.struct(F.lit(a).alias("area"), weights_for(i).alias("w"))
                            for i, a in enumerate(AREAS)])).alias("aw"))
    alloc = spread.select("year", "month", F.col("aw.area").alias("area"),
                          (F.col("total_amount") * F.col("aw.w")).alias("amount"),
                          (F.col("accounts") * F.col("aw.w")).alias("accounts"),
                          F.col("fraud_rate"))
    out = alloc.groupBy("year", "month", "area").agg(
        F.sum("amount").alias("amount"), F.sum("accounts").cast("double").alias("accounts"),
        F.sum(F.col("amount") * F.col("fraud_rate")).alias("_weighted"))
    return out.select("year", "month", "area", "amount", "accounts",
                      safe_ratio("_weighted", "amount").alias("fraud_rate"))


def credit_summary(credit: DataFrame) -> DataFrame:
    """Per (year, month, segment): region sums and plain means, NPL band, best and worst segment."""
    seg = credit.groupBy("year", "month", "segment").agg(
        F.sum("total_users").cast("long").alias("total_users"), sum0("total_outstanding").alias("total_outstanding"),
        sum0("overdue_90d_amount").alias("overdue_90d_amount"), sum0("revenue_interest").alias("revenue_interest"),
        F.avg("credit_limit").alias("credit_limit"), F.avg("interest_rate").alias("interest_rate"),
        F.avg("npl_rate").alias("npl_rate"), F.avg("default_probability").alias("default_probability"))
    ends = seg.groupBy(*PERIOD).agg(
        F.min(F.struct("npl_rate", "segment")).getField("segment").alias("_best"),
        F.min(F.struct((-F.col("npl_rate")).alias("n"), F.col("segment"))).getField("segment").alias("_worst"))
    band = F.when(F.col("npl_rate") < 3, "safe").when(F.col("npl_rate") < 5, "watch").otherwise("high")
    return seg.join(ends, PERIOD).select(
        "year", "month", "segment", "total_users", "total_outstanding", "overdue_90d_amount", "revenue_interest",
        "credit_limit", "interest_rate", "npl_rate", "default_probability", band.alias("npl_band"),
        (F.col("segment") == F.col("_best")).alias("is_best"), (F.col("segment") == F.col("_worst")).alias("is_worst"))


def merchant_region_summary(profiles: DataFrame) -> DataFrame:
    """Per (year, month, region): account rows, volume, revenue, tax, mean anomaly and suspects."""
    return profiles.groupBy("year", "month", "region").agg(
        F.count(F.lit(1)).alias("account_rows"), sum0("monthly_volume").alias("monthly_volume"),
        sum0("est_monthly_revenue").alias("est_monthly_revenue"),
        sum0("est_tax_collectable").alias("est_tax_collectable"), F.avg("anomaly_score").alias("mean_anomaly"),
        count_if(F.col("is_suspected_merchant")).alias("suspected"))


def merchant_exposure(profiles: DataFrame) -> DataFrame:
    """Per period: risk-band mix and suspected hidden-merchant exposure."""
    sus = F.col("is_suspected_merchant")
    base = profiles.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("n_accounts"),
        count_if(F.col("risk_level") == "HIGH").alias("n_high"),
        count_if(F.col("risk_level") == "MEDIUM").alias("n_medium"),
        count_if(F.col("risk_level") == "LOW").alias("n_low"),
        count_if(sus).alias("suspects"),
        count_if(sus & (F.col("risk_level") == "HIGH")).alias("suspects_high_risk"),
        sum0(F.when(sus, F.col("est_monthly_revenue"))).alias("_sus_rev"),
        sum0("est_monthly_revenue").alias("_all_rev"))
    top = profiles.where(sus).groupBy("year", "month", "region").agg(F.count(F.lit(1)).alias("_n")) \
        .groupBy(*PERIOD).agg(F.min(F.struct((-F.col("_n")).alias("k"), F.col("region"))).getField("region")
                              .alias("top_region"))
    pct = F.lit(100.0) * safe_ratio("_sus_rev", "_all_rev")
    out = base.join(top, PERIOD, "left").withColumn("suspect_revenue_pct", pct)
    return out.select(
        "year", "month", "n_accounts", "n_high", "n_medium", "n_low", "suspects",
        F.when(F.col("suspects") >= 30, "high").when(F.col("suspects") >= 10, "medium").otherwise("low")
         .alias("suspect_band"),
        "suspects_high_risk", "top_region", "suspect_revenue_pct",
        F.when(F.col("suspect_revenue_pct") > 10, "high").when(F.col("suspect_revenue_pct") > 5, "medium")
         .otherwise("low").alias("revenue_band"))


def acquisition_funnel(campaign: DataFrame) -> DataFrame:
    """Per period: impressions, clicks, sign-ups, spend, cost per sign-up and stage rates."""
    agg = campaign.groupBy(*PERIOD).agg(
        F.sum("total_impressions").cast("long").alias("impressions"),
        F.sum("total_clicks").cast("long").alias("clicks"),
        F.floor(F.sum(F.col("total_impressions") * F.col("avg_conversion"))).cast("long").alias("signups"),
        sum0("campaign_spend").alias("spend"))
    cac = null_ratio("spend", "signups")
    return agg.select("year", "month", "impressions", "clicks", "signups", "spend", cac.alias("cac"),
                      (cac < 100000).alias("cac_good"),
                      null_ratio("clicks", "impressions").alias("click_rate"),
                      null_ratio("signups", "clicks").alias("signup_rate"))


def unit_economics(payments: DataFrame, credit: DataFrame, support: DataFrame, funnel: DataFrame) -> DataFrame:
    """Per payment period: ARPU, LTV, CAC and LTV/CAC with a band; null where an input is missing."""
    rev = payments.groupBy(*PERIOD).agg(F.sum("revenue_estimated").alias("revenue"))
    users = credit.groupBy(*PERIOD).agg(F.sum("total_users").cast("long").alias("users"))
    churn = support.select("year", "month", F.col("churn_rate").alias("churn"))
    cac = funnel.select("year", "month", "cac")
    out = rev.join(users, PERIOD, "left").join(churn, PERIOD, "left").join(cac, PERIOD, "left")
    arpu = null_ratio("revenue", "users")
    ltv = null_ratio(arpu * 12, "churn")
    ratio = null_ratio(ltv, "cac")
    band = F.when(ratio >= 3, "efficient").when(ratio >= 1, "fair").when(ratio.isNotNull(), "loss")
    return out.select("year", "month", "revenue", "users", arpu.alias("arpu"), "churn", ltv.alias("ltv"),
                      "cac", ratio.alias("ltv_cac"), band.alias("band"))


def annual_scorecard(payments: DataFrame, support: DataFrame, targets: DataFrame) -> DataFrame:
    """Per year with payments: revenue, fraud and service means next to their latest targets."""
    pay = payments.groupBy("year").agg(
        F.sum("revenue_estimated").alias("revenue"), sum0("fraud_amount").alias("fraud_amount"),
        F.avg("fraud_rate").alias("mean_fraud_rate"))
    svc = support.groupBy("year").agg(F.avg("csat_score").alias("csat"), F.avg("nps_score").alias("nps"),
                                      F.avg("churn_rate").alias("churn"))
    out = pay.join(svc, "year", "left") \
        .join(_target(targets, "REVENUE", "total_revenue", "revenue_target"), "year", "left") \
        .join(_target(targets, "SERVICE", "csat_target", "csat_target"), "year", "left") \
        .join(_target(targets, "RISK", "fraud_rate", "fraud_rate_target"), "year", "left")
    return out.select(F.col("year").cast("int"), "revenue", "fraud_amount", "mean_fraud_rate", "csat", "nps",
                      "churn", "revenue_target", "csat_target", "fraud_rate_target")


def health_score(scorecard: DataFrame) -> DataFrame:
    """Per year: safety, revenue and satisfaction attainment, their mean, status and priority."""
    loss = F.col("fraud_amount") * 0.05
    # least/greatest skip nulls, so every clamp below is guarded by an explicit null test
    raw_safety = 100 - 500 * loss / F.col("revenue")
    safety = F.when(F.col("revenue").isNull() | (F.col("revenue") == 0), F.lit(100.0)) \
        .when(raw_safety.isNull(), F.lit(None).cast("double")) \
        .otherwise(F.least(F.lit(100.0), F.greatest(F.lit(0.0), raw_safety)))
    rev_ratio = F.lit(100.0) * null_ratio("revenue", "revenue_target")
    rev_att = F.when(rev_ratio.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.lit(100.0), rev_ratio))
    csat_att = F.lit(100.0) * null_ratio("csat", "csat_target")
    parts = F.array_compact(F.array(safety, rev_att, csat_att))
    score = F.aggregate(parts, F.lit(0.0), lambda acc, x: acc + x) / F.size(parts)
    out = scorecard.select("year", safety.alias("safety"), rev_att.alias("revenue_attainment"),
                           csat_att.alias("csat_attainment"), score.alias("score"), "csat")
    return out.select(
        "year", "safety", "revenue_attainment", "csat_attainment", "score",
        F.when(F.col("score") >= 75, "good").when(F.col("score") >= 50, "attention").otherwise("critical")
         .alias("status"),
        F.when(F.col("safety") < 60, "fraud").when(F.col("csat") < 3.5, "service").otherwise("growth")
         .alias("priority"))


def period_coverage(named_marts: dict[str, DataFrame]) -> DataFrame:
    """Per mart: distinct periods, first and latest period (by year*12+month) and row count."""
    parts = []
    for name, mart in named_marts.items():
        agg = mart.select(period_index().alias("_p")).agg(
            F.countDistinct("_p").alias("n_periods"), F.min("_p").alias("_first"), F.max("_p").alias("_last"),
            F.count(F.lit(1)).alias("rows"))
        parts.append(agg.select(F.lit(name).alias("mart"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)

    def split(c):
        return [F.floor((F.col(c) - 1) / 12).cast("int"), (F.pmod(F.col(c) - 1, F.lit(12)) + 1).cast("int")]
    fy, fm = split("_first")
    ly, lm = split("_last")
    return out.select("mart", F.col("n_periods").cast("long"), fy.alias("first_year"), fm.alias("first_month"),
                      ly.alias("latest_year"), lm.alias("latest_month"), F.col("rows").cast("long"))


def kpi_history(payments: DataFrame, credit: DataFrame, support: DataFrame) -> DataFrame:
    """One row per payment period with pooled payment KPIs and credit and support KPIs.

    Each side is aggregated to one row per period before the join, so no side
    multiplies another.
    """
    pay = payments.groupBy(*PERIOD).agg(
        sum0("total_amount").alias("total_amount"), F.sum("revenue_estimated").alias("revenue"),
        F.sum("fraud_count").alias("_fc"), F.sum("total_count").alias("_tc"),
        sum0("fraud_amount").alias("fraud_amount"))
    cred = credit.groupBy(*PERIOD).agg(F.avg("npl_rate").alias("npl_rate"),
                                       F.sum("total_users").cast("long").alias("users"))
    svc = support.select("year", "month", "csat_score", "churn_rate")
    return pay.join(cred, PERIOD, "left").join(svc, PERIOD, "left") \
        .withColumn("fraud_rate", safe_ratio("_fc", "_tc")).drop("_fc", "_tc")


def kpi_trend(history: DataFrame, cutoff: tuple[int, int] | None = None, months: int | None = 12) -> DataFrame:
    """Last `months` periods at or before `cutoff` with changes against the previous period and the NPL trend.

    `cutoff` defaults to the latest period; `months=None` keeps every period.
    The window functions run over one row per month.
    """
    h = history.withColumn("_p", period_index())
    if cutoff is not None:
        h = h.where(F.col("_p") <= cutoff[0] * 12 + cutoff[1])
    if months is not None:
        newest = Window.orderBy(F.desc("_p"))
        h = h.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= months).drop("_r")
    w = Window.orderBy("_p")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def change(c):
        prev = F.lag(c).over(w)
        return F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")) \
            .otherwise(F.lit(100.0) * (F.col(c) - prev) / prev)
    first_npl = F.first("npl_rate", ignorenulls=True).over(whole)
    last_npl = F.last("npl_rate", ignorenulls=True).over(whole)
    delta = last_npl - first_npl
    trend = F.when(delta > 0.5, "rising").when(delta < -0.3, "improving").otherwise("stable")
    return h.select(
        F.col("year").cast("int"), F.col("month").cast("int"), "total_amount", "revenue", "fraud_rate", "npl_rate",
        "users", "csat_score", "churn_rate", change("total_amount").alias("amount_change_pct"),
        change("revenue").alias("revenue_change_pct"), trend.alias("npl_trend"))


def kpi_alerts(trend: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per period and fired rule, at the worse level only."""
    tgt = _target(targets, "REVENUE", "total_revenue", "_rev_target")
    t = trend.join(tgt, "year", "left")

    def rule(name, value, warn_cond, err_cond):
        level = F.when(err_cond, "error").when(warn_cond, "warning") if err_cond is not None \
            else F.when(warn_cond, "warning")
        return F.struct(F.lit(name).alias("kpi"), level.alias("level"), value.cast("double").alias("value"))
    a, r = F.col("amount_change_pct"), F.col("revenue_change_pct")
    rules = F.array(
        rule("amount_change", a, a < -10, a < -20),
        rule("revenue_change", r, r < -10, r < -20),
        rule("npl", F.col("npl_rate"), F.col("npl_rate") > 3, F.col("npl_rate") > 5),
        rule("fraud_rate", F.col("fraud_rate"), F.col("fraud_rate") > 0.01, F.col("fraud_rate") > 0.02),
        rule("churn", F.col("churn_rate"), F.col("churn_rate") > 0.05, F.col("churn_rate") > 0.10),
        rule("revenue_target", F.col("revenue"), F.col("revenue") < 0.8 * F.col("_rev_target") / 12, None))
    fired = t.select("year", "month", F.explode(rules).alias("r")).where(F.col("r.level").isNotNull())
    return fired.select("year", "month", F.col("r.kpi").alias("kpi"), F.col("r.level").alias("level"),
                        F.col("r.value").alias("value"))


def kpi_findings(summary: DataFrame, history: DataFrame) -> DataFrame:
    """Coded findings per payment period: top and bottom type, growth, fraud, loss, satisfaction, churn."""
    ends = summary.groupBy(*PERIOD).agg(
        F.min(F.struct((-F.col("revenue_estimated")).alias("k"), F.col("transaction_type").alias("t"),
                       F.col("revenue_estimated").alias("v"))).alias("top"),
        F.min(F.struct(F.col("revenue_estimated").alias("k"), F.col("transaction_type").alias("t"),
                       F.col("revenue_estimated").alias("v"))).alias("bottom"))
    top = ends.select("year", "month", F.lit("top_type").alias("code"), F.col("top.t").alias("subject"),
                      F.col("top.v").alias("value"))
    bottom = ends.select("year", "month", F.lit("bottom_type").alias("code"), F.col("bottom.t").alias("subject"),
                         F.col("bottom.v").alias("value"))
    by_type = Window.partitionBy("transaction_type").orderBy(period_index())
    prev = F.lag("total_count").over(by_type)
    growth = summary.select("year", "month", "transaction_type",
                            F.when(prev > 0, F.col("total_count") / prev - 1).alias("g"))
    count_growth = growth.where(F.col("g") > 0.10).select(
        "year", "month", F.lit("count_growth").alias("code"), F.col("transaction_type").alias("subject"),
        F.col("g").alias("value"))
    w = Window.orderBy(period_index())
    prev_loss = F.lag("fraud_amount").over(w)
    h = history.select("year", "month", "fraud_rate", "csat_score", "churn_rate",
                       F.when(prev_loss > 0, F.col("fraud_amount") / prev_loss - 1).alias("loss_g"))

    def flag(code, value, cond):
        return F.struct(F.lit(code).alias("code"), F.when(cond, value.cast("double")).alias("value"))
    flags = F.array(
        flag("fraud_high", F.col("fraud_rate"), F.col("fraud_rate") > 0.03),
        flag("loss_growth", F.col("loss_g"), F.col("loss_g") > 0.10),
        flag("csat_low", F.col("csat_score"), F.col("csat_score") < 3.5),
        flag("csat_high", F.col("csat_score"), F.col("csat_score") >= 4.5),
        flag("churn_high", F.col("churn_rate"), F.col("churn_rate") > 0.05))
    period_flags = h.select("year", "month", F.explode(flags).alias("f")).where(F.col("f.value").isNotNull()) \
        .select("year", "month", F.col("f.code").alias("code"), F.lit(None).cast("string").alias("subject"),
                F.col("f.value").alias("value"))
    return top.unionByName(bottom).unionByName(count_growth).unionByName(period_flags) \
        .select(F.col("year").cast("int"), F.col("month").cast("int"), "code", "subject",
                F.col("value").cast("double"))


# KPIs where lower is better: the gap is target minus actual.
LOWER_IS_BETTER = ["fraud_rate", "churn_rate", "npl_rate", "cac"]


def yearly_actuals(payments: DataFrame, support: DataFrame, credit: DataFrame, funnel: DataFrame) -> DataFrame:
    """Long form (year, kpi_name, actual) measured from the marts."""
    pay = payments.groupBy("year").agg(
        F.sum("revenue_estimated").alias("total_revenue"),
        safe_ratio(F.sum("fraud_count"), F.sum("total_count")).alias("fraud_rate"))
    svc = support.groupBy("year").agg(F.avg("csat_score").alias("csat_target"), F.avg("churn_rate").alias("churn_rate"))
    cred = credit.groupBy("year").agg(F.avg("npl_rate").alias("npl_rate"))
    fun = funnel.groupBy("year").agg(null_ratio(F.sum("spend"), F.sum("signups")).alias("cac"))
    long = []
    for df, cols in ((pay, ["total_revenue", "fraud_rate"]), (svc, ["csat_target", "churn_rate"]),
                     (cred, ["npl_rate"]), (fun, ["cac"])):
        long.append(df.select(F.col("year").cast("int").alias("year"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("kpi_name"), F.col(c).cast("double").alias("actual")) for c in cols])).alias("a"))
            .select("year", "a.kpi_name", "a.actual"))
    out = long[0]
    for x in long[1:]:
        out = out.unionByName(x)
    return out


def target_gap(targets: DataFrame, actuals: DataFrame) -> DataFrame:
    """Per target row: actual, gap, gap %, status, and the year's overall rating."""
    t = latest_targets(targets).select(F.col("year").cast("int").alias("year"), "domain", "kpi_name",
                                       F.col("target_value").alias("target"))
    j = t.join(actuals, ["year", "kpi_name"], "left").withColumn("actual", F.coalesce("actual", F.lit(0.0)))
    lower = F.col("kpi_name").isin(LOWER_IS_BETTER)
    gap = F.when(lower, F.col("target") - F.col("actual")).otherwise(F.col("actual") - F.col("target"))
    j = j.withColumn("gap", gap).withColumn("gap_pct", F.lit(100.0) * safe_ratio("gap", "target"))
    status = F.when(lower, F.when(F.col("gap") > 0, "good").when(F.col("gap") > -0.01, "warning").otherwise("danger")) \
        .otherwise(F.when(F.col("gap") >= 0, "good").when(F.col("gap_pct") > -10, "warning").otherwise("danger"))
    j = j.withColumn("status", status)
    share = j.groupBy("year").agg((count_if(F.col("status") == "good") / F.count(F.lit(1))).alias("_share"))
    overall = F.when(F.col("_share") == 1, "excellent").when(F.col("_share") >= 0.75, "good") \
        .when(F.col("_share") >= 0.5, "warning").otherwise("danger")
    return j.join(share, "year").select("year", "domain", "kpi_name", "target", "actual", "gap", "gap_pct",
                                        "status", overall.alias("overall"))


def growth_quantiles(campaign: DataFrame) -> DataFrame:
    """Per channel: low/base/high annual sign-up growth from monthly growth quartiles, projected 3 years.

    Each channel's series holds one value per month, so exact percentiles per
    channel are cheap.
    """
    s = campaign.select("channel", period_index().alias("_p"),
                        F.floor(F.col("total_impressions") * F.col("avg_conversion")).cast("long").alias("signups"))
    w = Window.partitionBy("channel").orderBy("_p")
    prev = F.lag("signups").over(w)
    r = s.select("channel", "_p", "signups",
                 F.when(prev > 0, F.least(F.lit(2.0), F.greatest(F.lit(-0.9), F.col("signups") / prev - 1)))
                 .alias("r"))
    latest = s.groupBy("channel").agg(F.max_by("signups", "_p").alias("s0"))
    q = r.groupBy("channel").agg(
        F.count("r").alias("n_obs"),
        F.percentile("r", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    q = q.join(latest, "channel")
    scen = F.array(*[F.struct(F.lit(name).alias("scenario"), F.lit(i).alias("i"), F.lit(d).alias("d"))
                     for i, (name, d) in enumerate([("low", -0.05), ("base", 0.15), ("high", 0.30)])])
    x = q.select("channel", "n_obs", "s0", "q", F.explode(scen).alias("sc"))
    rate = F.when(F.col("n_obs") < 3, F.col("sc.d")) \
        .otherwise(F.pow(F.lit(1.0) + F.col("q")[F.col("sc.i")], 12) - 1)
    x = x.select("channel", F.col("sc.scenario").alias("scenario"), F.col("n_obs").cast("long"),
                 rate.alias("annual_rate"), "s0")
    step = lambda prev: F.greatest(F.lit(0), F.floor(prev * (F.lit(1.0) + F.col("annual_rate"))).cast("long"))
    x = x.withColumn("year1", step(F.col("s0")))
    x = x.withColumn("year2", step(F.col("year1")))
    x = x.withColumn("year3", step(F.col("year2")))
    return x.select("channel", "scenario", "n_obs", "annual_rate", "year1", "year2", "year3")


def retention_matrix(support: DataFrame, credit: DataFrame) -> DataFrame:
    """Cohort retention: 100 x product of (1 - churn) over later periods up to each period.

    One row per period pair, so its size is the square of the number of months.
    """
    users = credit.groupBy(*PERIOD).agg(F.sum("total_users").alias("_users"))
    s = support.join(users, PERIOD, "left")
    fallback = F.when((F.col("churn_count") > 0) & (F.col("_users") > 0), F.col("churn_count") / F.col("_users"))
    churn = F.when(F.col("churn_rate").isNull() | (F.col("churn_rate") <= 0), fallback).otherwise(F.col("churn_rate"))
    p = s.select("year", "month", period_index().alias("_p"), churn.alias("churn")).where(F.col("churn").isNotNull())
    i = p.select(F.col("year").alias("cohort_year"), F.col("month").alias("cohort_month"), F.col("_p").alias("_i"))
    j = p.select("year", "month", F.col("_p").alias("_j"), "churn")
    span = p.agg(F.min("_p"), F.max("_p")).first()
    if span[0] is None:
        return _empty_retention(support)
    # every (cohort, period) pair: the period list is bounded by the calendar
    grid = i.select("*", F.explode(F.sequence(F.lit(span[0]), F.lit(span[1]))).alias("_j")).join(j, "_j")
    cohort = Window.partitionBy("_i").orderBy("_j").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keep = F.when(F.col("_j") <= F.col("_i"), F.lit(1.0)).otherwise(F.lit(1.0) - F.col("churn"))
    upper = grid.where(F.col("_j") >= F.col("_i")).select(
        "cohort_year", "cohort_month", "year", "month", (F.lit(100.0) * F.product(keep).over(cohort)).alias("value"))
    lower = grid.where(F.col("_j") < F.col("_i")).select(
        "cohort_year", "cohort_month", "year", "month", F.lit(0.0).alias("value"))
    return upper.unionByName(lower).select(
        F.col("cohort_year").cast("int"), F.col("cohort_month").cast("int"), F.col("year").cast("int"),
        F.col("month").cast("int"), "value")


def _empty_retention(like: DataFrame) -> DataFrame:
    return like.sparkSession.createDataFrame(
        [], "cohort_year int, cohort_month int, year int, month int, value double")


def account_ranking(profiles: DataFrame, year: int | None = None, month: int | None = None,
                    risk_level: str | None = None, min_anomaly: float | None = None) -> DataFrame:
    """Rank one period's account profiles by anomaly, then volume, then id.

    Without year and month the latest period is used (a semi-join, no driver
    round trip).  Ranks come from range-partitioned positions, so a month with
    many accounts is spread over many tasks.
    """
    p = profiles
    if year is not None and month is not None:
        p = p.where((F.col("year") == year) & (F.col("month") == month))
    else:
        latest = p.agg(F.max(period_index()).alias("_p"))
        p = p.withColumn("_p", period_index()).join(latest, "_p", "left_semi").drop("_p")
    if risk_level is not None:
        p = p.where(F.col("risk_level") == risk_level)
    if min_anomaly is not None:
        p = p.where(F.col("anomaly_score") >= min_anomaly)
    p = p.select("account_id", "anomaly_score", "monthly_volume", "risk_level",
                 (-F.col("anomaly_score")).alias("_a"), (-F.col("monthly_volume")).alias("_v"))
    ranked = global_positions(p, ["_a", "_v", "account_id"], name="_pos")
    return ranked.select((F.col("_pos") + 1).cast("int").alias("rank"), "account_id", "anomaly_score",
                         "monthly_volume", "risk_level")


def pair_ranking(rules: DataFrame) -> DataFrame:
    """Rank each period's service pairs by lift and mark the five with most shared users."""
    w = Window.partitionBy(*PERIOD).orderBy(F.desc("lift"), F.desc("support_count"), "service_a", "service_b")
    r = rules.withColumn("lift_rank", F.row_number().over(w))
    wu = Window.partitionBy(*PERIOD).orderBy(F.desc("support_count"), "lift_rank")
    whole = Window.partitionBy(*PERIOD)
    return r.select(
        "year", "month", "service_a", "service_b", F.col("lift_rank").cast("int"),
        (F.row_number().over(wu) <= 5).alias("is_top_users"),
        F.count(F.lit(1)).over(whole).alias("n_pairs"),
        F.sum(F.col("revenue_a") + F.col("revenue_b")).over(whole).alias("total_revenue"),
        F.avg("support_pct").over(whole).alias("mean_support_pct"))


def merchant_revenue(payments: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per (period, merchant) from PAYMENT rows to 'M' accounts."""
    rows = payments.where((F.col("transaction_type") == "PAYMENT") & F.col("amount").isNotNull()
                          & F.col("nameDest").startswith("M"))
    agg = rows.groupBy("year", "month", "transaction_type", "nameDest").agg(F.sum("amount").alias("_amt"))
    fees = products.select("transaction_type", "fee_rate")
    return agg.join(fees, "transaction_type", "left").select(
        "year", "month", F.col("nameDest").alias("merchant"), (F.col("_amt") * F.col("fee_rate")).alias("revenue"))


def segment_concentration(merchants: DataFrame) -> DataFrame:
    """Per period: merchants, the top merchant, top-three revenue share and concentration level.

    The top-three filter on row_number lets Spark keep only three rows per
    period in each task before the shuffle (window group limit).
    """
    w = Window.partitionBy(*PERIOD).orderBy(F.desc("revenue"), "merchant")
    top3 = merchants.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 3) \
        .groupBy(*PERIOD).agg(F.sum("revenue").alias("_top3"),
                              F.min(F.struct("_r", "merchant")).getField("merchant").alias("top_merchant"))
    tot = merchants.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("n_merchants"), F.sum("revenue").alias("_all"))
    out = tot.join(top3, PERIOD, "left")
    share = F.lit(100.0) * safe_ratio("_top3", "_all")
    return out.select("year", "month", F.col("n_merchants").cast("long"), "top_merchant", share.alias("top3_share")) \
        .withColumn("level", F.when(F.col("top3_share") > 70, "high").when(F.col("top3_share") > 50, "moderate")
                    .otherwise("low"))


def service_stack(rules: DataFrame) -> DataFrame:
    """Per (period, service): revenue and users stacked from both sides of every pair."""
    a = rules.select("year", "month", F.col("service_a").alias("service"), F.col("revenue_a").alias("rev"),
                     "support_count")
    b = rules.select("year", "month", F.col("service_b").alias("service"), F.col("revenue_b").alias("rev"),
                     "support_count")
    return a.unionByName(b).groupBy("year", "month", "service").agg(
        F.sum(F.col("rev").cast("decimal(38,6)")).cast("double").alias("pair_revenue"), F.sum("support_count").cast("long").alias("users"))


def service_totals(stack: DataFrame, top: int = 10) -> DataFrame:
    w = Window.partitionBy(*PERIOD).orderBy(F.desc("pair_revenue"), "service")
    return stack.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top) \
        .select("year", "month", "service", "rank", "pair_revenue", "users")


def portfolio_quadrant(stack: DataFrame) -> DataFrame:
    """Star, cash cow, question mark or dog against the period's exact medians."""
    stack = materialize(stack)  # one set of sums for the medians and for what is compared with them
    med_rev = exact_quantiles(stack, PERIOD, "pair_revenue", {"_mr": 0.5})
    med_users = exact_quantiles(stack, PERIOD, "users", {"_mu": 0.5})
    j = stack.join(med_rev, PERIOD).join(med_users, PERIOD)
    hi_r = F.col("pair_revenue") >= F.col("_mr")
    hi_u = F.col("users") >= F.col("_mu")
    quad = F.when(hi_r & hi_u, "star").when(hi_r, "cash_cow").when(hi_u, "question_mark").otherwise("dog")
    return j.select("year", "month", "service", "pair_revenue", "users", quad.alias("quadrant"))
