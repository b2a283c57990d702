"""Monthly marts built from raw facts.

Each mart aggregates on Spark with partial (map-side) aggregation before the
shuffle, and joins small dimensions only after the facts are reduced to mart
rows, so no fact row is ever broadcast or joined to a dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payguard.functions.columns import (PAYMENT_TYPES, count_if, md5_bucket, period_columns, period_index,
                                        region_of_bucket, safe_ratio, step_date, sum0)
from payguard.functions.ordering import percent_ranks

PAYMENT_KEY = ["year", "month", "transaction_type", "region"]

# Canonical borrower segments; raw spellings are matched ignoring case and spacing.
CREDIT_SEGMENTS = ["Student", "Office Worker", "Small Business", "Retiree", "Gen Z", "Market Trader"]


def account_regions(wallet: DataFrame) -> DataFrame:
    """One row per distinct paying account with its MD5 bucket and region."""
    accounts = wallet.select("nameOrig").where(F.col("nameOrig").isNotNull()).distinct()
    bucket = md5_bucket("nameOrig")
    return accounts.select("nameOrig", bucket.alias("bucket"), region_of_bucket(bucket).alias("region"))


def ledger_payments(wallet: DataFrame, drop_null_amount: bool = False) -> DataFrame:
    """Known-type ledger rows with calendar date, period and payer region.

    Other type spellings are dropped; repeated rows are kept and count each time.
    """
    d = step_date("step")
    rows = wallet.where(F.col("type").isin(PAYMENT_TYPES))
    if drop_null_amount:
        rows = rows.where(F.col("amount").isNotNull())
    return rows.select(
        F.col("type").alias("transaction_type"), "amount", "nameOrig", "nameDest", "isFraud",
        d.alias("pay_date"), *period_columns(d),
        region_of_bucket(md5_bucket("nameOrig")).alias("region"),
    )


def payment_rollup(wallet: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly payment mart per (year, month, transaction_type, region)."""
    pay = ledger_payments(wallet)
    fraud = (F.col("isFraud") == 1) & F.col("amount").isNotNull()
    agg = pay.groupBy(*PAYMENT_KEY).agg(
        F.count("amount").alias("total_count"),
        sum0("amount").alias("total_amount"),
        count_if(fraud).alias("fraud_count"),
        sum0(F.when(fraud, F.col("amount"))).alias("fraud_amount"),
    )
    fees = products.select("transaction_type", "fee_rate")
    rate = safe_ratio("fraud_count", "total_count")
    return agg.join(fees, "transaction_type", "left").select(
        F.col("year").cast("int"), F.col("month").cast("int"), "transaction_type", "region",
        F.col("total_count").cast("long"), "total_amount",
        (F.col("total_amount") * F.col("fee_rate")).alias("revenue_estimated"),
        F.col("fraud_count").cast("long"), "fraud_amount",
        rate.alias("fraud_rate"), (F.lit(1.0) - rate).alias("avg_score"),
    )


def account_profile(wallet: DataFrame) -> DataFrame:
    """Monthly activity profile per paying account.

    anomaly_score is the percent rank of monthly volume within the period,
    computed in ranges of volumes so a busy month is spread over many tasks.
    """
    pay = ledger_payments(wallet, drop_null_amount=True)
    # Active days are bits of one number, so an account's month is moved and summed once.
    # Exact decimal sums: equal volumes must not depend on the order in which partial sums arrive.
    acct = pay.groupBy("year", "month", "nameOrig").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1, day(pay_date) - 1)"))).cast("long").alias("active_days"),
        F.sum(F.col("amount").cast("decimal(38,6)")).alias("amt"))
    acct = acct.select(
        "year", "month", "nameOrig", "txn_count",
        F.floor(F.col("txn_count") / F.col("active_days")).cast("long").alias("daily_txn_count"),
        (F.col("amt") / F.col("active_days")).cast("double").alias("daily_txn_amount"),
        (F.col("amt") * 30 / F.col("active_days")).cast("double").alias("monthly_volume"),
    )
    prof = percent_ranks(acct, ["year", "month"], "monthly_volume", "anomaly_score") \
        .where(F.col("year").isNotNull() & F.col("monthly_volume").isNotNull())
    merchant = F.col("nameOrig").startswith("M")
    revenue = F.col("monthly_volume") * F.when(merchant, F.lit(0.15)).otherwise(F.lit(0.02))
    return prof.select(
        F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("nameOrig").alias("account_id"),
        F.when(merchant, "merchant").otherwise("personal").alias("account_type"),
        region_of_bucket(md5_bucket("nameOrig")).alias("region"),
        F.col("txn_count").cast("long"), "daily_txn_count", "daily_txn_amount", "monthly_volume",
        "anomaly_score",
        F.when(F.col("anomaly_score") > 0.75, "HIGH").when(F.col("anomaly_score") > 0.5, "MEDIUM")
         .otherwise("LOW").alias("risk_level"),
        ((~merchant) & (F.col("monthly_volume") > 100_000_000)).alias("is_suspected_merchant"),
        revenue.alias("est_monthly_revenue"),
        (revenue * 0.1).alias("est_tax_collectable"),
    )


def cross_sell_rules(wallet: DataFrame, products: DataFrame) -> DataFrame:
    """Ordered service pairs co-used by the same account in a month.

    Each account's set of services (at most the five payment types) is built
    with collect_set and expanded into ordered pairs JVM-side; pair counts are
    then a plain aggregate.  Nothing holds more than one account's services.
    """
    pay = ledger_payments(wallet, drop_null_amount=True).select(
        "year", "month", F.col("transaction_type").alias("service"), "nameOrig", "amount")
    per_user = pay.groupBy("year", "month", "nameOrig").agg(F.collect_set("service").alias("svc"))
    pairs = per_user.select(
        "year", "month",
        F.explode(F.flatten(F.transform("svc", lambda a: F.transform(
            F.filter("svc", lambda b: b != a), lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("p"))
    pair_counts = pairs.groupBy("year", "month", F.col("p.a").alias("service_a"), F.col("p.b").alias("service_b")) \
        .agg(F.count(F.lit(1)).alias("support_count"))
    users_total = per_user.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_users"))
    svc = pay.groupBy("year", "month", "service").agg(
        F.countDistinct("nameOrig").alias("users"), F.sum("amount").alias("amount"))
    prod = products.select(F.col("transaction_type").alias("service"), "fee_rate", "margin_rate")
    svc = svc.join(prod, "service", "left").select(
        "year", "month", "service", "users", (F.col("amount") * F.col("fee_rate")).alias("revenue"), "margin_rate")
    a = svc.select("year", "month", F.col("service").alias("service_a"), F.col("users").alias("users_a"),
                   F.col("revenue").alias("revenue_a"), F.col("margin_rate").alias("profit_margin_a"))
    b = svc.select("year", "month", F.col("service").alias("service_b"), F.col("users").alias("users_b"),
                   F.col("revenue").alias("revenue_b"), F.col("margin_rate").alias("profit_margin_b"))
    out = pair_counts.join(users_total, ["year", "month"]).join(a, ["year", "month", "service_a"]) \
        .join(b, ["year", "month", "service_b"])
    conf = F.col("support_count") / F.col("users_a")
    return out.select(
        F.col("year").cast("int"), F.col("month").cast("int"), "service_a", "service_b",
        F.col("support_count").cast("long"),
        (F.lit(100.0) * F.col("support_count") / F.col("n_users")).alias("support_pct"),
        conf.alias("confidence"),
        (conf / (F.col("users_b") / F.col("n_users"))).alias("lift"),
        "revenue_a", "revenue_b", "profit_margin_a", "profit_margin_b",
    )


def canonical_segment(raw: str = "segment"):
    """Trimmed, space-collapsed segment matched ignoring case to the canonical spelling."""
    tidy = F.regexp_replace(F.trim(F.col(raw)), r"\s+", " ")
    expr = None
    for name in CREDIT_SEGMENTS:
        cond = F.lower(tidy) == name.lower()
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(tidy)


def _loan_months(loans: DataFrame) -> DataFrame:
    """Loan snapshots, copies once, with their period, canonical segment and balance."""
    snaps = loans.dropDuplicates(["loan_id", "snapshot_month"])
    balance = F.coalesce(F.col("outstanding_balance"), F.col("credit_limit") * 0.6)
    return snaps.select(
        "loan_id", *period_columns(F.col("snapshot_month")),
        canonical_segment().alias("segment"),
        F.coalesce(F.col("region"), F.lit("Unknown")).alias("region"),
        "borrower_id", "credit_limit", "interest_rate", "default_probability", "days_past_due",
        balance.alias("balance"))


def loan_migration(loans: DataFrame) -> DataFrame:
    """Loans and balance that moved from one overdue band to another, per starting month and segment.

    A loan without a snapshot in the next month has closed.  The latest month starts no move.
    """
    band = F.when(F.col("days_past_due") > 90, "overdue_90").when(F.col("days_past_due") > 30, "overdue_30").otherwise("current")
    rows = _loan_months(loans).select("loan_id", "year", "month", "segment", "balance", period_index().alias("period"), band.alias("from_band"))
    latest = rows.agg(F.max("period")).first()[0]
    # A loan has one row a month, so its window stays small.
    later = F.lead(F.struct("period", "from_band")).over(Window.partitionBy("loan_id").orderBy("period"))
    moves = rows.withColumn("later", later).where(F.col("period") < F.lit(latest)).withColumn(
        "to_band", F.when(F.col("later.period") == F.col("period") + 1, F.col("later.from_band")).otherwise("closed"))
    group = ["year", "month", "segment", "from_band"]
    out = moves.groupBy(*group, "to_band").agg(F.count(F.lit(1)).alias("loans"), sum0("balance").alias("balance"))
    return out.withColumn("share", safe_ratio("balance", F.sum("balance").over(Window.partitionBy(*group))))


def credit_rollup(loans: DataFrame) -> DataFrame:
    """Monthly credit mart per (year, month, segment, region) from loan snapshots."""
    agg = _loan_months(loans).groupBy("year", "month", "segment", "region").agg(
        F.countDistinct("borrower_id").alias("total_users"),
        F.avg("credit_limit").alias("credit_limit"),
        F.avg("interest_rate").alias("interest_rate"),
        F.avg("default_probability").alias("default_probability"),
        sum0("balance").alias("total_outstanding"),
        sum0(F.when(F.col("days_past_due") > 30, F.col("balance"))).alias("overdue_30d_amount"),
        sum0(F.when(F.col("days_past_due") > 90, F.col("balance"))).alias("overdue_90d_amount"),
        sum0(F.col("balance") * F.col("interest_rate") / 1200).alias("revenue_interest"),
    )
    return agg.select(
        F.col("year").cast("int"), F.col("month").cast("int"), "segment", "region",
        F.col("total_users").cast("long"), "credit_limit", "interest_rate", "default_probability",
        "total_outstanding", "overdue_30d_amount", "overdue_90d_amount",
        (F.lit(100.0) * safe_ratio("overdue_90d_amount", "total_outstanding")).alias("npl_rate"),
        "revenue_interest",
    )


def valid_periods(payment_mart: DataFrame) -> DataFrame:
    """Distinct (year, month) of the payment mart: the periods other marts may use."""
    return payment_mart.select("year", "month").distinct()


def conform_periods(rows: DataFrame, periods: DataFrame, date_col: str = "date") -> DataFrame:
    """Add year, month and status ('valid', 'bad_date', 'out_of_range') to dated rows.

    periods is one row per month of the payment mart, so its size is bounded
    by the calendar; it is broadcast.
    """
    dated = rows.withColumn("year", F.year(date_col)).withColumn("month", F.month(date_col))
    marked = dated.join(F.broadcast(periods.withColumn("_valid", F.lit(True))), ["year", "month"], "left")
    status = F.when(F.col(date_col).isNull(), "bad_date") \
        .when(F.col("_valid").isNull(), "out_of_range").otherwise("valid")
    return marked.withColumn("status", status).drop("_valid")


def period_conform_counts(campaigns: DataFrame, tickets: DataFrame, periods: DataFrame) -> DataFrame:
    """Row counts per (source, status, year, month); year and month are null for bad dates."""
    def counts(df: DataFrame, source: str) -> DataFrame:
        c = conform_periods(df.select("date"), periods)
        return c.select(
            F.lit(source).alias("source"), "status",
            F.when(F.col("status") == "bad_date", F.lit(None)).otherwise(F.col("year")).cast("int").alias("year"),
            F.when(F.col("status") == "bad_date", F.lit(None)).otherwise(F.col("month")).cast("int").alias("month"))
    both = counts(campaigns, "campaigns").unionByName(counts(tickets, "tickets"))
    return both.groupBy("source", "status", "year", "month").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def tidy_channel(raw: str = "channel"):
    """Trimmed channel with each word capitalised; null or empty gives 'Marketing'."""
    t = F.trim(F.col(raw))
    return F.when(t.isNull() | (t == ""), F.lit("Marketing")).otherwise(F.initcap(t))


def campaign_rollup(campaigns: DataFrame, periods: DataFrame) -> DataFrame:
    """Monthly marketing mart per (year, month, channel) from valid campaign rows."""
    valid = conform_periods(campaigns, periods).where(F.col("status") == "valid")
    agg = valid.groupBy("year", "month", tidy_channel().alias("channel")).agg(
        F.avg("cac").alias("avg_cac"), F.avg("roi").alias("avg_roi"), F.avg("conversion").alias("avg_conversion"),
        F.sum("clicks").alias("total_clicks"), F.sum("impressions").alias("total_impressions"))
    # conversions reported in percent are recognised by their overall mean
    mean_conv = agg.agg(F.avg("avg_conversion")).first()[0]
    div = 100.0 if mean_conv is not None and mean_conv > 1 else 1.0
    agg = agg.withColumn("avg_conversion", F.col("avg_conversion") / F.lit(div))
    spend = F.col("avg_cac") * F.col("total_impressions") * F.col("avg_conversion")
    ltv = F.col("avg_cac") * (F.lit(1.0) + F.col("avg_roi") / 100)
    return agg.select(
        F.col("year").cast("int"), F.col("month").cast("int"), "channel",
        F.coalesce("avg_cac", F.lit(0.0)).alias("avg_cac"),
        F.coalesce("avg_roi", F.lit(0.0)).alias("avg_roi"),
        F.coalesce("avg_conversion", F.lit(0.0)).alias("avg_conversion"),
        F.coalesce("total_clicks", F.lit(0)).cast("long").alias("total_clicks"),
        F.coalesce("total_impressions", F.lit(0)).cast("long").alias("total_impressions"),
        F.coalesce(spend, F.lit(0.0)).alias("campaign_spend"),
        F.coalesce(ltv, F.lit(0.0)).alias("ltv_estimated"),
    )


def support_rollup(tickets: DataFrame, periods: DataFrame) -> DataFrame:
    """Monthly customer-service mart from valid ticket rows (every row counted)."""
    valid = conform_periods(tickets, periods).where(F.col("status") == "valid")
    csat = F.coalesce(F.col("csat"), F.lit(3.5))
    rows = valid.select(
        "year", "month",
        F.coalesce(F.col("resolution_hours"), F.lit(24.0)).alias("hours"),
        csat.alias("csat"),
        ((F.col("loyalty") - 5) * 20).alias("nps"),
        (csat <= 2).alias("churn"))
    agg = rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("ticket_count"), F.avg("hours").alias("avg_resolution_hours"),
        F.avg("csat").alias("csat_score"), F.avg("nps").alias("nps_score"),
        count_if(F.col("churn")).alias("churn_count"))
    return agg.select(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("ticket_count").cast("long"),
        "avg_resolution_hours", "csat_score", "nps_score", F.col("churn_count").cast("long"),
        safe_ratio("churn_count", "ticket_count").alias("churn_rate"))
