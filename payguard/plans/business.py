"""KPI, ranking and what-if jobs over the monthly marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.operators import kpis, marts, scenarios
from payguard.plans import reporting as rep
from payguard.sources.tables import read_table


def _payments(spark, base):
    return rep.stored_mart(spark, base, "payment_rollup")


def _credit(spark, base):
    return rep.stored_mart(spark, base, "credit_rollup")


def _support(spark, base):
    return rep.stored_mart(spark, base, "support_rollup")


def _campaign(spark, base):
    return rep.stored_mart(spark, base, "campaign_rollup")


def _targets(spark, base):
    return read_table(spark, base, "kpi_targets")


def payment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment KPIs per period and type with amount share and fraud band."""
    return kpis.payment_summary(_payments(spark, base_dir))


def region_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment totals and pooled fraud rate per period and region."""
    return kpis.region_summary(_payments(spark, base_dir))


def area_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional amount and accounts spread over urban, rural, border and island areas."""
    pay = marts.ledger_payments(rep.wallet(spark, base_dir), drop_null_amount=True)
    accounts = pay.groupBy("year", "month", "region").agg(F.countDistinct("nameOrig").alias("accounts"))
    return kpis.area_allocation(region_summary(spark, base_dir), accounts)


def credit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit KPIs per period and segment with NPL band and best and worst segment."""
    return kpis.credit_summary(_credit(spark, base_dir))


def merchant_region_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account-profile totals per period and region."""
    return kpis.merchant_region_summary(rep.stored_mart(spark, base_dir, "account_profile"))


def merchant_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk-band mix and suspected hidden-merchant exposure per period."""
    return kpis.merchant_exposure(rep.stored_mart(spark, base_dir, "account_profile"))


def acquisition_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly impressions, clicks, sign-ups, spend and cost per sign-up."""
    return kpis.acquisition_funnel(_campaign(spark, base_dir))


def unit_economics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly ARPU, LTV, CAC and LTV/CAC band."""
    return kpis.unit_economics(_payments(spark, base_dir), _credit(spark, base_dir), _support(spark, base_dir),
                               acquisition_funnel(spark, base_dir))


def annual_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly revenue, fraud and service KPIs next to their targets."""
    return kpis.annual_scorecard(_payments(spark, base_dir), _support(spark, base_dir), _targets(spark, base_dir))


def health_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly business health score with status and priority."""
    return kpis.health_score(annual_scorecard(spark, base_dir))


def period_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods and rows covered by each of the six marts."""
    return kpis.period_coverage({
        "payment_rollup": _payments(spark, base_dir), "campaign_rollup": _campaign(spark, base_dir),
        "support_rollup": _support(spark, base_dir), "credit_rollup": _credit(spark, base_dir),
        "account_profile": rep.stored_mart(spark, base_dir, "account_profile"),
        "cross_sell_rules": rep.stored_mart(spark, base_dir, "cross_sell_rules")})


def _history(spark, base):
    return kpis.kpi_history(_payments(spark, base), _credit(spark, base), _support(spark, base))


def kpi_trend(spark: SparkSession, base_dir: str, cutoff: tuple[int, int] | None = None,
              months: int | None = 12) -> DataFrame:
    """Last twelve payment periods with month-over-month changes and NPL trend."""
    return kpis.kpi_trend(_history(spark, base_dir), cutoff=cutoff, months=months)


def kpi_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-based warning and error alerts over every period."""
    return kpis.kpi_alerts(kpis.kpi_trend(_history(spark, base_dir), months=None), _targets(spark, base_dir))


def kpi_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coded findings per payment period."""
    return kpis.kpi_findings(payment_summary(spark, base_dir), _history(spark, base_dir))


def target_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly targets against actuals from the facts, with status and overall rating."""
    actuals = kpis.yearly_actuals(_payments(spark, base_dir), _support(spark, base_dir), _credit(spark, base_dir),
                                  acquisition_funnel(spark, base_dir))
    return kpis.target_gap(_targets(spark, base_dir), actuals)


def growth_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Low, base and high annual sign-up growth per channel with a 3-year projection."""
    return kpis.growth_quantiles(_campaign(spark, base_dir))


def retention_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort retention matrix from monthly churn."""
    return kpis.retention_matrix(_support(spark, base_dir), _credit(spark, base_dir))


def account_ranking(spark: SparkSession, base_dir: str, year: int | None = None, month: int | None = None,
                    risk_level: str | None = None, min_anomaly: float | None = None) -> DataFrame:
    """Account profiles of a period (default the latest) ranked by anomaly and volume."""
    return kpis.account_ranking(rep.stored_mart(spark, base_dir, "account_profile"), year, month, risk_level, min_anomaly)


def pair_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-sell pairs ranked by lift with the top five by shared users."""
    return kpis.pair_ranking(rep.stored_mart(spark, base_dir, "cross_sell_rules"))


def segment_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant revenue concentration per period."""
    pay = marts.ledger_payments(rep.wallet(spark, base_dir))
    return kpis.segment_concentration(kpis.merchant_revenue(pay, rep.products(spark, base_dir)))


def service_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten services per period by revenue stacked from cross-sell pairs."""
    return kpis.service_totals(kpis.service_stack(rep.stored_mart(spark, base_dir, "cross_sell_rules")))


def portfolio_quadrant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Services classified against the period's median revenue and users."""
    return kpis.portfolio_quadrant(kpis.service_stack(rep.stored_mart(spark, base_dir, "cross_sell_rules")))


def fee_impact(spark: SparkSession, base_dir: str, rows=scenarios.DEFAULT_FEE_SCENARIOS) -> DataFrame:
    """What-if fee change per period, payment type and scenario."""
    return scenarios.fee_impact(payment_summary(spark, base_dir), rep.products(spark, base_dir),
                                scenarios.fee_scenarios(spark, rows))


def limit_impact(spark: SparkSession, base_dir: str, rows=scenarios.DEFAULT_LIMIT_SCENARIOS) -> DataFrame:
    """What-if transaction limit change per period, payment type and scenario."""
    return scenarios.limit_impact(payment_summary(spark, base_dir), rep.products(spark, base_dir),
                                  scenarios.limit_scenarios(spark, rows))


def budget_impact(spark: SparkSession, base_dir: str, rows=scenarios.DEFAULT_BUDGET_SCENARIOS) -> DataFrame:
    """What-if marketing budget split per period and scenario."""
    return scenarios.budget_impact(_campaign(spark, base_dir), rows)


def credit_stress(spark: SparkSession, base_dir: str, rows=scenarios.DEFAULT_CREDIT_SCENARIOS,
                  k: float = 15.0) -> DataFrame:
    """What-if credit policy per period, segment and scenario."""
    return scenarios.credit_stress(credit_summary(spark, base_dir), scenarios.credit_scenarios(spark, rows), k)


def bundle_impact(spark: SparkSession, base_dir: str, discounts=scenarios.DEFAULT_DISCOUNTS) -> DataFrame:
    """What-if bundle discount for every ordered service pair and discount."""
    return scenarios.bundle_impact(rep.stored_mart(spark, base_dir, "cross_sell_rules"), discounts)


def conversion_impact(spark: SparkSession, base_dir: str, rates=scenarios.DEFAULT_CONVERSION_RATES) -> DataFrame:
    """What-if conversion of suspected hidden merchants per period and rate."""
    return scenarios.conversion_impact(rep.stored_mart(spark, base_dir, "account_profile"), rates)


def amount_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 payment amount per month and type (mergeable sketches)."""
    pay = marts.ledger_payments(rep.wallet(spark, base_dir), drop_null_amount=True)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return pay.groupBy("year", "month", F.col("transaction_type").alias("type")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "type", F.col("n").cast("long"),
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def active_accounts_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct paying accounts per month and type (HyperLogLog++), capped at the row count."""
    pay = marts.ledger_payments(rep.wallet(spark, base_dir))
    agg = pay.groupBy("year", "month", F.col("transaction_type").alias("type")).agg(
        F.count(F.lit(1)).alias("payments"), F.approx_count_distinct("nameOrig", rsd).alias("accounts"))
    return agg.select(F.col("year").cast("int"), F.col("month").cast("int"), "type",
                      F.col("payments").cast("long"),
                      F.least(F.col("accounts"), F.col("payments")).cast("long").alias("accounts"))
