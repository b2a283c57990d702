"""Monthly reporting jobs: marts rolled up from the raw wallet, campaign, ticket and loan tables.

Every rollup job upserts its mart by grain into a table stored by month, and returns that table.
`stored_mart` serves the jobs that build on marts: it reads the stored table while the files it was
built from are unchanged, and runs the rollup otherwise.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.operators import marts, period_store
from payguard.session import shared_folder
from payguard.sources.exports import scan_campaigns, scan_tickets
from payguard.sources.tables import read_table, table_path

MART_KEYS = {
    "payment_rollup": ["year", "month", "transaction_type", "region"],
    "campaign_rollup": ["year", "month", "channel"],
    "support_rollup": ["year", "month"],
    "credit_rollup": ["year", "month", "segment", "region"],
    "account_profile": ["year", "month", "account_id"],
    "cross_sell_rules": ["year", "month", "service_a", "service_b"],
}
MART_TABLES = {
    "payment_rollup": ["wallet_payments", "wallet_products"],
    "campaign_rollup": ["campaign_rows", "wallet_payments", "wallet_products"],
    "support_rollup": ["support_tickets", "wallet_payments", "wallet_products"],
    "credit_rollup": ["loan_snapshots"],
    "account_profile": ["wallet_payments"],
    "cross_sell_rules": ["wallet_payments", "wallet_products"],
}
WALLET_COLUMNS = ["step", "type", "amount", "nameOrig", "nameDest", "isFraud"]


def wallet(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wallet_payments", WALLET_COLUMNS)


def products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wallet_products")


def campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_campaigns(read_table(spark, base_dir, "campaign_rows"))


def tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_tickets(read_table(spark, base_dir, "support_tickets"))


def loans(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "loan_snapshots")


def _mart_root(spark: SparkSession, base_dir: str, name: str) -> str:
    return shared_folder(spark, f"marts/{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:12]}/{name}")


def _inputs(spark: SparkSession, base_dir: str, name: str) -> str:
    return period_store.fingerprint(spark, [table_path(base_dir, t) for t in MART_TABLES[name]])


def _upserted(spark: SparkSession, base_dir: str, name: str, rows: DataFrame) -> DataFrame:
    root = _mart_root(spark, base_dir, name)
    period_store.upsert_periods(spark, root, rows, MART_KEYS[name], inputs=_inputs(spark, base_dir, name))
    mart = period_store.read_periods(spark, root)
    return rows if mart is None else mart


def stored_mart(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The stored mart of this name, rolled up first if it is missing or its input files have changed."""
    root = _mart_root(spark, base_dir, name)
    entries = period_store.manifest(spark, root)
    if entries and entries[0].inputs == _inputs(spark, base_dir, name):
        return period_store.read_periods(spark, root)
    return ROLLUPS[name](spark, base_dir)


def payment_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly payment mart: count, amount, fee revenue and fraud per period, type and region."""
    return _upserted(spark, base_dir, "payment_rollup", marts.payment_rollup(wallet(spark, base_dir), products(spark, base_dir)))


def hash_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stable MD5 region bucket for every paying account."""
    return marts.account_regions(wallet(spark, base_dir))


def payment_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.valid_periods(stored_mart(spark, base_dir, "payment_rollup"))


def alias_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign export read by header alias with typed numbers and dates."""
    return campaigns(spark, base_dir)


def period_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid and rejected campaign and ticket rows against the payment periods."""
    return marts.period_conform_counts(campaigns(spark, base_dir), tickets(spark, base_dir),
                                       payment_periods(spark, base_dir))


def campaign_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly marketing mart by channel."""
    return _upserted(spark, base_dir, "campaign_rollup", marts.campaign_rollup(campaigns(spark, base_dir), payment_periods(spark, base_dir)))


def support_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly customer-service mart."""
    return _upserted(spark, base_dir, "support_rollup", marts.support_rollup(tickets(spark, base_dir), payment_periods(spark, base_dir)))


def credit_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly credit mart by segment and region."""
    return _upserted(spark, base_dir, "credit_rollup", marts.credit_rollup(loans(spark, base_dir)))


def loan_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves of loans between overdue bands from month to month, by segment."""
    return marts.loan_migration(loans(spark, base_dir))


def account_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly activity profile and risk band per paying account."""
    return _upserted(spark, base_dir, "account_profile", marts.account_profile(wallet(spark, base_dir)))


def cross_sell_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly co-use rules between wallet services."""
    return _upserted(spark, base_dir, "cross_sell_rules", marts.cross_sell_rules(wallet(spark, base_dir), products(spark, base_dir)))


ROLLUPS = {"payment_rollup": payment_rollup, "campaign_rollup": campaign_rollup, "support_rollup": support_rollup,
           "credit_rollup": credit_rollup, "account_profile": account_profile, "cross_sell_rules": cross_sell_rules}


def product_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment mart rows with their product's code, name, fee, limit and risk."""
    mart = stored_mart(spark, base_dir, "payment_rollup")
    prod = products(spark, base_dir).select("transaction_type", "product_code", "display_name",
                                            F.col("fee_rate").alias("_fee"), "txn_limit", "risk_level")
    return mart.join(prod, "transaction_type", "left").select(
        "year", "month", "transaction_type", "region", "total_amount", "product_code", "display_name",
        F.col("_fee").alias("fee_rate"), "txn_limit", "risk_level")
