"""The monthly reporting refresh and keyed upserts of the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.operators import marts, period_store
from payguard.plans import reporting as rep
from payguard.session import checkpoint_root, work_folder

def refresh_marts(spark: SparkSession, base_dir: str, warehouse: str) -> DataFrame:
    """Build the six monthly marts and upsert each into `warehouse/<mart>` by its grain.

    Payments load first; campaign and ticket rows are kept only for periods present in the stored payment
    mart.  Returns rows per (mart, year, month) after the refresh.  Only months whose rows change are
    written, so running it again on the same input writes none.
    """
    root = warehouse.rstrip("/")
    wallet, products = rep.wallet(spark, base_dir), rep.products(spark, base_dir)

    def store(name: str, rows: DataFrame) -> None:
        period_store.upsert_periods(spark, f"{root}/{name}", rows, rep.MART_KEYS[name])

    store("payment_rollup", marts.payment_rollup(wallet, products))
    payments = period_store.read_periods(spark, f"{root}/payment_rollup")
    periods = marts.valid_periods(marts.payment_rollup(wallet, products) if payments is None else payments)
    store("campaign_rollup", marts.campaign_rollup(rep.campaigns(spark, base_dir), periods))
    store("support_rollup", marts.support_rollup(rep.tickets(spark, base_dir), periods))
    store("credit_rollup", marts.credit_rollup(rep.loans(spark, base_dir)))
    store("account_profile", marts.account_profile(wallet))
    store("cross_sell_rules", marts.cross_sell_rules(wallet, products))
    counts = [(name, e.period // 100, e.period % 100, e.rows) for name in rep.MART_KEYS for e in period_store.manifest(spark, f"{root}/{name}")]
    return spark.createDataFrame(counts, "mart string, year int, month int, rows long")


def monthly_marts_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly reporting job into a new warehouse folder under the checkpoint root."""
    checkpoint_root(spark)
    return refresh_marts(spark, base_dir, work_folder(spark, "warehouse"))


def keyed_upsert(spark: SparkSession, base_dir: str, mode: str = "update") -> DataFrame:
    """Upsert December 2024 onwards into a payment mart stored from 2024 rows, and read it back.

    Both batches come from the wallet ledger: the stored mart from steps
    before 8784 (year 2024), the new batch from steps 8040 on (December 2024
    onwards), so December 2024 keys appear in both.
    """
    checkpoint_root(spark)
    root = work_folder(spark, "payment-mart")
    w = rep.wallet(spark, base_dir)
    prod = rep.products(spark, base_dir)
    old = marts.payment_rollup(w.where(F.col("step") < 8784), prod)
    new = marts.payment_rollup(w.where(F.col("step") >= 8040), prod)
    period_store.upsert_periods(spark, root, old, rep.MART_KEYS["payment_rollup"])
    period_store.upsert_periods(spark, root, new, rep.MART_KEYS["payment_rollup"], mode=mode)
    stored = period_store.read_periods(spark, root)
    return old if stored is None else stored
