"""Shop jobs: order totals, checkout of open carts, and the spend guard over past payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.operators import shop
from payguard.operators.upsert import read_current, upsert
from payguard.session import checkpoint_root, materialize, work_folder
from payguard.sources.tables import read_table

MONEY = ("subtotal", "saved", "coupon", "total")


def _totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return shop.order_totals(*(read_table(spark, base_dir, t) for t in ("shop_orders", "shop_order_lines", "shop_coupons")))


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, items, savings, coupon and total of every order."""
    return _totals(spark, base_dir).select("order_id", F.col("n_lines").alias("cart_size"), "items",
                                           *[F.col(c).cast("double").alias(c) for c in MONEY])


def spend_guard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every past payment against its user's largest earlier one and the home country."""
    return shop.spend_guard(read_table(spark, base_dir, "shop_payments"), [shop.HOME_COUNTRY], per_user=True)


def shop_checkout(spark: SparkSession, base_dir: str, till: str | None = None) -> DataFrame:
    """Check out all open carts: price, coupon, payment limit and country, then charge or reject.

    Charges go to the table `till`/payments and every cart's state, with the reason of a rejection, to
    `till`/orders (by default in a new work folder).  A later run with the same `till` leaves out carts
    that were charged, so no order pays twice, also after a run that broke off between the two tables.
    """
    checkpoint_root(spark)
    till = (till or work_folder(spark, "till")).rstrip("/")
    carts, paid = _totals(spark, base_dir).where("not ordered"), read_table(spark, base_dir, "shop_payments").select("amount")
    charged = read_current(spark, f"{till}/payments")
    if charged is not None:
        carts = carts.join(charged.select("order_id"), "order_id", "left_anti")
        paid = paid.unionByName(charged.select("amount"))
    done = materialize(shop.checkout(carts, paid))
    accepted = F.col("status") == "accepted"
    upsert(spark, f"{till}/payments", done.where(accepted).select(
        "order_id", "user_id", F.col("total").cast("double").alias("amount"), "country",
        F.current_timestamp().alias("paid_at")), ["order_id"], mode="ignore")
    states = done.select("order_id", accepted.alias("ordered"), F.when(~accepted, F.col("status")).alias("reason"))
    if charged is not None:
        states = states.unionByName(charged.select("order_id", F.lit(True).alias("ordered"), F.lit(None).cast("string").alias("reason")))
    upsert(spark, f"{till}/orders", states, ["order_id"])
    return done.select("order_id", "n_lines", F.col("saved").cast("double").alias("saved"),
                       F.col("total").cast("double").alias("total"), "status")
