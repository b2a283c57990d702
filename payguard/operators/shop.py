"""Shop orders: totals with discounts and coupons, checkout of open carts, and a spend guard.

Inputs are plain DataFrames:

* orders: order_id, user_id, ordered, coupon_code, country
* order lines: order_id, quantity, price (list price), discount_price (nullable)
* coupons: code, amount
* payments: payment_id, user_id, paid_at, amount, country

Money is summed as decimals, so totals are exact to the cent however the rows are spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOME_COUNTRY = "IN"


def _money(amount: Column | str) -> Column:
    """Amount in whole cents; null for NaN and infinities."""
    return (F.col(amount) if isinstance(amount, str) else amount).try_cast("decimal(18,2)")


def line_totals(lines: DataFrame) -> DataFrame:
    """Per line: total at the discount price when it is set and non-zero, else at list price; saving."""
    full, reduced = _money("price"), _money("discount_price")
    paid = F.when(reduced != 0, reduced).otherwise(full)
    return lines.select("*", (F.col("quantity") * paid).alias("line_total"),
                        (F.col("quantity") * (full - paid)).alias("line_saving"))


def order_totals(orders: DataFrame, lines: DataFrame, coupons: DataFrame) -> DataFrame:
    """Every order with its lines, items, subtotal, savings, coupon and total, which may be negative.

    Orders without lines count as 0.  A coupon applies only if its code is exactly the order's.
    """
    sums = line_totals(lines).groupBy("order_id").agg(
        F.count("*").alias("n_lines"), F.sum("quantity").alias("items"), F.sum("line_total").alias("subtotal"),
        F.sum("line_saving").alias("saved"))
    codes = coupons.groupBy(F.col("code").alias("coupon_code")).agg(F.max(_money("amount")).alias("coupon"))
    joined = orders.join(sums, "order_id", "left").join(codes, "coupon_code", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return joined.select(*orders.columns, *map(zero, ("n_lines", "items", "subtotal", "saved", "coupon"))).withColumn(
        "total", F.col("subtotal") - F.col("coupon"))


def checkout(totals: DataFrame, payments: DataFrame, country: str = HOME_COUNTRY, factor: str = "1.5") -> DataFrame:
    """Add `status` to order totals: 'over_limit', 'country' or 'accepted'.

    The limit is `factor` times the largest payment so far, cut to whole cents; without payments
    there is none.
    """
    largest = payments.agg(F.max(F.col("amount").try_cast("decimal(24,6)")).alias("m")).select(
        F.floor(F.col("m") * F.lit(factor).cast("decimal(6,3)") * 100)).first()[0]
    over = F.floor(F.col("total") * 100) > F.lit(largest)
    return totals.withColumn("status", F.when(over, "over_limit").when(F.col("country").eqNullSafe(country), "accepted")
                             .otherwise("country"))


def spend_guard(payments: DataFrame, allowed_countries: list[str], factor: float = 1.5,
                per_user: bool = False) -> DataFrame:
    """Verdict per payment: 'over_limit' when amount exceeds `factor` x the largest earlier payment.

    The limit compares whole cents: int(amount*100) > int(factor*max_paid*100).
    Otherwise 'country_not_allowed' when the country is not in the allowed
    set, else 'accepted'.  The history is every payment on an earlier day
    (per user with `per_user`); the first day has no limit.  Daily maxima
    are computed first, so the running window sees one row per day (and per
    user), not one per payment.  Null and NaN amounts set no limit.
    """
    keys = ["user_id"] if per_user else []
    payments = payments.withColumn("_day", F.to_date("paid_at"))
    daily = payments.where(~F.isnan("amount")).groupBy(*keys, "_day").agg(F.max("amount").alias("_day_max"))
    w = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    steps = daily.select(*keys, "_day", F.max("_day_max").over(w).alias("max_paid"))
    limits = steps.select(*[F.col(c).alias(f"_of_{c}") for c in [*keys, "_day"]], "max_paid")
    same = F.lit(True)
    for c in [*keys, "_day"]:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    j = payments.join(limits, same, "left")
    cents = F.floor(F.col("amount") * 100)
    cap = F.floor(F.lit(factor) * F.col("max_paid") * 100)
    verdict = F.when(F.col("max_paid").isNotNull() & (cents > cap), "over_limit") \
        .when(~F.coalesce(F.col("country").isin(list(allowed_countries)), F.lit(False)), "country_not_allowed") \
        .otherwise("accepted")
    return j.select("payment_id", "user_id", "paid_at", "amount", "country", "max_paid", verdict.alias("verdict"))
