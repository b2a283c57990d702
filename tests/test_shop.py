"""Shop totals, checkout and spend guard over order lines, coupons and payments made up for the tests."""

import datetime as dt

from payguard.operators import shop
from payguard.operators.upsert import read_current
from payguard.plans import shop as jobs
from payguard.session import work_folder

D = dt.datetime(2024, 1, 1)


def _tables(spark):
    orders = spark.createDataFrame(
        [(1, "u", False, None, "IN"), (2, "u", False, "TEN", "IN"), (3, "v", False, "ten", None), (4, "v", False, None, "US"),
         (5, "w", False, None, "IN"), (6, "w", True, None, "IN")],
        "order_id long, user_id string, ordered boolean, coupon_code string, country string")
    lines = spark.createDataFrame(
        [(1, 1, 2, 100.0, 80.0), (2, 1, 1, 50.0, 0.0), (3, 2, 3, 0.1, None), (4, 3, 1, 5.0, 4.0), (5, 4, 1, 999.99, None),
         (6, 6, 1, 1.0, None)], "line_id long, order_id long, quantity int, price double, discount_price double")
    coupons = spark.createDataFrame([("TEN", 10.0)], "code string, amount double")
    payments = spark.createDataFrame([(1, "u", 140.0, "IN", D), (2, "u", None, "IN", D), (3, "u", float("nan"), "IN", D)],
                                     "payment_id long, user_id string, amount double, country string, paid_at timestamp")
    return {"shop_orders": orders, "shop_order_lines": lines, "shop_coupons": coupons, "shop_payments": payments}


def test_order_totals(spark):
    t = _tables(spark)
    got = {r.order_id: (r.n_lines, float(r.saved), float(r.total)) for r in
           shop.order_totals(t["shop_orders"], t["shop_order_lines"], t["shop_coupons"]).collect()}
    assert got == {1: (2, 40.0, 210.0), 2: (1, 0.0, -9.7), 3: (1, 1.0, 4.0), 4: (1, 0.0, 999.99), 5: (0, 0.0, 0.0), 6: (1, 0.0, 1.0)}


def test_checkout_charges_every_cart_once(spark):
    base, till = work_folder(spark, "shop-tables"), work_folder(spark, "till")
    for name, df in _tables(spark).items():
        df.write.parquet(f"{base}/{name}.parquet")
    first = {r.order_id: r.status for r in jobs.shop_checkout(spark, base, till).collect()}
    assert first == {1: "accepted", 2: "accepted", 3: "country", 4: "over_limit", 5: "accepted"}
    # The charge of 210 raises the limit to 315 for later runs.
    again = {r.order_id: r.status for r in jobs.shop_checkout(spark, base, till).collect()}
    assert again == {3: "country", 4: "over_limit"}
    assert {r.order_id: r.amount for r in read_current(spark, f"{till}/payments").collect()} == {1: 210.0, 2: -9.7, 5: 0.0}
    assert {r.order_id: (r.ordered, r.reason) for r in read_current(spark, f"{till}/orders").collect()} == {
        1: (True, None), 2: (True, None), 3: (False, "country"), 4: (False, "over_limit"), 5: (True, None)}


def test_spend_guard_cents_and_country(spark):
    rows = [(1, "u", D, 100.0, "IN"), (2, "u", D + dt.timedelta(days=1), 150.0, "IN"),
            (3, "u", D + dt.timedelta(days=2), 225.01, "IN"), (4, "u", D + dt.timedelta(days=3), 1.0, "US"), (5, None, None, None, None)]
    pay = spark.createDataFrame(rows, "payment_id long, user_id string, paid_at timestamp, amount double, country string")
    for per_user in (False, True):
        got = {r.payment_id: r.verdict for r in shop.spend_guard(pay, ["IN"], per_user=per_user).collect()}
        assert got == {1: "accepted", 2: "accepted", 3: "over_limit", 4: "country_not_allowed", 5: "country_not_allowed"}
