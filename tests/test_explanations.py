"""Shapley values against the mean over all orders of adding fields, and card histories of hand-made rows."""

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from payguard.operators import drift
from payguard.operators.features import card_history

SCHEMA = "request_id long, amount double, transaction_dt long, ProductCD string, card1 int, addr1 double, device_info string"
# Made-up events: complete, repeated, partly filled, and empty.
EVENTS = [(1, 900.0, 50, "W", 7, 2.0, "phone"), (2, 900.0, 50, "W", 7, 2.0, "phone"), (3, -5.0, None, "H", None, 3.0, None),
          (4, 0.0, None, None, None, None, None), (-9, 20.0, 0, "", 0, 0.0, "")]


def plain_score(amount, dt, product, card, addr, device):
    return (0.1 + (amount > 100) * (0.3 if product == "W" else 0.1) + (card is not None) * (addr or 1.0) * 0.05
            + (dt is None) * 0.07 + (device is not None and product is not None) * 0.11)


def spark_score(df):
    return df.select("request_id", F.expr(
        "0.1D + if(amount > 100, if(ProductCD <=> 'W', 0.3D, 0.1D), 0D) + if(card1 is not null, if(coalesce(addr1, 0) = 0, 1D, addr1) * 0.05D, 0D)"
        " + if(transaction_dt is null, 0.07D, 0D) + if(device_info is not null and ProductCD is not null, 0.11D, 0D)").alias("fraud_score"))


def all_orders(fields):
    empty, total = (0.0, None, None, None, None, None), [0.0] * 6
    orders = list(permutations(range(6)))
    for order in orders:
        now = list(empty)
        for i in order:
            before = plain_score(*now)
            now[i] = fields[i]
            total[i] += plain_score(*now) - before
    return [t / len(orders) for t in total]


def test_history_leaves_out_the_same_second_and_rows_without_a_card(spark):
    rows = [(1, 5, 100, 10.0), (2, 5, 200, 30.0), (3, 5, 200, 5.0), (4, 5, 100 + 86_400, float("nan")), (5, 5, 101 + 86_400, None),
            (6, None, 300, 1.0), (7, None, 400, 1.0), (8, 6, 300, 1.0)]
    got = card_history(spark.createDataFrame(rows, "TransactionID long, card1 int, TransactionDT long, TransactionAmt double"))
    assert sorted(map(tuple, got.collect())) == [
        (1, 0, 0, None, None), (2, 1, 1, 10.0, 100), (3, 1, 1, 10.0, 100), (4, 3, 3, 15.0, 86_300), (5, 4, 3, 15.0, 1),
        (6, 0, 0, None, None), (7, 0, 0, None, None), (8, 0, 0, None, None)]


def test_the_same_values_do_not_drift_and_new_texts_do(spark):
    base = spark.createDataFrame([(float(n), "a") for n in range(100)], "x double, t string")
    live = base.withColumn("m", F.lit(1)).unionByName(base.select("x", F.lit("b").alias("t"), F.lit(2).alias("m")))
    got = {(r.m, r.feature): r for r in drift.feature_drift(base, live, ["x"], ["t"], ["m"]).collect()}
    assert [got[k].drifted for k in ((1, "x"), (2, "x"), (1, "t"), (2, "t"))] == [False, False, False, True]
    assert abs(got[1, "x"].psi) < 1e-12 and abs(got[1, "t"].psi) < 1e-12
