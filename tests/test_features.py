import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from payguard.operators import features as feat
from payguard.plans import training


def test_transaction_features_example(spark):
    df = spark.createDataFrame([(1, 123456, 10.0), (2, -1, None), (3, 0, float("nan")), (4, 5, -3.0)],
                               "TransactionID long, TransactionDT long, TransactionAmt double")
    got = {r.TransactionID: r for r in df.select("TransactionID", *feat.transaction_features(df)).collect()}
    assert (got[1].hour, got[1].day, got[1].week) == (10.0, 1.0, 0.0)
    assert got[1].log_amount == pytest.approx(math.log1p(10.0))
    assert (got[2].hour, got[2].day, got[2].week) == (23.0, -1.0, -1.0)
    assert got[2].log_amount == 0.0 and got[3].log_amount == 0.0 and got[4].log_amount == 0.0


def test_entity_key_formats(spark):
    df = spark.createDataFrame([(7466, 285.0, None, "Orbit-M21"), (None, None, 100.5, " x Y ")],
                               "card1 int, card2 double, addr1 double, DeviceInfo string")
    keys = [r.k for r in df.select(feat.entity_key(df).alias("k")).collect()]
    assert keys == ["7466|285.0|na|Orbit-M21", "na|na|100.5| x Y "]
    empty = spark.range(1).select(feat.entity_key(spark.range(1).drop("id")).alias("k")).first().k
    assert empty == "unknown"


def test_temporal_split_sizes_and_order(spark):
    rows = [(i, (i * 7919) % 50, 0) for i in range(90)]  # tied times break on id
    df = spark.createDataFrame(rows, "TransactionID long, TransactionDT long, isFraud int")
    out = feat.temporal_split(df).collect()
    counts = {s: sum(1 for r in out if r.split == s) for s in ("train", "val", "test")}
    assert counts == {"train": 62, "val": 14, "test": 14}
    ordered = sorted(out, key=lambda r: r.position)
    assert [(r.TransactionDT, r.TransactionID) for r in ordered] == sorted((r.TransactionDT, r.TransactionID) for r in out)
    assert [r.position for r in ordered] == list(range(90))
    two = feat.temporal_split(df, 0.85, None).collect()
    assert sum(r.split == "train" for r in two) == int(90 * 0.85)
    with pytest.raises(ValueError):
        feat.temporal_split(df, 0.9, 0.2)


def test_temporal_split_is_partitioning_independent(spark, sf001):
    a = training.temporal_split(spark, sf001)
    b = feat.temporal_split(training.card_txns(spark, sf001).select("TransactionID", "TransactionDT")
                            .repartition(13), 0.7, 0.15)
    got_a = {r.TransactionID: (r.position, r.split) for r in a.collect()}
    got_b = {r.TransactionID: (r.position, r.split) for r in b.collect()}
    assert got_a == got_b


def test_fraction_sample_properties(spark, sf001):
    tx = training.card_txns(spark, sf001).select(*training.SAMPLE_COLUMNS)
    n = tx.count()
    small = {r.TransactionID for r in feat.fraction_sample(tx, 0.1, 7).collect()}
    large = {r.TransactionID for r in feat.fraction_sample(tx.repartition(5), 0.3, 7).collect()}
    assert small <= large
    assert abs(len(small) - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9)
    assert feat.fraction_sample(tx, 1.0, 7).count() == n
    again = {r.TransactionID for r in feat.fraction_sample(tx, 0.1, 7).collect()}
    assert again == small


@pytest.mark.parametrize("m,ratio", [(200, 0.25), (5000, None), (301, 0.5)])
def test_class_resample_exact_counts(spark, sf0001, m, ratio):
    tx = training.card_txns(spark, sf0001).select(*training.SAMPLE_COLUMNS, "ProductCD")
    stats = tx.agg(F.count(F.lit(1)).alias("n"), F.sum("isFraud").alias("p")).first()
    out = feat.class_resample(tx, m, ratio, seed=3).collect()
    r = ratio if ratio is not None else stats.p / stats.n
    want_pos = int(m * r + 0.5)
    assert len(out) == m and sum(x.isFraud for x in out) == want_pos
    ids = [x.TransactionID for x in out if x.isFraud == 0]
    if len(ids) <= stats.n - stats.p:
        assert len(set(ids)) == len(ids)
    again = feat.class_resample(tx, m, ratio, seed=3).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out))


def test_identity_join_rejects_duplicate_keys(spark):
    tx = spark.createDataFrame([(1, 0), (1, 1)], "TransactionID long, isFraud int")
    ident = spark.createDataFrame([(1, "d")], "TransactionID long, DeviceInfo string")
    with pytest.raises(ValueError):
        feat.identity_join(tx, ident)


def test_dataset_profile_counts(spark, sf001):
    r = training.dataset_profile(spark, sf001).first()
    assert r.n_transactions == 5500 and r.n_identity == 1437 and 0 < r.fraud_pct < 10


def test_temporal_split_sizes_on_table(spark, sf001):
    rows = training.temporal_split(spark, sf001).collect()
    n = len(rows)
    counts = {s: sum(1 for r in rows if r.split == s) for s in ("train", "val", "test")}
    assert counts["train"] == int(n * 0.7) and counts["train"] + counts["val"] == int(n * (0.7 + 0.15))
    assert sorted(r.position for r in rows) == list(range(n))
