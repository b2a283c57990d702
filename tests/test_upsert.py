import tempfile

import pytest

from payguard.operators import period_store, upsert
from payguard.plans import refresh, reporting, training

KEY = ["k"]


def _df(spark, rows):
    return spark.createDataFrame(rows, "k long, a double, b string")


@pytest.mark.parametrize("mode,want", [
    ("update", {1: (1.0, "x"), 2: (None, "y2"), 3: (3.0, "z")}),
    ("ignore", {1: (1.0, "x"), 2: (2.0, "y"), 3: (3.0, "z")}),
    ("replace", {1: (1.0, "x"), 2: (None, "y2"), 3: (3.0, "z")}),
])
def test_merge_modes(spark, mode, want):
    old = _df(spark, [(1, 1.0, "x"), (2, 2.0, "y")])
    new = _df(spark, [(2, None, "y2"), (3, 3.0, "z")])
    got = {r.k: (r.a, r.b) for r in upsert.merge_rows(old, new, KEY, mode).collect()}
    assert got == want


def test_update_listed_columns_only(spark):
    old = _df(spark, [(1, 1.0, "x")])
    new = _df(spark, [(1, 9.0, "n")])
    got = upsert.merge_rows(old, new, KEY, "update", columns=["a"]).first()
    assert (got.a, got.b) == (9.0, "x")


def test_versioned_store_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    batch = _df(spark, [(1, 1.0, "x"), (2, 2.0, "y")])
    assert upsert.upsert(spark, root, batch, KEY) == 1
    assert upsert.upsert(spark, root, _df(spark, [(2, 5.0, "q")]), KEY) == 2
    first = sorted(map(tuple, upsert.read_current(spark, root).collect()))
    assert upsert.upsert(spark, root, _df(spark, [(2, 5.0, "q")]), KEY) == 3
    assert sorted(map(tuple, upsert.read_current(spark, root).collect())) == first
    assert upsert.published_versions(spark, root) == [1, 2, 3]


def test_keyed_upsert_keeps_every_key_once(spark, sf001):
    out = refresh.keyed_upsert(spark, sf001)
    keys = out.select(*reporting.MART_KEYS["payment_rollup"])
    assert keys.count() == keys.distinct().count() > 0


def test_refresh_twice_changes_nothing(spark, sf0001):
    wh = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh"
    a = sorted(map(tuple, refresh.refresh_marts(spark, sf0001, wh).collect()))
    b = sorted(map(tuple, refresh.refresh_marts(spark, sf0001, wh).collect()))
    assert a == b and {r[0] for r in a} == set(reporting.MART_KEYS)
    for mart in reporting.MART_KEYS:
        first, second = (spark.read.parquet(f"{wh}/{mart}/manifest/v=00000{v}").select("period", "path").collect() for v in (1, 2))
        assert sorted(first) == sorted(second) != []


def test_only_changed_months_are_rewritten(spark, monkeypatch):
    root, key = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t", ["year", "month", "k"]
    rows = lambda *values: spark.createDataFrame(list(values), "year int, month int, k string, a double")
    assert period_store.upsert_periods(spark, root, rows((2024, 1, "x", 1.0), (2024, 2, "x", 2.0), (2024, 2, None, 3.0)), key) == [202401, 202402]
    first = {e.period: e.path for e in period_store.manifest(spark, root)}
    later = rows((2024, 1, "x", 1.0), (2024, 2, "x", 5.0), (2024, 3, "y", None))
    monkeypatch.setattr(period_store, "publish", lambda df, path: False)
    with pytest.raises(RuntimeError):
        period_store.upsert_periods(spark, root, later, key)
    monkeypatch.undo()
    assert {e.period: e.path for e in period_store.manifest(spark, root)} == first
    assert period_store.upsert_periods(spark, root, later, key) == [202402, 202403]
    second = {e.period: e.path for e in period_store.manifest(spark, root)}
    assert second[202401] == first[202401] and second[202402] != first[202402]
    got = {tuple(r) for r in period_store.read_periods(spark, root).collect()}
    assert got == {(2024, 1, "x", 1.0), (2024, 2, "x", 5.0), (2024, 2, None, 3.0), (2024, 3, "y", None)}


def test_master_table_is_joined_again_only_for_changed_files(spark, sf0001, monkeypatch):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("card_txns", "card_identity"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    built, build = [], training._split_master
    monkeypatch.setattr(training, "_split_master", lambda *args: built.append(1) or build(*args))
    n = training.split_master(spark, base).count()
    assert training.split_master(spark, base).count() == n and len(built) == 1
    one = spark.read.parquet(f"{base}/card_txns.parquet").limit(1).selectExpr("* except (TransactionID)", "-5L as TransactionID")
    one.write.mode("append").parquet(f"{base}/card_txns.parquet")
    assert training.split_master(spark, base).count() == n + 1 and len(built) == 2


def test_stored_marts_follow_their_input_files(spark, sf0001):
    first = reporting.stored_mart(spark, sf0001, "credit_rollup")
    again = reporting.stored_mart(spark, sf0001, "credit_rollup")
    assert sorted(first.inputFiles()) == sorted(again.inputFiles()) != []
