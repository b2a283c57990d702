import bisect
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from payguard.functions.ordering import exact_quantiles, running_totals
from payguard.operators import kpis
from payguard.plans import business, reporting


def test_retention_matrix_example(spark):
    support = spark.createDataFrame([(2024, 1, 0.1, 1), (2024, 2, 0.2, 1), (2024, 3, 0.5, 1)],
                                    "year int, month int, churn_rate double, churn_count long")
    credit = spark.createDataFrame([], "year int, month int, total_users long")
    got = {(r.cohort_month, r.month): r.value for r in kpis.retention_matrix(support, credit).collect()}
    want = {(1, 1): 100, (1, 2): 80, (1, 3): 40, (2, 1): 0, (2, 2): 100, (2, 3): 50, (3, 1): 0, (3, 2): 0, (3, 3): 100}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_retention_falls_back_to_churn_count_and_drops_periods(spark):
    support = spark.createDataFrame([(2024, 12, None, 5), (2025, 1, 0.0, 0), (2025, 2, 1.0, 3)],
                                    "year int, month int, churn_rate double, churn_count long")
    credit = spark.createDataFrame([(2024, 12, 50)], "year int, month int, total_users long")
    got = {(r.cohort_year, r.cohort_month, r.year, r.month): r.value
           for r in kpis.retention_matrix(support, credit).collect()}
    assert got[(2024, 12, 2025, 2)] == pytest.approx(0.0)
    assert got[(2024, 12, 2024, 12)] == 100 and (2025, 1, 2025, 1) not in got


def test_health_score_rules(spark):
    sc = spark.createDataFrame([(2024, 1000.0, 10.0, 4.0, 900.0, 5.0), (2025, None, 10.0, 3.0, None, 4.0)],
                               "year int, revenue double, fraud_amount double, csat double, revenue_target double, "
                               "csat_target double")
    got = {r.year: r for r in kpis.health_score(sc).collect()}
    assert got[2024].safety == pytest.approx(100 - 500 * 0.5 / 1000)
    assert got[2024].revenue_attainment == 100.0 and got[2024].csat_attainment == pytest.approx(80.0)
    assert got[2024].score == pytest.approx((99.75 + 100 + 80) / 3) and got[2024].status == "good"
    assert got[2025].safety == 100.0 and got[2025].revenue_attainment is None
    assert got[2025].score == pytest.approx((100 + 75) / 2) and got[2025].priority == "service"


def test_running_totals_spread_a_hot_group(spark):
    rows = [("hot", i, 1) for i in range(3000)] + [("cold", i, 2) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    out = running_totals(df, ["g"], ["o"], ["v"], partitions=7).collect()
    for r in out:
        assert r.v_before == (r.o if r.g == "hot" else 2 * r.o)


def test_exact_quantiles_match_numpy(spark):
    import numpy as np
    vals = [float(x) for x in np.random.default_rng(1).integers(0, 50, 501)] + [1.0, 2.0, 3.0, 10.0]
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(vals)], "g int, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"q25": .25, "q50": .5, "q90": .9}, partitions=5).collect()}
    for g in range(3):
        xs = np.array([v for i, v in enumerate(vals) if i % 3 == g])
        assert got[g].q25 == pytest.approx(np.quantile(xs, .25))
        assert got[g].q50 == pytest.approx(np.median(xs))
        assert got[g].q90 == pytest.approx(np.quantile(xs, .9))


def test_amount_quantiles_within_rank_error(spark, sf001):
    import duckdb, os
    got = business.amount_quantiles_approx(spark, sf001).collect()
    con = duckdb.connect()
    path = os.path.join(sf001, "wallet_payments.parquet")
    rows = con.execute(f"""SELECT year(d), month(d), type, list(amount ORDER BY amount) FROM (
        SELECT type, amount, DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d FROM '{path}'
        WHERE type IN ('PAYMENT','TRANSFER','CASH_IN','CASH_OUT','DEBIT') AND amount IS NOT NULL) GROUP BY ALL""").fetchall()
    sorted_amounts = {(y, m, t): a for y, m, t, a in rows}
    for r in got:
        xs = sorted_amounts[(r.year, r.month, r.type)]
        assert r.n == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(xs, v), bisect.bisect_right(xs, v)
            target = q * len(xs)
            assert lo - 0.01 * len(xs) - 1 <= target <= hi + 0.01 * len(xs) + 1


def test_active_accounts_within_error(spark, sf001):
    got = business.active_accounts_approx(spark, sf001)
    pay = reporting.marts.ledger_payments(reporting.wallet(spark, sf001))
    exact = pay.groupBy("year", "month", F.col("transaction_type").alias("type")).agg(
        F.countDistinct("nameOrig").alias("d"))
    for r in got.join(exact, ["year", "month", "type"]).collect():
        assert abs(r.accounts - r.d) <= 0.05 * r.d + 1 and r.accounts <= r.payments


def test_zone_distribution_grid_includes_zero_counts(spark):
    df = spark.createDataFrame([(0.1,), (0.5,), (0.9,), (None,)], "fraud_score double")
    from payguard.operators.decisions import zone_distribution
    got = {(r.low, r.high, r.zone): (r["count"], r.pct) for r in zone_distribution(df, [(0.35, 0.65), (0.95, 0.99)]).collect()}
    assert got[(0.35, 0.65, "ALLOW")] == (2, 50.0) and got[(0.35, 0.65, "BLOCK")][0] == 1
    assert got[(0.95, 0.99, "BLOCK")] == (0, 0.0) and got[(0.95, 0.99, "REVIEW")] == (0, 0.0)


def test_kpi_trend_changes_and_window(spark, sf001):
    rows = business.kpi_trend(spark, sf001).orderBy("year", "month").collect()
    assert len(rows) == 12 and rows[0].amount_change_pct is None
    for prev, cur in zip(rows, rows[1:]):
        assert cur.amount_change_pct == pytest.approx(100 * (cur.total_amount - prev.total_amount) / prev.total_amount)
    assert len({r.npl_trend for r in rows}) == 1


def test_target_gap_status_rules(spark):
    targets = spark.createDataFrame(
        [(2024, "REVENUE", "total_revenue", 100.0, "VND", "2024-01-01 00:00:00"),
         (2024, "REVENUE", "total_revenue", 200.0, "VND", "2024-02-01 00:00:00"),
         (2024, "RISK", "fraud_rate", 0.01, "ratio", "2024-01-01 00:00:00")],
        "target_year int, domain string, kpi_name string, target_value double, unit string, updated_at string") \
        .withColumn("updated_at", F.to_timestamp("updated_at"))
    actuals = spark.createDataFrame([(2024, "total_revenue", 190.0), (2024, "fraud_rate", 0.015)],
                                    "year int, kpi_name string, actual double")
    got = {r.kpi_name: r for r in kpis.target_gap(targets, actuals).collect()}
    assert got["total_revenue"].target == 200.0 and got["total_revenue"].status == "warning"
    assert got["fraud_rate"].status == "warning" and got["fraud_rate"].overall == "danger"


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_global_positions_are_exact_for_any_partitioning(spark, parts):
    from payguard.functions.ordering import global_positions
    rows = [(i % 17, i) for i in range(997)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(5)
    got = {(r.a, r.b): r.position for r in global_positions(df, ["a", "b"], partitions=parts).collect()}
    want = {k: i for i, k in enumerate(sorted(rows))}
    assert got == want


def test_zone_distribution_without_events(spark):
    from payguard.operators.decisions import zone_distribution
    df = spark.createDataFrame([], "fraud_score double")
    got = {(r.zone, r["count"], r.pct) for r in zone_distribution(df).collect()}
    assert got == {("ALLOW", 0, 0.0), ("REVIEW", 0, 0.0), ("BLOCK", 0, 0.0)}


def test_percent_ranks_keep_ties_and_need_no_join_on_values(spark):
    from payguard.functions.ordering import percent_ranks
    rows = [(g, v) for g in (None, "a", "b") for v in [5.0] * 40 + [1.0, None, 7.0, 7.0] + [float(i) for i in range(10, 60)]] + [("c", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    ranked = percent_ranks(df, ["g"], "v", "share")
    want = df.withColumn("share", F.percent_rank().over(Window.partitionBy("g").orderBy("v")))
    assert sorted(map(str, ranked.collect())) == sorted(map(str, want.collect()))
    # Only the small table of ranges is joined.
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
