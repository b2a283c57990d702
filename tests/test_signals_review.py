import datetime as dt

import pytest
from pyspark.sql import functions as F

from payguard.operators import signals
from payguard.plans import decisions as dplans

T0 = dt.datetime(2024, 5, 1, 21, 30)
EV = ("request_id long, received_at timestamp, event_time timestamp, external_user_id string, "
      "device_info string, ip_address string, amount double")


def _brute_signals(rows):
    out = {}
    by_user = {}
    for r in rows:
        if r[3] is not None:
            by_user.setdefault(r[3], []).append(r)
    for user, evs in by_user.items():
        evs.sort(key=lambda r: ((r[2] or r[1]), r[0]))
        for i, r in enumerate(evs):
            t = r[2] or r[1]
            count = sum(1 for o in evs if t - dt.timedelta(hours=1) <= (o[2] or o[1]) <= t)
            earlier = evs[:i]
            dev = i > 0 and bool(r[4]) and all(o[4] != r[4] for o in earlier)
            loc = i > 0 and bool(r[5]) and all(o[5] != r[5] for o in earlier)
            out[r[0]] = (count, dev, loc, t.hour >= 22 or t.hour < 6)
    return out


def test_behaviour_signals_match_brute_force(spark):
    import random
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        t = T0 + dt.timedelta(minutes=rnd.choice([0, 1, 5, 30, 59, 60, 61, 90, 200]) * rnd.randrange(1, 4) + i // 7)
        et = None if rnd.random() < 0.2 else t
        rows.append((i, t, et, rnd.choice(["u1", "u1", "u1", "u2", "u3", None]),
                     rnd.choice(["d1", "d2", "", None]), rnd.choice(["ip1", "ip2", None]), 10.0))
    df = spark.createDataFrame(rows, EV)
    got = {r.request_id: (r.txn_count_1h, r.device_changed, r.location_changed, r.is_night)
           for r in signals.behaviour_signals(df).collect()}
    assert got == _brute_signals(rows)


def test_risk_reasons_order_and_default(spark):
    sig = spark.createDataFrame([(1, "u", 7, True, True, True), (2, "u", 1, False, False, False)],
                                "request_id long, external_user_id string, txn_count_1h long, device_changed boolean, "
                                "location_changed boolean, is_night boolean")
    ev = spark.createDataFrame([(1, 2000.0), (2, 5.0)], "request_id long, amount double")
    got = {r.request_id: (r.reasons, r.n_reasons) for r in signals.risk_reasons(sig, ev).collect()}
    assert got[1] == (["amount_over_1000", "night", "location_changed", "device_changed", "velocity"], 5)
    assert got[2] == (["model_score"], 1)


def _queue(spark):
    rows = [("t1", 1, T0, "u", 2000.0, 0.4, T0 + dt.timedelta(minutes=15)),
            ("t2", 2, T0, "u", 100.0, 0.02, T0 + dt.timedelta(minutes=15)),
            ("t3", 3, T0 + dt.timedelta(minutes=10), "u", 3000.0, 0.6, T0 + dt.timedelta(minutes=25))]
    return spark.createDataFrame(rows, "external_transaction_id string, request_id long, received_at timestamp, "
                                       "external_user_id string, amount double, fraud_score double, expires_at timestamp")


def _verdicts(spark, rows):
    return spark.createDataFrame(rows, "verdict_id long, external_transaction_id string, reviewer string, "
                                       "verdict string, corrected_label int, review_reason string, decided_at timestamp")


def test_decision_counters_on_tables(spark, sf001):
    r = dplans.decision_counters(spark, sf001).first()
    log = dplans.decision_log(spark, sf001)
    assert r.total == log.count() and r.blocked == log.where("decision = 'block'").count()
    assert r.open_alerts == log.where("alert").count()


def test_reviews_and_rejects_are_written_and_updated(spark, sf001):
    import tempfile
    from payguard.operators.upsert import read_current
    from payguard.plans import decisions as plans
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fb = plans.review_feedback(spark, sf001, out)
    plans.review_feedback(spark, sf001, out)
    assert read_current(spark, f"{out}/queue_status").count() == fb.count() > 0
    assert read_current(spark, f"{out}/feedback_pool").count() == fb.where("decided_at is not null").count()
    audit = plans.review_audit(spark, sf001).distinct()
    assert read_current(spark, f"{out}/audit").distinct().count() == audit.count() > 0
    plans.payload_scan(spark, sf001, out)
    assert read_current(spark, f"{out}/rejects").count() == plans.payload_rejects(spark, sf001).count()
