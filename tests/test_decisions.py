import datetime as dt

import pytest
from pyspark.sql import functions as F

from payguard.operators import decisions
from payguard.plans import decisions as plans
from payguard.sources import payloads

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)

CHANGE_SCHEMA = ("change_id long, changed_at timestamp, policy_name string, fraud_threshold double, "
                 "block_transaction boolean, ban_user boolean, block_card_fingerprint boolean, manual_review boolean, "
                 "send_email_alert boolean, is_active boolean, changed_by string")
SEED_SCHEMA = ("entry_id long, block_type string, block_value string, reason string, is_active boolean, "
               "created_at timestamp, updated_at timestamp")
EVENT_SCHEMA = "request_id long, received_at timestamp, external_user_id string, card_fingerprint string, amount double"


def _policy(spark, threshold=0.3, ban_user=True, block_card=True):
    return spark.createDataFrame(
        [(1, T0 - dt.timedelta(days=1), "p", threshold, True, ban_user, block_card, True, False, True, "ops")],
        CHANGE_SCHEMA)


def _seed(spark, rows=()):
    return spark.createDataFrame(list(rows), SEED_SCHEMA)


def _events(spark, rows):
    data = [(i + 1, T0 + dt.timedelta(minutes=i), u, c, a) for i, (u, c, a) in enumerate(rows)]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def test_seed_state_latest_row_wins_and_empty_never_matches(spark):
    seed = _seed(spark, [
        (1, "user_id", "u1", None, True, T0 - dt.timedelta(days=9), T0 - dt.timedelta(days=9)),
        (2, "user_id", "u1", None, False, T0 - dt.timedelta(days=5), T0 - dt.timedelta(days=5)),
        (3, "card_fingerprint", "c9", None, True, T0 - dt.timedelta(days=5), T0 - dt.timedelta(days=5)),
        (4, "USER_ID", "u2", None, True, T0 - dt.timedelta(days=5), T0 - dt.timedelta(days=5)),
        (5, "user_id", "", None, True, T0 - dt.timedelta(days=5), T0 - dt.timedelta(days=5)),
        (6, "user_id", "u5 ", None, True, T0 - dt.timedelta(days=5), T0 - dt.timedelta(days=5)),
    ])
    active = {(r.block_type, r.block_value) for r in decisions.active_seed_entries(seed).collect()}
    assert active == {("card_fingerprint", "c9"), ("user_id", "u5 ")}


def test_policy_versions_reject_bad_thresholds_and_keep_partial_updates(spark):
    rows = [
        (1, T0, "p", 0.5, True, False, True, True, False, True, "a"),
        (2, T0 + dt.timedelta(days=1), "p", 1.5, False, None, None, None, None, None, "b"),
        (3, T0 + dt.timedelta(days=2), "p", None, None, True, None, None, None, None, "c"),
        (4, T0 + dt.timedelta(days=3), "p", 0.7, None, None, None, None, None, False, "d"),
    ]
    changes = spark.createDataFrame(rows, CHANGE_SCHEMA)
    ev = spark.createDataFrame([(1, T0 - dt.timedelta(hours=1)), (2, T0 + dt.timedelta(days=1, hours=1)),
                                (3, T0 + dt.timedelta(days=2, hours=1)), (4, T0 + dt.timedelta(days=4))],
                               "request_id long, received_at timestamp")
    got = {r.request_id: r for r in decisions.attach_policy(ev, changes).collect()}
    assert got[1].policy_change_id is None and got[1].fraud_threshold == 0.5
    assert got[2].policy_change_id == 1 and got[2].block_transaction
    assert got[3].policy_change_id == 3 and got[3].ban_user
    assert got[4].policy_change_id == 4 and got[4].fraud_threshold == 0.5 and not got[4].ban_user


def test_zone_fixture_cases(spark):
    cases = [(0.2, 100.0, "NORMAL", "ALLOW"), (0.8, 100.0, "NORMAL", "BLOCK"), (0.5, 100.0, "NORMAL", "REVIEW"),
             (0.3, 2000.0, "NORMAL", "REVIEW"), (0.6, 100.0, "VIP", "REVIEW")]
    df = spark.createDataFrame([(i, T0, a, tier, p) for i, (p, a, tier, _) in enumerate(cases)],
                               "request_id long, received_at timestamp, amount double, customer_tier string, p double")
    got = decisions.zone_decisions(df, score=F.col("p")).orderBy("request_id").collect()
    assert [r.zone for r in got] == [c[3] for c in cases]
    assert got[2].expires_at == (T0 + dt.timedelta(minutes=15)).replace(tzinfo=None)


@pytest.mark.parametrize("amount,tier,low,high", [
    (20.0, "NORMAL", 0.42, 0.78), (20.0, "VIP", 0.546, 1.014), (20.0, "NEW", 0.336, 0.624),
    (500.0, "NORMAL", 0.35, 0.65), (1000.0, "VIP", 0.455, 0.845), (500.0, "NEW", 0.28, 0.52),
    (2000.0, "NORMAL", 0.245, 0.455), (2000.0, "VIP", 0.3185, 0.5915), (2000.0, "NEW", 0.196, 0.364)])
def test_zone_threshold_table(spark, amount, tier, low, high):
    lo, hi, _ = decisions.zone_thresholds(F.lit(amount), F.lit(tier))
    r = spark.range(1).select(lo.alias("lo"), hi.alias("hi")).first()
    assert r.lo == pytest.approx(low) and r.hi == pytest.approx(high)


def test_payload_parsing_odd_bodies(spark):
    # made-up request bodies for the test, including malformed ones
    rows = [(1, T0, "ingest", None, "k", '{"external_user_id":"","amount":"12.5","currency":"EUR",'
                                         '"features":{"customer_tier":"vip","TransactionAmt":99}}'),
            (2, T0, "ingest", None, "k", '{"amount":-4,"event_time":"2024-01-01T07:00:00+07:00","label":"yes"}'),
            (3, T0, "ingest", None, "k", "null"), (4, T0, "ingest", None, "k", ""),
            (5, T0, "ingest", None, "k", "[1,2]"), (6, T0, "ingest", None, "k", "{}"),
            (7, T0, "batch", 3, "k", '{"features":{"TransactionAmt":"250"},"target":1,"input_index":4}'),
            (8, T0, "ingest", None, "k", '{"amount":'), (9, T0, "ingest", None, "k", None)]
    req = spark.createDataFrame(rows, "request_id long, received_at timestamp, channel string, batch_id long, "
                                      "api_key_id string, body string")
    ev = {r.request_id: r for r in payloads.payload_events(req).collect()}
    assert set(ev) == {1, 2, 6, 7}
    assert ev[1].external_user_id is None and ev[1].amount == 12.5 and ev[1].currency == "eur"
    assert ev[1].customer_tier == "VIP"
    assert ev[2].amount == -4 and ev[2].truth == 0 and ev[2].event_time == dt.datetime(2024, 1, 1, 0, 0)
    assert ev[6].amount == 0 and ev[6].currency == "usd" and ev[6].truth is None
    assert ev[7].amount == 250 and ev[7].truth == 1 and ev[7].input_index == 4
    rejects = {r.request_id for r in payloads.payload_rejects(req).collect()}
    assert rejects == {3, 4, 5, 8, 9}


def _sequential_replay(events, seed_users, seed_cards):
    users, cards = set(seed_users), set(seed_cards)
    out = {}
    for e in sorted(events, key=lambda r: (r.received_at, r.request_id)):
        hit = (e.external_user_id is not None and e.external_user_id in users) or \
              (e.card_fingerprint is not None and e.card_fingerprint in cards)
        score = min(1.0, max(e.amount, 0.0) / 5000)
        if hit:
            d = "block"
        elif score < e.fraud_threshold:
            d = "allow"
        elif e.block_transaction:
            d = "block"
        elif e.manual_review:
            d = "review"
        else:
            d = "allow"
        if d == "block":
            if e.ban_user and e.external_user_id:
                users.add(e.external_user_id)
            if e.block_card_fingerprint and e.card_fingerprint:
                cards.add(e.card_fingerprint)
        out[e.request_id] = d
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_replay_equals_sequential_loop_on_tables(spark, sf):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    ev = plans._ingest(spark, base)
    with_policy = decisions.attach_policy(ev, plans._changes(spark, base)).collect()
    seed = decisions.active_seed_entries(plans._seed(spark, base)).collect()
    want = _sequential_replay(with_policy, [s.block_value for s in seed if s.block_type == "user_id"],
                              [s.block_value for s in seed if s.block_type == "card_fingerprint"])
    got = {r.request_id: r.decision for r in plans.blocklist_replay(spark, base).collect()}
    assert got == want


def test_json_white_space_around_a_body_is_accepted(spark):
    # made-up request bodies for the test
    bodies = ["\n{\"amount\": 5}", "\t {} \r\n", " \n[1]", "\n", "\t null"]
    req = spark.createDataFrame([(i, T0, "ingest", None, "k", b) for i, b in enumerate(bodies)],
                                "request_id long, received_at timestamp, channel string, batch_id long, api_key_id string, body string")
    assert {r.request_id: r.amount for r in payloads.payload_events(req).collect()} == {0: 5.0, 1: 0.0}
    assert {r.request_id: r.reject_reason for r in payloads.payload_rejects(req).collect()} == {2: "not_an_object", 3: "empty", 4: "null"}
