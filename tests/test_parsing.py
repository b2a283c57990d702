"""Odd input values must not stop a job. All values are made up for the tests."""

import json
from datetime import datetime

from payguard.functions.ordering import global_positions, running_totals
from payguard.operators.upsert import read_current, upsert
from payguard.session import work_folder
from payguard.sources.exports import scan_campaigns
from payguard.sources.payloads import payload_events, parse_requests


def test_out_of_range_numbers_and_bare_times_in_requests(spark):
    bodies = [{"isFraud": 99999999999}, {"features": {"card1": 99999999999}}, {"transaction_dt": "1e30"}, {"label": "NaN"},
              {"event_time": "12:30"}, {"event_time": "2024-03-01T10:00:00+02:00", "isFraud": 1}]
    rows = [(i, datetime(2024, 1, 1), "ingest", None, json.dumps(b)) for i, b in enumerate(bodies)]
    requests = spark.createDataFrame(rows, "request_id long, received_at timestamp, channel string, batch_id long, body string")
    got = {r.request_id: r for r in payload_events(requests).collect()}
    assert len(got) == len(bodies)
    assert (got[0].truth, got[3].truth, got[5].truth) == (0, 0, 1)
    assert got[2].transaction_dt is None and got[4].event_time is None
    assert got[5].event_time == datetime(2024, 3, 1, 8)
    assert parse_requests(requests).filter("request_id = 1").first().card1 is None


def test_only_finite_decimal_numbers_count_in_exports(spark):
    texts = ["Infinity", "12d", "1e999", "1,200", "99999999999999999999", "", None, "$3.50"]
    raw = spark.createDataFrame([(str(i), t, t) for i, t in enumerate(texts)], "Campaign_ID string, Clicks string, Acquisition_Cost string")
    got = {int(r.campaign_id): (r.clicks, r.cac) for r in scan_campaigns(raw).collect()}
    assert [got[i][0] for i in range(8)] == [None, None, None, 1200, None, None, None, 3]
    assert got[7][1] == 3.5 and got[0][1] is None and got[1][1] is None


def test_upsert_after_an_interrupted_write(spark):
    root = work_folder(spark, "mart")
    one = spark.createDataFrame([(1, 10.0)], "k long, v double")
    assert upsert(spark, root, one, ["k"]) == 1
    one.write.parquet(f"{root}/_writing-left-behind")
    assert upsert(spark, root, spark.createDataFrame([(1, 11.0), (2, 5.0)], "k long, v double"), ["k"]) == 2
    assert sorted(map(tuple, read_current(spark, root).collect())) == [(1, 11.0), (2, 5.0)]


def test_ranges_follow_the_setting_and_do_not_change_results(spark):
    rows = [(g, i, i % 7) for g, size in (("hot", 900), ("small", 3), (None, 2)) for i in range(size)]
    df = spark.createDataFrame(rows, "g string, i long, v long")
    want = {(g, i): sum(k % 7 for k in range(i)) for g, i, _ in rows}
    for ranges in (1, 5, 300):
        got = running_totals(df, ["g"], ["i"], ["v"], partitions=ranges).collect()
        assert {(r.g, r.i): r.v_before for r in got} == want
        places = global_positions(df, ["i", "g"], partitions=ranges).collect()
        assert sorted(r.position for r in places) == list(range(len(rows)))
