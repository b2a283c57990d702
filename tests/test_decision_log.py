"""The stored decision log, its audit trail, analyst overrides and account groups."""

import datetime as dt

import pytest
from payguard.plans import decisions as jobs
from payguard.session import work_folder

T0 = dt.datetime(2024, 5, 1)


@pytest.fixture(scope="module")
def log(spark, sf0001):
    folder = work_folder(spark, "log")
    return folder, sorted(jobs.decision_log(spark, sf0001, folder).collect(), key=lambda r: r.request_id)


def test_queries_read_the_stored_log(spark, sf0001, log):
    folder, rows = log
    newest = sorted(rows, key=lambda r: (r.received_at, r.request_id), reverse=True)
    got = jobs.latest_activity(spark, sf0001, 5, log_dir=folder).collect()
    assert [r.request_id for r in got if r.kind == "decision"] == [r.request_id for r in newest[:5]]
    assert [r.request_id for r in got if r.kind == "alert"] == [r.request_id for r in newest if r.alert_severity][:5]
    found = jobs.decision_search(spark, sf0001, ("block",), q="CARD", log_dir=folder).collect()
    assert [r.request_id for r in found] == [r.request_id for r in newest if r.decision == "block" and (
        any("card" in x for x in r.reasons) or any("card" in (x or "").lower() for x in (
            r.external_transaction_id, r.external_user_id, r.card_fingerprint)))]


VERDICT = ("verdict_id long, external_transaction_id string, reviewer string, verdict string, corrected_label int, "
           "review_reason string, decided_at timestamp")
