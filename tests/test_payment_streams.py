"""Streams of unique payments and error drift, cut into micro-batches and restarted."""

import os
import random
from datetime import datetime, timedelta
from payguard.sources import payloads
from payguard.streaming import error_drift, unique_payments


def _kept_by_loop(events, hours=24):
    """Ids of kept requests, one event after the other."""
    last, kept = {}, set()
    for e in sorted(events, key=lambda e: (e.received_at, e.request_id)):
        txn = e.external_transaction_id
        if txn is None or txn not in last or e.received_at - last[txn] > timedelta(hours=hours):
            last[txn] = e.received_at
            kept.add(e.request_id)
    return kept


def _write(rows, first, path):
    """One more file of requests, later than those before it."""
    rows.coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(f"{path}/{name}", (1_700_000_000 + first, 1_700_000_000 + first))


def test_resends_are_dropped_across_batches_and_restarts(spark, tmp_path):
    # Requests made up for this test: few ids, many resends, gaps around a day.
    rng, start = random.Random(3), datetime(2024, 1, 1)
    hours = sorted([0, 20, 30, 50, 24, 48] + [rng.randrange(200) for _ in range(90)])
    ids = ["a", "A", "a ", None, "b"]
    rows = [(i, start + timedelta(hours=h), "ingest", None, "k", '{"external_transaction_id": %s, "amount": %d}' % (
        "null" if (txn := rng.choice(ids)) is None else f'"{txn}"', i)) for i, h in enumerate(hours)]
    requests = spark.createDataFrame(rows, unique_payments.REQUEST_SCHEMA)
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    for k in range(4):
        _write(requests.where(f"request_id div 24 = {k}"), k, f"{source}/s{k}")
        if k % 2:
            unique_payments.run_unique_payments(spark, f"{source}/s*", out, max_files_per_trigger=1)
    got = [r.request_id for r in unique_payments.unique_payments(spark, out).collect()]
    assert len(got) == len(set(got)) < len(rows)
    assert set(got) == _kept_by_loop(payloads.ingest_events(requests).collect())
