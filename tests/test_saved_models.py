"""Training, saved models, the version history, and decisions from a saved model, on the smallest tables."""

import tempfile

import pytest
from pyspark.sql import functions as F
from payguard.plans import decisions, training


def test_without_a_saved_model_the_fallback_decides(spark, sf0001):
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/registry"
    got = training.model_decisions(spark, sf0001, empty)
    want = decisions.blocklist_replay(spark, sf0001).select("request_id", F.lit("rule-fallback"), "fraud_score", "decision")
    assert sorted(map(tuple, got.select("request_id", "model_name", "fraud_score", "decision").collect())) == sorted(map(tuple, want.collect()))
