import tempfile
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F
from payguard.plans import training


def test_anomaly_score_share_flagged(spark, sf0001):
    out = training.anomaly_score(spark, sf0001, n_trees=20)
    n = out.count()
    flagged = out.where("is_anomaly").count()
    assert abs(flagged - 0.035 * n) <= max(3, 0.01 * n)
    r = out.agg(F.min("anomaly_score"), F.max("anomaly_score")).first()
    assert r[0] == 0.0 and r[1] == 1.0
