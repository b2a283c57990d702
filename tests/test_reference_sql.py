"""Each job with reference SQL must return the same rows as DuckDB over the same tables."""

import pytest

from payguard.plans import business, decisions, oracles, refresh, reporting, training
from tests.conftest import assert_same_rows

MODULES = [reporting, business, decisions, training, refresh]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", oracles.available())
def test_job_matches_reference_sql(spark, sf001, name):
    df = job(name)(spark, sf001)
    assert_same_rows(df, oracles.reference_sql(name), sf001)


@pytest.mark.parametrize("name", oracles.available())
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(job(name)(spark, odd), oracles.reference_sql(name), odd)


def test_region_bucket_example(spark):
    from pyspark.sql import functions as F
    from payguard.functions.columns import md5_bucket
    assert spark.range(1).select(md5_bucket(F.lit("C123")).alias("b")).first().b == 47
