import math
import os
import tempfile

import duckdb
import pytest

from payguard.session import build_session, checkpoint_root

TABLES = ["card_txns", "card_identity", "wallet_payments", "ingest_requests", "policy_changes",
          "blocklist_seed", "review_verdicts", "campaign_rows", "support_tickets", "loan_snapshots",
          "wallet_products", "kpi_targets"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session, fallback=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-6, abs_=1e-6):
    if isinstance(a, int) and isinstance(b, int) and not isinstance(a, bool) and max(abs(a), abs(b)) > 2 ** 53:
        # integers derived from doubles beyond 2^53 carry the doubles' rounding
        return math.isclose(a, b, rel_tol=1e-12)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, sql: str, base_dir: str, key: list[str] | None = None):
    """Compare a Spark result with a DuckDB statement as multisets, floats within tolerance."""
    cols = spark_df.columns
    got = rows_of(spark_df)
    res = duck(base_dir).execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols, f"columns differ: {names} vs {cols}"
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    sort_key = lambda r: tuple((x is None, str(x) if not isinstance(x, (int, float)) else round(float(x), 4))
                               for x in r)
    if key:
        idx = [cols.index(k) for k in key]
        sort_key = lambda r: tuple((r[i] is None, str(r[i])) for i in idx)
    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row differs:\n spark {g}\n duck  {w}"
