"""Small column expressions used across operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wallet ledger: `step` counts hours from this instant (UTC).
LEDGER_EPOCH_DATE = "2024-01-01"

# The five payment types the ledger knows; other spellings are dropped.
PAYMENT_TYPES = ["PAYMENT", "TRANSFER", "CASH_IN", "CASH_OUT", "DEBIT"]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def step_date(step: str | Column = "step") -> Column:
    """Calendar date (UTC) of a ledger step: 2024-01-01 00:00 plus `step` hours."""
    days = F.floor(col_(step) / F.lit(24)).cast("int")
    return F.date_add(F.lit(LEDGER_EPOCH_DATE).cast("date"), days)


def period_columns(date_col: Column) -> list[Column]:
    """`year` and `month` integer columns of a date."""
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


def period_index(year: str | Column = "year", month: str | Column = "month") -> Column:
    """Months since year 0, so periods sort and subtract as integers."""
    return col_(year) * 12 + col_(month)


def md5_bucket(key: str | Column, buckets: int = 100) -> Column:
    """First 8 hex digits of MD5 of the UTF-8 key, as an unsigned integer, modulo `buckets`.

    Stable on every machine and run, unlike a process-salted hash.
    """
    head = F.substring(F.md5(col_(key).cast("string")), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("long"), F.lit(buckets)).cast("int")


def region_of_bucket(bucket: str | Column) -> Column:
    """Region from a 0..99 bucket: below 35 North, below 50 Central, else South."""
    b = col_(bucket)
    return F.when(b < 35, "North").when(b < 50, "Central").otherwise("South")


def safe_ratio(num: str | Column, den: str | Column, default: float | None = 0.0) -> Column:
    """num / den, or `default` when den is null or zero (no ANSI division error)."""
    q = F.try_divide(col_(num).cast("double"), col_(den).cast("double"))
    if default is None:
        return F.when(col_(den) == 0, F.lit(None).cast("double")).otherwise(q)
    return F.when(col_(den).isNull() | (col_(den) == 0), F.lit(default)).otherwise(q)


def null_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when either side is null or den is zero."""
    d = col_(den).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(col_(num).cast("double") / d)


def clean_amount(amount: str | Column) -> Column:
    """Amount with null and NaN as 0 and negatives floored at 0."""
    a = col_(amount).cast("double")
    a = F.when(a.isNull() | F.isnan(a), F.lit(0.0)).otherwise(a)
    return F.greatest(a, F.lit(0.0))


def fallback_score(amount: str | Column, cap: float = 5000.0) -> Column:
    """Score used when no trained model is supplied: min(1, max(amount, 0) / cap)."""
    return F.least(F.lit(1.0), clean_amount(amount) / F.lit(cap))


def sum0(c: str | Column) -> Column:
    """Sum that is 0 rather than null over an empty or all-null group."""
    return F.coalesce(F.sum(col_(c)).cast("double"), F.lit(0.0))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))
