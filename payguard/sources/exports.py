"""Raw text exports (campaigns, support tickets) read by header alias.

Exports arrive with every column as text and headers that vary between
systems.  Headers are normalised (trimmed, lower-cased, spaces to
underscores) and each logical field takes the first alias present.  Numbers
lose '$', '%' and thousands commas before parsing; anything unparsable
(empty, 'n/a', '-', 'NULL', '?', 'NaN') is null.  Dates are 'yyyy-MM-dd',
optionally followed by ' HH:mm:ss'; other text and impossible dates are null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field -> header aliases, first present wins.
CAMPAIGN_ALIASES = {
    "campaign_id": ["campaign_id", "id"],
    "cac": ["acquisition_cost", "cac", "cost"],
    "roi": ["roi", "return_on_investment"],
    "conversion": ["conversion_rate", "conversion", "conv_rate"],
    "clicks": ["clicks"],
    "impressions": ["impressions"],
    "channel": ["channel", "channel_used", "channels", "marketing_channel"],
    "campaign_type": ["campaign_type", "type"],
    "date": ["date", "campaign_date"],
}

TICKET_ALIASES = {
    "ticket_id": ["ticket_id", "id"],
    "date": ["created_date", "date", "created_at"],
    "resolution_hours": ["time_to_resolution", "resolution_time", "resolution_hours"],
    "csat": ["customer_satisfaction_rating", "csat", "rating", "satisfaction"],
    "nps": ["nps", "nps_score"],
    "loyalty": ["customer_loyalty_score", "loyalty", "loyalty_score"],
}

_NUMBER_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def normalise_header(name: str) -> str:
    return re.sub(r"\s+", "_", name.strip().lower())


def resolve_aliases(df: DataFrame, aliases: dict[str, list[str]]) -> dict[str, str | None]:
    """Map each field to the first alias present among the normalised headers."""
    present: dict[str, str] = {}
    for col in df.columns:
        present.setdefault(normalise_header(col), col)
    return {field: next((present[a] for a in names if a in present), None) for field, names in aliases.items()}


def parse_number(text: Column) -> Column:
    """Text number with '$', '%' and ',' removed; anything but a finite decimal number gives null."""
    cleaned = F.trim(F.regexp_replace(text, r"[$%,]", ""))
    value = F.when(cleaned.rlike(_NUMBER_SHAPE), cleaned.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def parse_date(text: Column) -> Column:
    """'yyyy-MM-dd' with an optional ' HH:mm:ss' suffix as a date; anything else null."""
    shaped = text.rlike(_DATE_SHAPE)
    return F.when(shaped, F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def _field(df: DataFrame, mapping: dict[str, str | None], field: str) -> Column:
    src = mapping.get(field)
    return F.col(f"`{src}`").cast("string") if src else F.lit(None).cast("string")


def scan_campaigns(raw: DataFrame) -> DataFrame:
    """Typed campaign rows, one per input row (repeats kept)."""
    m = resolve_aliases(raw, CAMPAIGN_ALIASES)
    return raw.select(
        _field(raw, m, "campaign_id").alias("campaign_id"),
        parse_date(_field(raw, m, "date")).alias("date"),
        _field(raw, m, "channel").alias("channel"),
        _field(raw, m, "campaign_type").alias("campaign_type"),
        parse_number(_field(raw, m, "cac")).alias("cac"),
        parse_number(_field(raw, m, "roi")).alias("roi"),
        parse_number(_field(raw, m, "conversion")).alias("conversion"),
        parse_number(_field(raw, m, "clicks")).try_cast("long").alias("clicks"),
        parse_number(_field(raw, m, "impressions")).try_cast("long").alias("impressions"),
    )


def scan_tickets(raw: DataFrame) -> DataFrame:
    """Typed ticket rows with the raw numeric fields parsed (null when unparsable)."""
    m = resolve_aliases(raw, TICKET_ALIASES)
    return raw.select(
        _field(raw, m, "ticket_id").alias("ticket_id"),
        parse_date(_field(raw, m, "date")).alias("date"),
        parse_number(_field(raw, m, "resolution_hours")).alias("resolution_hours"),
        parse_number(_field(raw, m, "csat")).alias("csat"),
        parse_number(_field(raw, m, "nps")).alias("nps"),
        parse_number(_field(raw, m, "loyalty")).alias("loyalty"),
    )
