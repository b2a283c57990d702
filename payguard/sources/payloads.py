"""Scoring-API request bodies (JSON text) parsed into typed payment events.

The body schema is declared up front; every scalar is read as text and then
converted with `try_cast`, so a quoted number still parses and a bad value
becomes null instead of failing the job.  A body that is not a JSON object
(malformed, empty, `null`, an array or a bare value) goes to the reject
output with its request id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURE_FIELDS = ["ProductCD", "card1", "addr1", "customer_tier", "TransactionAmt", "TransactionDT"]
TRUTH_FIELDS = ["is_fraud_truth", "isFraud", "truth_label", "label", "target"]
TEXT_FIELDS = ["external_transaction_id", "external_user_id", "card_fingerprint", "amount", "currency",
               "transaction_dt", "event_time", "ip_address", "device_info", "input_index", *TRUTH_FIELDS]

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in TEXT_FIELDS]
    + [T.StructField("features", T.StructType([T.StructField(f, T.StringType()) for f in FEATURE_FIELDS]))]
)

#: A date and a time of day; a bare time would otherwise be taken as today's.
TIME_SHAPE = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{1,2}:"
REQUEST_COLUMNS = ["request_id", "received_at", "channel", "batch_id"]


def is_json_object(body: Column) -> Column:
    """True when the text is a well-formed JSON object, whatever JSON white space is around it."""
    return F.json_object_keys(body).isNotNull() & _bare(body).startswith("{")


def _bare(body: Column) -> Column:
    """The text without spaces, tabs and line ends around it."""
    return F.btrim(body, F.lit(" \t\n\r"))


def _nonempty(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def _long(c: Column) -> Column:
    return F.coalesce(c.try_cast("long"), c.try_cast("double").try_cast("long"))


def _number(c: Column) -> Column:
    v = c.try_cast("double")
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def parse_requests(requests: DataFrame) -> DataFrame:
    """All accepted requests as typed events, with extra fields used by features and signals."""
    ok = requests.where(is_json_object(F.col("body")))
    p = ok.select(*REQUEST_COLUMNS, F.from_json("body", PAYLOAD_SCHEMA).alias("p"))
    feats = F.col("p.features")
    amount_text = F.coalesce(F.col("p.amount"), feats.getField("TransactionAmt"))
    truth_text = F.coalesce(*[F.col(f"p.{f}") for f in TRUTH_FIELDS])
    truth = F.when(truth_text.isNull(), F.lit(None).cast("int")) \
        .otherwise(F.coalesce(_long(truth_text).try_cast("int"), F.lit(0)))
    tier = F.upper(feats.getField("customer_tier"))
    return p.select(
        *REQUEST_COLUMNS,
        _nonempty(F.col("p.external_transaction_id")).alias("external_transaction_id"),
        _nonempty(F.col("p.external_user_id")).alias("external_user_id"),
        _nonempty(F.col("p.card_fingerprint")).alias("card_fingerprint"),
        F.coalesce(_number(amount_text), F.lit(0.0)).alias("amount"),
        F.coalesce(F.lower(F.col("p.currency")), F.lit("usd")).alias("currency"),
        _long(F.coalesce(F.col("p.transaction_dt"), feats.getField("TransactionDT"))).alias("transaction_dt"),
        F.when(F.col("p.event_time").rlike(TIME_SHAPE), F.col("p.event_time").try_cast("timestamp")).alias("event_time"),
        F.coalesce(tier, F.lit("NORMAL")).alias("customer_tier"),
        _long(F.col("p.input_index")).alias("input_index"),
        truth.alias("truth"),
        F.col("p.ip_address").alias("ip_address"),
        F.col("p.device_info").alias("device_info"),
        feats.getField("ProductCD").alias("ProductCD"),
        _long(feats.getField("card1")).try_cast("int").alias("card1"),
        _number(feats.getField("addr1")).alias("addr1"),
    )


PAYLOAD_COLUMNS = ["request_id", "received_at", "channel", "batch_id", "external_transaction_id",
                   "external_user_id", "card_fingerprint", "amount", "currency", "transaction_dt", "event_time",
                   "customer_tier", "input_index", "truth"]


def payload_events(requests: DataFrame) -> DataFrame:
    """Typed events in the published payload layout."""
    return parse_requests(requests).select(*PAYLOAD_COLUMNS)


def payload_rejects(requests: DataFrame) -> DataFrame:
    """Requests whose body is not a JSON object, kept whole for inspection."""
    bad = requests.where(~F.coalesce(is_json_object(F.col("body")), F.lit(False)))
    return bad.select("request_id", "received_at", "channel", "batch_id", "api_key_id", "body",
                      F.when(F.col("body").isNull() | (_bare(F.col("body")) == ""), "empty")
                       .when(_bare(F.col("body")) == "null", "null")
                       .otherwise("not_an_object").alias("reject_reason"))


def ingest_events(requests: DataFrame) -> DataFrame:
    """Accepted single-event requests (channel 'ingest')."""
    return parse_requests(requests).where(F.col("channel") == "ingest")


def batch_rows(requests: DataFrame) -> DataFrame:
    """Accepted rows of batch requests (channel 'batch')."""
    return parse_requests(requests).where(F.col("channel") == "batch")
