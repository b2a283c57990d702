"""Behaviour signals per event: velocity, first-seen device or location, night time.

The trailing-hour count per user is computed as
count(user, time <= t) - count(user, time < t - 1 hour), both read from one
range-partitioned running sum over the user's distinct event times, so a
very active user is spread over many tasks instead of one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.functions.ordering import running_totals
from payguard.session import materialize

HOUR_MICROS = 3600 * 1_000_000


def _first_seen_flags(ev: DataFrame, value: str, flag: str) -> DataFrame:
    """flag is true when the event is the first of its user with this value and not the user's first event."""
    ok = F.col(value).isNotNull() & (F.col(value) != "")
    first_of_value = ev.where(ok).groupBy("external_user_id", value).agg(F.min("_ord").alias("_first_v"))
    return ev.join(first_of_value, ["external_user_id", value], "left") \
        .withColumn(flag, F.coalesce(ok & (F.col("_ord") == F.col("_first_v")) & (F.col("_ord") != F.col("_first_u")),
                                     F.lit(False))) \
        .drop("_first_v")


def behaviour_signals(events: DataFrame) -> DataFrame:
    """txn_count_1h, device_changed, location_changed and is_night per event with a user."""
    ev = events.where(F.col("external_user_id").isNotNull()).select(
        "request_id", "external_user_id", "device_info", "ip_address",
        F.coalesce("event_time", "received_at").alias("t")).withColumn("_us", F.unix_micros("t"))
    ev = ev.withColumn("_ord", F.struct(F.col("_us").alias("u"), F.col("request_id").alias("id")))
    # parsed events feed five branches; materialise them once
    ev = ev.transform(materialize)
    data = ev.groupBy("external_user_id", "_us").agg(F.count(F.lit(1)).alias("c")).withColumn("_kind", F.lit(1))
    queries = ev.select("external_user_id", (F.col("_us") - HOUR_MICROS).alias("_us")).distinct() \
        .withColumn("c", F.lit(0).cast("long")).withColumn("_kind", F.lit(0))
    run = running_totals(data.unionByName(queries), ["external_user_id"], ["_us", "_kind"], ["c"])
    upto = run.where(F.col("_kind") == 1).select("external_user_id", "_us", (F.col("c_before") + F.col("c")).alias("_le"))
    before = run.where(F.col("_kind") == 0).select("external_user_id", F.col("_us").alias("_from"),
                                                   F.col("c_before").alias("_lt"))
    counted = ev.join(upto, ["external_user_id", "_us"]) \
        .withColumn("_from", F.col("_us") - HOUR_MICROS).join(before, ["external_user_id", "_from"])
    firsts = ev.groupBy("external_user_id").agg(F.min("_ord").alias("_first_u"))
    counted = counted.join(firsts, "external_user_id")
    counted = _first_seen_flags(counted, "device_info", "device_changed")
    counted = _first_seen_flags(counted, "ip_address", "location_changed")
    hour = F.hour("t")
    return counted.select("request_id", "external_user_id", (F.col("_le") - F.col("_lt")).cast("long").alias("txn_count_1h"),
                          "device_changed", "location_changed", ((hour >= 22) | (hour < 6)).alias("is_night"))


def risk_reasons(signals: DataFrame, events: DataFrame) -> DataFrame:
    """Ordered reason codes per event; 'model_score' when no signal holds."""
    j = signals.join(events.select("request_id", "amount"), "request_id")
    codes = F.array_compact(F.array(
        F.when(F.col("amount") > 1000, F.lit("amount_over_1000")),
        F.when(F.col("is_night"), F.lit("night")),
        F.when(F.col("location_changed"), F.lit("location_changed")),
        F.when(F.col("device_changed"), F.lit("device_changed")),
        F.when(F.col("txn_count_1h") > 5, F.lit("velocity"))))
    reasons = F.when(F.size(codes) == 0, F.array(F.lit("model_score"))).otherwise(codes)
    return j.select("request_id", reasons.alias("reasons")).withColumn("n_reasons", F.size("reasons").cast("int"))
