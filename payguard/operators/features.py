"""Training data: identity join, derived features, time split and sampling.

Positions for the time split come from a range-partitioned numbering, so no
single task sorts the whole table.  Sampling is keyed on a hash of the seed
and the transaction id, so a row's fate does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.functions.columns import null_ratio
from payguard.functions.ordering import global_positions, running_totals
from payguard.session import materialize

ID, LABEL, TIME = "TransactionID", "isFraud", "TransactionDT"
ENTITY_PARTS = ["card1", "card2", "addr1", "DeviceInfo"]
DAY_SECONDS = 86_400
_UNIT = float(1 << 53)


def identity_join(txns: DataFrame, identity: DataFrame, check_unique: bool = True) -> DataFrame:
    """Card transactions left-joined to identities on TransactionID.

    With `check_unique` a duplicated key on either side is an error (one
    aggregate per side, run before the join).
    """
    if check_unique:
        keys = txns.select(ID, F.lit("card transactions").alias("_side")).unionByName(
            identity.select(ID, F.lit("identities").alias("_side")))
        dup = keys.groupBy("_side", ID).count().where(F.col("count") > 1).limit(1).collect()
        if dup:
            raise ValueError(f"duplicate {ID} {dup[0][ID]} in {dup[0]['_side']}")
    extra = [c for c in identity.columns if c != ID and c not in txns.columns]
    return txns.join(identity.select(ID, *extra), ID, "left")


def transaction_features(df: DataFrame) -> list[Column]:
    """hour, day, week (doubles) from TransactionDT seconds and log1p of the non-negative amount."""
    t = F.col(TIME)
    amt = F.col("TransactionAmt")
    clean = F.when(amt.isNull() | F.isnan(amt), F.lit(0.0)).otherwise(F.greatest(amt, F.lit(0.0)))
    return [F.pmod(F.floor(t / 3600), F.lit(24)).cast("double").alias("hour"),
            F.floor(t / 86400).cast("double").alias("day"),
            F.floor(t / 604800).cast("double").alias("week"),
            F.log1p(clean).alias("log_amount")]


def entity_key(df: DataFrame) -> Column:
    """card1|card2|addr1|DeviceInfo with 'na' for nulls; absent columns are skipped, none gives 'unknown'."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("na")) for c in ENTITY_PARTS if c in df.columns]
    return F.concat_ws("|", *parts) if parts else F.lit("unknown")


def with_features(df: DataFrame) -> DataFrame:
    return df.select("*", *transaction_features(df), entity_key(df).alias("entity_key"))


def card_history(txns: DataFrame) -> DataFrame:
    """What each card did in the seconds before each of its transactions.

    Running totals per card are taken at every second with a transaction and a day before it, in key
    ranges, so a card with many rows is spread over many tasks.  Rows without a card or a time have no
    history and belong to none.
    """
    paid = F.when(~F.isnan("TransactionAmt"), F.col("TransactionAmt"))
    points = F.array(F.struct(F.col(TIME).alias(TIME), F.lit(1).alias("n"), paid.alias("paid"), F.col(TIME).alias("last")),
                     F.struct((F.col(TIME) - DAY_SECONDS).alias(TIME), F.lit(0).alias("n"), F.lit(None).cast("double").alias("paid"),
                              F.lit(None).cast("long").alias("last")))
    seconds = txns.where(F.col("card1").isNotNull() & F.col(TIME).isNotNull()).select("card1", F.explode(points).alias("p")) \
        .groupBy("card1", f"p.{TIME}").agg(F.sum("p.n").alias("n"), F.count("p.paid").alias("priced"),
                                           F.coalesce(F.sum("p.paid"), F.lit(0.0)).alias("paid"), F.max("p.last").alias("last"))
    before = materialize(running_totals(seconds, ["card1"], [TIME], ["n", "priced", "paid"], highest=["last"])
                         .select("card1", TIME, "n_before", "priced_before", "paid_before", "last_before"))
    day_ago = before.select("card1", (F.col(TIME) + DAY_SECONDS).alias(TIME), F.col("n_before").alias("older"))
    rows = txns.select(ID, "card1", TIME).join(before, ["card1", TIME], "left").join(day_ago, ["card1", TIME], "left")
    n = F.coalesce("n_before", F.lit(0))
    return rows.select(ID, n.cast("long").alias("n_before"), (n - F.coalesce("older", F.lit(0))).cast("long").alias("n_day_before"),
                       null_ratio("paid_before", "priced_before").alias("mean_amount_before"),
                       (F.col(TIME) - F.col("last_before")).alias("seconds_since_last"))


def temporal_split(df: DataFrame, train_ratio: float = 0.7, val_ratio: float | None = 0.15) -> DataFrame:
    """Add `position` in (TransactionDT, TransactionID) order and `split`.

    cut1 = floor(n * train_ratio), cut2 = floor(n * (train_ratio + val_ratio)),
    both in double precision.  With val_ratio None the split is two-way.
    """
    if not (train_ratio > 0 and (val_ratio is None or (val_ratio > 0 and train_ratio + val_ratio < 1))):
        raise ValueError("ratios must be positive with a sum below 1")
    n = df.count()
    cut1 = int(n * float(train_ratio))
    pos = global_positions(df, [TIME, ID])
    if val_ratio is None:
        split = F.when(F.col("position") < cut1, "train").otherwise("test")
    else:
        cut2 = int(n * (float(train_ratio) + float(val_ratio)))
        split = F.when(F.col("position") < cut1, "train").when(F.col("position") < cut2, "val").otherwise("test")
    return pos.withColumn("split", split)


def uniform_draw(seed: int, key: str = ID) -> Column:
    """A value in [0, 1) fixed by the seed and the key alone."""
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def fraction_sample(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Keep each row with probability `fraction`, decided by its id and the seed; nested across fractions."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    return df.where(uniform_draw(seed) < F.lit(float(fraction)))


def _draw_class(df: DataFrame, k: int, seed: int, cls: int) -> DataFrame:
    pool = df.where(F.col(LABEL) == cls).withColumn("_h", F.xxhash64(F.lit(int(seed)), F.lit(cls), F.col(ID)))
    n = pool.count()
    if k == 0:
        return pool.limit(0).drop("_h").withColumn("_draw", F.lit(0).cast("long"))
    if n == 0:
        raise ValueError(f"no rows of class {cls} to draw from")
    ranked = global_positions(pool, ["_h", ID], name="_pos").drop("_h")
    draws = df.sparkSession.range(k).select(F.col("id").alias("_draw"), F.pmod(F.col("id"), F.lit(n)).alias("_pos"))
    return ranked.join(draws, "_pos").drop("_pos")


def class_resample(df: DataFrame, target_rows: int, ratio: float | None = None, seed: int = 42) -> DataFrame:
    """Exactly `target_rows` rows with round(target_rows * ratio) frauds, drawn per class.

    A class is drawn without replacement when it has enough rows; otherwise
    every row repeats floor or ceil(k / n) times.  Rows come out in a
    seeded shuffled order.
    """
    if ratio is None:
        stats = df.agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("p")).first()
        ratio = (stats.p or 0) / stats.n if stats.n else 0.0
    k_pos = int(float(target_rows) * float(ratio) + 0.5)
    k_pos = min(max(k_pos, 0), target_rows)
    parts = _draw_class(df, k_pos, seed, 1).withColumn("_c", F.lit(1)).unionByName(
        _draw_class(df, target_rows - k_pos, seed, 0).withColumn("_c", F.lit(0)))
    order = F.xxhash64(F.lit(int(seed)), F.col("_c"), F.col("_draw"))
    return parts.orderBy(order, "_c", "_draw").drop("_draw", "_c")


def align_events(events: DataFrame, model_columns: list[str], keep: Sequence[str] = ()) -> DataFrame:
    """Parsed payment events as model rows: known fields filled, other model columns null.

    Derived features use the same expressions as training, so scoring and
    training share one feature path.  Event columns in `keep` stay as they are.
    """
    filled = {"TransactionAmt": F.col("amount").cast("double"), "TransactionDT": F.col("transaction_dt").cast("long"),
              "ProductCD": F.col("ProductCD"), "card1": F.col("card1").cast("int"),
              "addr1": F.col("addr1").cast("double"), "DeviceInfo": F.col("device_info")}
    cols = [filled.get(c, F.lit(None)).alias(c) for c in model_columns if c not in
            ("hour", "day", "week", "log_amount", "entity_key")]
    base = events.select("request_id", *keep, *cols)
    return base.select("*", *transaction_features(base), entity_key(base).alias("entity_key"))
