"""Population stability: how far live values of a feature have moved from those a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.functions.ordering import join_on_keys, running_totals

#: Above this index a feature counts as drifted.
DRIFTED = 0.2
TENTHS = range(1, 10)


def decile_edges(df: DataFrame, numbers: Sequence[str]) -> dict[str, list[float]]:
    """Per column the smallest values that at least 1/10, ..., 9/10 of its numbers don't exceed, each once."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in numbers]))
    counts = df.select(values.alias("v")).select("v.*").where("value is not null and not isnan(value)").groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"))
    upto = running_totals(counts, ["feature"], ["value"], ["n"]).withColumn("upto", F.col("n_before") + F.col("n"))
    # one row per feature: a proven small side
    upto = upto.join(F.broadcast(counts.groupBy("feature").agg(F.sum("n").alias("all"))), "feature")
    edges = upto.groupBy("feature").agg(F.array_distinct(F.array(
        *[F.min(F.when(F.col("upto") * 10 >= F.col("all") * k, F.col("value"))) for k in TENTHS])).alias("edges"))
    return dict.fromkeys(numbers, []) | {r.feature: r.edges for r in edges.collect()}


def _group_counts(df: DataFrame, edges: dict[str, list[float]], texts: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Rows per key, feature and group: a text itself, or how many edges lie below a number; null without a value."""
    def place(c: str) -> Column:
        x = F.col(c).cast("double")
        below = F.size(F.filter(F.array(*map(F.lit, edges[c])).cast("array<double>"), lambda e: e < x))
        return F.when(x.isNotNull() & ~F.isnan(x), below).cast("string")
    groups = [F.struct(F.lit(c).alias("feature"), g.alias("grp")) for c, g in
              [(c, place(c)) for c in edges] + [(c, F.col(c)) for c in texts]]
    return df.select(*keys, F.explode(F.array(*groups)).alias("g")).groupBy(*keys, "g.feature", "g.grp").agg(F.count(F.lit(1)).alias("n"))


def feature_drift(base: DataFrame, live: DataFrame, numbers: Sequence[str], texts: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Stability index of every feature of `live`, per value of `keys`, against `base`.

    Numbers fall into groups between the deciles of `base`, texts into one group per text of `base` and
    one for all others; missing values are a group too.  Every group counts half a row more than it
    has, so empty ones are defined.  Their part of the index follows from `base` alone, which leaves
    only the groups with live rows to be joined.
    """
    edges = decile_edges(base, numbers)
    known, is_text = _group_counts(base, edges, texts), F.col("feature").isin(*texts)
    size = F.coalesce(*[F.when(F.col("feature") == c, F.lit(len(e) + 2)) for c, e in edges.items()], F.count("grp") + 2)
    c, half = F.col("n") + 0.5, F.lit(0.5)
    facts = known.groupBy("feature").agg((F.sum("n") + size / 2).alias("base_all"), (size / 2).alias("halves"),
                                         F.sum(F.log(half / c)).alias("logs"), F.sum(c * F.log(half / c)).alias("weighted"))

    met = join_on_keys(_group_counts(live, edges, texts, keys), known.withColumnRenamed("n", "base_n"), ["feature", "grp"], "left")
    other = is_text & F.col("grp").isNotNull() & F.col("base_n").isNull()
    met = met.groupBy(*keys, "feature", other.alias("other"), F.when(~other, F.col("grp")).alias("grp")).agg(
        F.sum("n").alias("n"), F.coalesce(F.max("base_n"), F.lit(0)).alias("base_n"))
    m, b = F.col("n") + 0.5, F.col("base_n") + 0.5
    sums = met.groupBy(*keys, "feature").agg(
        F.sum("n").alias("n_events"), F.sum(m * F.log(m / b) - half * F.log(half / b)).alias("live_part"),
        F.sum(b * (F.log(m / b) - F.log(half / b))).alias("base_part"))
    # one row per feature: a proven small side
    psi = ((F.col("live_part") + half * F.col("logs")) / (F.col("n_events") + F.col("halves"))
           - (F.col("base_part") + F.col("weighted")) / F.col("base_all"))
    return sums.join(F.broadcast(facts), "feature").select(
        *keys, "feature", "n_events", psi.alias("psi"), (psi > DRIFTED).alias("drifted"))
