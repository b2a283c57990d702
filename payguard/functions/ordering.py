"""Skew-safe ordered computations: running totals, positions and exact quantiles.

A window partitioned only by a group key sends the whole group to one task,
and an unpartitioned window sends the whole table to one task.  These helpers
instead cut the key space (group columns, then order columns) into ranges, so a hot group is split over many tasks.
Each range is numbered or summed on its own, and per-range offsets come from
a small table with one row per (range, group).

Spark deals the rows out by range, as many as the session has shuffle
partitions, and each row is stored with the number of its range.  Everything
after that reads the stored numbers, so every branch of the plan and every
retried task sees the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payguard.session import materialize

_BUCKET = "_range_bucket"


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on `keys` where null keys match each other (group keys may be null)."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    extra = [c for c in right.columns if c not in keys]
    return left.join(right, cond, how).select(*[left[c] for c in left.columns], *[right[c] for c in extra])


def in_ranges(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Stored `df` with the number of each row's key range; numbers rise with the key, nulls first."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, *keys).withColumn(_BUCKET, F.spark_partition_id()))


def running_totals(df: DataFrame, groups: Sequence[str], order: Sequence[str],
                   values: Sequence[str], suffix: str = "_before",
                   partitions: int | None = None, highest: Sequence[str] = ()) -> DataFrame:
    """Add `<v><suffix>`: the sum of `v` over earlier rows (ascending `order`) of the same group.

    Columns in `highest` get their largest earlier value instead, null without one.  Rows must be
    unique on groups + order (pre-aggregate ties first).  For a descending order pass a negated column.
    """
    g, o = list(groups), list(order)
    b = in_ranges(df, g + o, partitions)
    within = Window.partitionBy(_BUCKET, *g).orderBy(*o).rowsBetween(Window.unboundedPreceding, -1)
    local = b.select("*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias(f"_loc_{v}") for v in values],
                     *[F.max(v).over(within).alias(f"_loc_{v}") for v in highest])
    per_range = b.groupBy(_BUCKET, *g).agg(*[F.sum(v).alias(f"_tot_{v}") for v in values],
                                           *[F.max(v).alias(f"_tot_{v}") for v in highest])
    earlier = Window.partitionBy(*g).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(_BUCKET, *g, *[F.coalesce(F.sum(f"_tot_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}")
                                                for v in values],
                               *[F.max(f"_tot_{v}").over(earlier).alias(f"_off_{v}") for v in highest])
    out = join_on_keys(local, offsets, [_BUCKET, *g])
    return out.select(*df.columns, *[(F.col(f"_loc_{v}") + F.col(f"_off_{v}")).alias(f"{v}{suffix}") for v in values],
                      *[F.greatest(f"_loc_{v}", f"_off_{v}").alias(f"{v}{suffix}") for v in highest])


def global_positions(df: DataFrame, order: Sequence[str], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """0-based position of each row in the total order `order` (must be unique).

    Rows are numbered inside their key range and shifted by the row count of
    all earlier ranges (one row per range, so the offset table is tiny).
    """
    b = in_ranges(df, list(order), partitions)
    local = b.withColumn("_local", F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order)) - 1)
    counts = b.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_BUCKET, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    # one row per key range: a proven small side
    out = local.join(F.broadcast(offsets), on=_BUCKET, how="inner")
    return out.select(*df.columns, (F.col("_off") + F.col("_local")).cast("long").alias(name))


def percent_ranks(df: DataFrame, groups: Sequence[str], value: str, name: str) -> DataFrame:
    """Add `name`: the share of the group's other rows with a smaller `value` (0 for a single row), nulls first.

    Rows are moved into key ranges and numbered there in order, then equal values meet to share the first number.
    What came before a range is a small table.
    """
    keys = [*groups, value]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The high bits of a row's number are its range, so numbers rise within a range only.
    numbered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    b = materialize(numbered.withColumn("_first", F.min("_at").over(Window.partitionBy(*keys))).drop("_at")
                    .withColumn(_BUCKET, F.shiftright("_first", 33)))
    ranges = b.groupBy(_BUCKET, *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_first").alias("_start"))
    group = Window.partitionBy(*groups)
    earlier = group.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*[F.col(k).alias(k) for k in (_BUCKET, *groups)], "_start", F.sum("_n").over(group).alias("_all"),
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    smaller = F.col("_off") + F.col("_first") - F.col("_start")
    return join_on_keys(b, F.broadcast(ranges), [_BUCKET, *groups]).select(
        *df.columns, F.when(F.col("_all") <= 1, F.lit(0.0)).otherwise(smaller / (F.col("_all") - 1)).alias(name))


def exact_median(df: DataFrame, groups: Sequence[str], value: str, name: str = "median",
                 partitions: int | None = None) -> DataFrame:
    """Exact median of `value` per group (mean of the two middle values for an even count).

    Works on (group, value) counts and running counts, so no task has to hold
    a whole group's values in memory.  Null and NaN values are ignored; groups
    with no value get no row.
    """
    return exact_quantiles(df, groups, value, {name: 0.5}, partitions=partitions)


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: dict[str, float],
                    partitions: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For probability q and n values the position is h = q * (n - 1); the result
    is x[floor h] + (h - floor h) * (x[floor h + 1] - x[floor h]).  With q = .5
    this is the usual median.  Returns one row per group with one column per
    entry of `probs`.
    """
    g = list(groups)
    if not g:
        df, g = df.withColumn("_all", F.lit(1)), ["_all"]
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double"))) \
        .groupBy(*g, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_totals(vals, g, [value], ["_c"], partitions=partitions)  # _c_before
    sizes = vals.groupBy(*g).agg(F.sum("_c").alias("_n"))
    ranked = join_on_keys(ranked, sizes, g)
    picks = []
    for name, q in probs.items():
        h = F.lit(q) * (F.col("_n") - 1)
        lo, hi = F.floor(h), F.ceil(h)

        def covers(pos):
            return (F.col("_c_before") <= pos) & (pos < F.col("_c_before") + F.col("_c"))
        picks.append(F.max(F.when(covers(lo), F.col(value).cast("double"))).alias(f"_{name}_lo"))
        picks.append(F.max(F.when(covers(hi), F.col(value).cast("double"))).alias(f"_{name}_hi"))
        picks.append(F.first(h - lo).alias(f"_{name}_frac"))
    agg = ranked.groupBy(*g).agg(*picks)
    keep = [c for c in g if c != "_all"]
    return agg.select(*keep, *[(F.col(f"_{n}_lo") + F.col(f"_{n}_frac") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n)
                               for n in probs])


def column_medians(df: DataFrame, accuracy: int = 10_000) -> dict[str, float | None]:
    """Exact median of every column of `df`, all numeric; None for a column without values.

    Approximate quantiles bracket the middle first.  A second pass counts what lies below each bracket
    and sorts the few distinct values inside, so rows are read twice and never shuffled.
    """
    columns, margin = df.columns, 5 / accuracy
    first = df.agg(*[F.percentile_approx(c, [0.5 - margin, 0.5 + margin], accuracy).alias(c) for c in columns],
                   *[F.count(c).alias(f"n_{c}") for c in columns]).first()
    known = [c for c in columns if first[f"n_{c}"]]
    if not known:
        return dict.fromkeys(columns)
    below = df.agg(*[F.count(F.when(F.col(c) < first[c][0], 1)).alias(c) for c in known]).first()
    inside = F.array_compact(F.array(*[F.when(F.col(c).between(*first[c]), F.struct(
        F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))) for c in known]))
    counts = df.select(F.explode(inside).alias("v")).groupBy("v.column", "v.value").agg(F.count(F.lit(1)).alias("n"))
    facts = F.create_map(*[x for c in known for x in (F.lit(c), F.struct(F.lit(below[c]).alias("below"), F.lit(first[f"n_{c}"]).alias("all")))])
    upto = F.sum("n").over(Window.partitionBy("column").orderBy("value")) + facts[F.col("column")]["below"]
    rows = counts.withColumn("upto", upto).withColumn("all", facts[F.col("column")]["all"])

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("upto") > place, F.col("value")))
    middle = rows.groupBy("column").agg(((at(F.floor((F.col("all") - 1) / 2)) + at(F.floor(F.col("all") / 2))) / 2).alias("median"))
    return dict.fromkeys(columns) | {r.column: r.median for r in middle.collect()}
