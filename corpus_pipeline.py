"""From raw documents to training sequences: filter, clean, deduplicate, decontaminate and pack.

Each stage takes the documents that the one before it kept.  `run` writes every stage's result to the
shared work folder and reads it back, so a lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm.decontamination import contamination
from payguard.llm.line_dedup import without_repeated_lines
from payguard.llm.ngram_join import near_duplicates
from payguard.llm.packing import pack
from payguard.llm.storage import narrow_side, stored
from payguard.llm.toxicity import toxicity
from payguard.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Stored `docs` with a unique `_row`: the id, or a number in a new copy if ids are null or repeat."""
    if docs.schema["doc_id"].dataType.typeName() in ("integer", "long"):
        ids = docs.agg(F.count("*").alias("rows"), F.countDistinct("doc_id").alias("ids")).first()
        if ids.rows == ids.ids:
            return docs.withColumn("_row", F.col("doc_id").cast("long"))
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Keyed `docs` less the rows whose `_row` is in `rejected`, without the key."""
    rows = stored(rejected.select("_row"), "rejected")
    return docs.join(narrow_side(rows), "_row", "left_anti").drop("_row")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from `labels`, doesn't reject."""
    docs = _keyed(docs)
    return _without(docs, toxicity(docs, read_table(spark, sf_dir, "labels"), "_row").filter("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that came before; those of which only blanks remain go."""
    columns = docs.columns
    left = without_repeated_lines(docs).filter("n_removed = 0 or text rlike '[^ \\\\t-\\\\r]'")
    if "n_chars" in columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
                               .cast(docs.schema["n_chars"].dataType))
    return left.select(*columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id from every group of near-duplicates; null ids come last."""
    docs = _keyed(docs)
    groups = stored(near_duplicates(docs, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id"), "near-duplicates")
    several = stored(groups.groupBy("component_id").count().filter("count > 1").select("component_id"), "groups")
    members = groups.join(narrow_side(several), "component_id").select("_row", "component_id")
    members = stored(docs.select("_row", "doc_id").join(narrow_side(stored(members, "members")), "_row"), "named")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row")
    first = stored(members.groupBy("component_id").agg(F.min(place)["_row"].alias("_row")).select("_row"), "first")
    return _without(docs, members.join(narrow_side(first), "_row", "left_anti"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a `benchmark` item."""
    docs = _keyed(docs)
    found = contamination(docs, read_table(spark, sf_dir, "benchmark"), id_col="_row").filter("n_hit > 0")
    return _without(docs, found.select(F.col("doc_id").alias("_row")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents with their places in training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole `documents` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
