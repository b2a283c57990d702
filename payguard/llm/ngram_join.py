"""Near-duplicate documents: an exact n-gram Jaccard join that skips by set relations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm import hashing
from payguard.llm.setjoin import linked_parts
from payguard.sources.tables import read_table

SIMILARITY_PERCENT = 80


def document_set(text: str | None) -> list[tuple[int, np.ndarray]]:
    """The distinct five-word shingles of a whole text, as its only part."""
    return [(0, hashing.distinct(hashing.runs(hashing.words(text)[0])))]


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Size of each document's shingle set and the component that its links lead to.

    Two documents link when their sets of distinct five-word shingles reach a Jaccard similarity of
    percent / 100; a text of fewer words is one shingle.  Returns one row per input row: `doc_id`,
    `n_shingles` and `component_id`, the smallest id reachable by links, its own included.  A null or
    blank text has an empty set and no links.  Rows that repeat an id are compared like any others;
    a null id is never a component's name unless all ids of the component are null.
    """
    units = linked_parts(docs, document_set, percent, id_col, text_col)
    least = units.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return units.join(least, "root", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components over the whole `documents` table."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
