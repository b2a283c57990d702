"""Removal of lines that repeat an earlier line, exactly or nearly, across and within documents.

An exact set-similarity join.  A line's tokens are its runs of five words, ordered by rarity.  Equal
lines are grouped by a digest first; of the others only those enter the join whose tokens occur
elsewhere often enough.  They join on the tokens of their prefixes within length and positional
bounds, and the Jaccard similarity of what is left is computed from the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm import hashing
from payguard.llm.setjoin import bucket_count, counted, packed, prefix_index, reach, verified
from payguard.llm.storage import BROADCAST_ROWS, narrow_side, stored, stored_from_texts
from payguard.sources.tables import read_table

SIMILARITY_PERCENT = 80
#: Texts are cut together up to this many characters; a longer text is cut by itself.
CHUNK_CHARS = 1_000_000


def line_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct five-word shingles of every line with words; a line of fewer words is one shingle.

    Returns all shingles, line after line, and for each line its number of shingles, its text's place
    in `texts` and its line number there, both from 0.
    """
    words, lines = hashing.words("\n".join(texts))
    if not len(words):
        return words, lines, lines, lines
    starts = np.flatnonzero(np.r_[True, lines[1:] != lines[:-1]])
    held = np.diff(np.r_[starts, len(lines)])
    sizes = np.repeat(np.minimum(held, hashing.SHINGLE_WORDS), held)
    found = []
    for size in range(1, hashing.SHINGLE_WORDS + 1):
        some, at = words[sizes == size], lines[sizes == size]
        if len(some):
            inside = at[size - 1:] == at[:len(at) - size + 1]
            found.append((hashing.runs(some, size)[inside], at[:len(inside)][inside]))
    tokens, lines = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((tokens, lines))
    tokens, lines = tokens[order], lines[order]
    new = np.r_[True, (tokens[1:] != tokens[:-1]) | (lines[1:] != lines[:-1])]
    tokens, lines = tokens[new], lines[new]
    starts = np.flatnonzero(np.r_[True, lines[1:] != lines[:-1]])
    begins = np.cumsum([0, *(text.count("\n") + 1 for text in texts)])
    owner = np.searchsorted(begins, lines[starts], side="right") - 1
    return tokens, np.diff(np.r_[starts, len(tokens)]), owner, lines[starts] - begins[owner]


def _digests(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Signed 64-bit digest of every set: equal sets, and only they, share it."""
    starts = np.cumsum(sizes) - sizes
    return hashing.mix(np.add.reduceat(hashing.mix(tokens), starts) + sizes.astype(np.uint64)).view(np.int64)


def _chunks(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Row keys and texts, as many at a time as a chunk holds."""
    rows, texts, held = [], [], 0
    for frame in frames:
        for row, text in zip(frame.row, frame.text):
            rows.append(row)
            texts.append(text or "")
            held += len(texts[-1])
            if held >= CHUNK_CHARS:
                yield np.array(rows), texts
                rows, texts, held = [], [], 0
    if rows:
        yield np.array(rows), texts


def _lines(texts: DataFrame) -> DataFrame:
    """Every line with words: (row, part, n, digest, shared), `shared` of its n shingles being in other lines too."""
    buckets = bucket_count(texts)

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        for chunk, (rows, some) in enumerate(_chunks(frames), first):
            tokens, sizes, owner, number = line_sets(some)
            if len(sizes):
                yield packed(chunk, buckets, rows[owner], number, tokens, sizes, _digests(tokens, sizes))

    return counted(texts, pack).withColumnRenamed("doc_id", "row")


def _sets(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Shingles of the first line of each class (digest, row, part): (node, row, part, n, tokens)."""
    wanted = stored(classes.groupBy("row").agg(F.sort_array(F.collect_list("part")).alias("parts")), "wanted")
    lines = F.split("text", "\n", -1)
    picked = texts.join(narrow_side(wanted), "row").withColumn("lines", lines).select(
        "row", "parts", F.array_join(F.transform("parts", lambda i: F.get("lines", i)), "\n").alias("text"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            tokens, sizes, owner, number = line_sets(list(frame.text))
            if len(sizes):
                parts = [frame.parts.iloc[i][k] for i, k in zip(owner, number)]
                yield pd.DataFrame({
                    "node": _digests(tokens, sizes), "row": frame.row.to_numpy()[owner], "part": parts, "n": sizes,
                    "tokens": np.split(tokens.view(np.int64), np.cumsum(sizes)[:-1])})

    return picked.mapInPandas(cut, "node long, row long, part int, n int, tokens array<long>")


def _repeats(sets: DataFrame, percent: int) -> DataFrame:
    """Nodes of the stored distinct sets that are similar to a set of an earlier line.

    Under every prefix token all sets are compared with the earliest one first.  Only those without a
    match there are then compared with the others before them.
    """
    index = stored(prefix_index(sets, percent, "row", "part"), "index")
    earliest = index.groupBy("token").agg(F.min(F.struct("row", "part", "node", "n", "at")).alias("top"), F.count("*").alias("uses"))
    listed = stored(index.join(earliest.filter("uses > 1"), "token").filter("node != top.node"), "listed")
    bounds = lambda other: reach(percent, F.col("n"), F.col("at"), F.col(f"{other}.n"), F.col(f"{other}.at"))
    pairs = lambda found, other: found.filter(bounds(other)).select(
        F.col("node").alias("a"), F.col(f"{other}.node").alias("b")).distinct()
    known = stored(verified(pairs(listed, "top"), sets, percent).select(F.col("a").alias("node")).distinct(), "repeats")
    others = listed.select("token", F.struct("row", "part", "node", "n", "at").alias("o"))
    rest = listed.join(known, "node", "left_anti").join(others, "token").filter(
        "o.row < row or o.row = row and o.part < part")
    late = verified(pairs(rest, "o"), sets, percent).select(F.col("a").alias("node"))
    return known.unionByName(late).distinct()


def repeated_lines(texts: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Lines to remove from texts (row, text) with unique long keys: (row, lines), lines counted from 0.

    A line goes if an earlier one, by row and line number, is similar: if their sets of distinct
    five-word shingles reach a Jaccard similarity of percent / 100.  The earlier line counts even if it
    goes itself.  A line of fewer than five words is one shingle of all its words, so it is similar to
    its exact copies and to lines of that one shingle only; lines without words always stay.
    """
    lines = stored_from_texts(_lines(texts), "lines")
    classes = stored(lines.groupBy("digest").agg(
        F.min(F.struct("row", "part")).alias("first"), F.count("*").alias("uses"), F.max("n").alias("n"),
        F.max("shared").alias("shared")).select("digest", "first.*", "uses", "n", "shared"), "classes")
    # A different set can be similar only if one more token keeps the similarity.
    near = classes.filter((100 * F.col("shared") >= percent * F.col("n")) & (100 * F.col("n") >= percent * (F.col("n") + 1)))
    repeats = _repeats(stored_from_texts(_sets(texts, near), "sets"), percent).select(F.col("node").alias("digest"), F.lit(True).alias("again"))
    gone = stored(classes.join(repeats, "digest", "left").filter("again or uses > 1").select(
        "digest", F.when(F.col("again").isNull(), F.struct("row", "part")).alias("stays")), "gone")
    return (lines.join(narrow_side(gone), "digest").filter(~F.struct("row", "part").eqNullSafe(F.col("stays")))
            .groupBy("row").agg(F.collect_set("part").alias("lines")))


def without_repeated_lines(docs: DataFrame, percent: int = SIMILARITY_PERCENT, text_col: str = "text") -> DataFrame:
    """`docs` with repeated lines cut from the text, and two more columns, `n_lines` and `n_removed`.

    All rows and columns stay; columns of those two names are replaced.  Every row is a document of its
    own, whatever its id, and a line goes if one before it in the table's order is similar.  Null texts
    stay null, with no lines; texts may have any length; an empty table stays empty.
    """
    keyed = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "documents")
    texts = keyed.select("row", F.col("doc")[text_col].cast("string").alias("text"))
    gone = stored(repeated_lines(texts, percent).withColumnRenamed("lines", "gone"), "repeated")
    if (gone.agg(F.sum(F.size("gone"))).first()[0] or 0) <= BROADCAST_ROWS:
        gone = F.broadcast(gone)
    old, lines = F.col("doc")[text_col], F.split(F.col("doc")[text_col], "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), old).otherwise(F.array_join(F.transform(kept, lambda i: F.get(F.col("lines"), i)), "\n"))
    return (keyed.join(gone, "row", "left").withColumn("lines", lines).select(
        *[(text if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")],
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed")))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole `documents` table with repeated lines removed from its texts."""
    return without_repeated_lines(read_table(spark, base_dir, "documents"))
