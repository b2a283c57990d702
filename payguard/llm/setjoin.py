"""Exact Jaccard similarity join over sets of word shingles.

1. `census` counts, for every set, how many of its shingles occur in another set too.  Tasks send
   each distinct shingle once, packed as a 32-bit print inside a bucket of the hash range, so a
   shingle that a third of all texts share costs one entry per chunk.  A set of which fewer shingles
   than the threshold are shared has no partner and leaves here; prints only ever let more pass.
2. `groups` orders the shingles of the remaining distinct sets by rarity and indexes the necessary
   prefix of each with its position.  In every index list the set richest in common shingles is
   compared with all others first.  Sets that it links answer for each other: later comparisons skip
   all pairs within a group, and skip by position the list blocks that can't reach the threshold.
   What is left is verified pair by pair, so no link between two groups is lost.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.functions.graph import components
from payguard.llm import hashing
from payguard.llm.storage import narrow_side, stored, stored_from_texts

#: Splits a text into (part number, sorted distinct tokens); a document is one part, a line another.
Splitter = Callable[[str | None], list[tuple[int, np.ndarray]]]

CHUNK_TOKENS = 250_000
BUCKET_TOKENS = 2_000_000
#: Each word starts a shingle, and words have about this many bytes with the space.
BYTES_PER_TOKEN = 6
UNIT = "doc_id long, part int, n int, digest long, shared int"


def _packed(chunk: int, buckets: int, ids: list, units: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
    sizes = np.array([len(t) for _, t in units], dtype=np.int64)
    return packed(chunk, buckets, ids, [p for p, _ in units], np.concatenate([t for _, t in units]), sizes,
                  [hashing.digest(t) for _, t in units])


def packed(chunk: int, buckets: int, ids: Sequence, parts: Sequence[int], tokens: np.ndarray, sizes: np.ndarray,
           digests: Sequence[int]) -> pd.DataFrame:
    """Rows of one chunk: its distinct shingles by bucket, and what the chunk itself knows of its sets.

    `tokens` holds the sets one after the other, each with the number of shingles that `sizes` names.
    """
    order = np.argsort(tokens)
    tokens, owner = tokens[order], np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
    first = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]]) if len(tokens) else np.empty(0, np.int64)
    count = np.diff(np.r_[first, len(tokens)])
    known = np.bincount(owner[np.repeat(count > 1, count)], minlength=len(sizes))
    # Two bytes name a set unless the chunk has very many; the highest number stands for several sets.
    lone = np.where(count == 1, owner[first], -1).astype(np.uint16 if len(sizes) < 1 << 16 else np.uint32)
    tokens = tokens[first]
    bucket = ((tokens >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cut = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(tokens) else first
    prints = hashing.mix(tokens).astype(np.uint32)
    rows = [(int(bucket[a]), chunk, prints[a:b].tobytes(), lone[a:b].tobytes())
            for a, b in zip(cut, np.r_[cut[1:], len(tokens)])]
    about = pickle.dumps((ids, parts, sizes, digests, known))
    rows.append((chunk % buckets, chunk, None, about))
    return pd.DataFrame(rows, columns=["bucket", "chunk", "prints", "payload"])


def _shared(frame: pd.DataFrame) -> pd.DataFrame:
    """For one bucket: how many lone shingles of each chunk's sets another chunk holds as well."""
    packed = frame[frame.prints.notna()]
    out = frame[frame.prints.isna()][["chunk", "payload"]].assign(counts=False)
    if len(packed) > 1:
        prints = np.concatenate([np.frombuffer(x, np.uint32) for x in packed.prints])
        order = np.argsort(prints)
        ranked = prints[order]
        same = ranked[1:] == ranked[:-1]
        hit = np.zeros(len(prints), dtype=bool)
        hit[order] = np.r_[same, False] | np.r_[False, same]
        at, rows = 0, []
        for chunk, mine, payload in zip(packed.chunk, packed.prints, packed.payload):
            slots = np.frombuffer(payload, np.uint16 if len(payload) < len(mine) else np.uint32)
            found = slots[hit[at:at + len(slots)] & (slots != np.iinfo(slots.dtype).max)]
            at += len(slots)
            if len(found):
                rows.append((chunk, found.astype(np.int32).tobytes(), True))
        out = pd.concat([out, pd.DataFrame(rows, columns=["chunk", "payload", "counts"])])
    return out


def _merged(frame: pd.DataFrame) -> pd.DataFrame:
    """Sets of one chunk with all their counts added up."""
    ids, parts, sizes, digests, shared = pickle.loads(frame.payload[~frame.counts.astype(bool)].iloc[0])
    for payload in frame.payload[frame.counts.astype(bool)]:
        shared = shared + np.bincount(np.frombuffer(payload, np.int32), minlength=len(sizes))
    return pd.DataFrame({"doc_id": pd.array(ids, dtype="Int64"), "part": parts, "n": sizes, "digest": digests,
                         "shared": shared})


def bucket_count(texts: DataFrame) -> int:
    """Into how many ranges of hashes the shingles of a column `text` are dealt."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BYTES_PER_TOKEN // BUCKET_TOKENS)


def counted(texts: DataFrame, pack: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]) -> DataFrame:
    """One row per set that `pack` finds in the texts, with the number of its shingles that another set holds too."""
    return (texts.mapInPandas(pack, "bucket long, chunk long, prints binary, payload binary")
            .groupBy("bucket").applyInPandas(_shared, "chunk long, payload binary, counts boolean")
            .groupBy("chunk").applyInPandas(_merged, UNIT))


def census(docs: DataFrame, split: Splitter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per set: its document, part, size, digest, and shingles that another set holds too."""
    text = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    buckets = bucket_count(text)

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, held, ids, units = TaskContext.get().partitionId() << 32, 0, [], []
        for frame in frames:
            for doc_id, text in zip(frame.doc_id, frame.text):
                for unit in split(text):
                    ids.append(None if pd.isna(doc_id) else int(doc_id))
                    units.append(unit)
                    held += len(unit[1])
                if held >= CHUNK_TOKENS:
                    yield _packed(chunk, buckets, ids, units)
                    chunk, held, ids, units = chunk + 1, 0, [], []
        if units:
            yield _packed(chunk, buckets, ids, units)

    return counted(text, pack)


def _sets(docs: DataFrame, split: Splitter, classes: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Shingles of one text per class of equal sets, read again from the documents that hold them."""
    text = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    wanted = stored(classes.select("doc_id").distinct(), "wanted")

    def tokens(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 500):
                rows = [(hashing.digest(t), part, i, t.view(np.int64)) for i, x in
                        zip(frame.doc_id[start:start + 500], frame.text[start:start + 500])
                        for part, t in split(x) if len(t)]
                out = pd.DataFrame(rows, columns=["node", "part", "doc_id", "tokens"])
                yield out.assign(doc_id=out.doc_id.astype("Int64"))

    found = (text.join(narrow_side(wanted).withColumnRenamed("doc_id", "w"), F.col("doc_id").eqNullSafe(F.col("w")),
                       "left_semi").mapInPandas(tokens, "node long, part int, doc_id long, tokens array<long>"))
    one = classes.select("node", "part", F.col("doc_id").alias("w"))
    return (found.join(narrow_side(one), ["node", "part"]).filter(F.col("doc_id").eqNullSafe(F.col("w")))
            .select("node", F.size("tokens").alias("n"), "tokens").dropDuplicates(["node"]))


def reach(percent: int, n: Column, at: Column, m: Column, to: Column) -> Column:
    """Length and positional bounds for sets of n and m tokens that share the tokens at places at and to."""
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
            & ((100 + percent) * F.least(n - at, m - to) >= percent * (n + m)))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sets reach the similarity."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("tokens").alias(f"{side}_tokens")), side)
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return pairs.filter((100 + percent) * common >= percent * (F.size("a_tokens") + F.size("b_tokens"))).select("a", "b")


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def prefix_index(sets: DataFrame, percent: int, *also: str) -> DataFrame:
    """The necessary prefix of each distinct stored set (node, n, tokens), rarest tokens first, with places `at`.

    Columns named in `also` are carried along.  `wealth` is the average use of the set's tokens.
    Tokens travel with nothing but their node; its other columns are joined once per set.
    """
    keys = ["node", "n", *also]
    tokens = sets.select("node", F.explode("tokens").alias("token"))
    common = stored(tokens.groupBy("token").agg(F.count("*").alias("uses")).filter("uses > 1"), "common")
    ordered = (tokens.join(narrow_side(common), "token").groupBy("node")
               .agg(F.sort_array(F.collect_list(F.struct("uses", "token"))).alias("held"), F.sum("uses").alias("uses"))
               .join(narrow_side(sets.select(*keys)), "node")
               .filter(100 * F.size("held") >= percent * F.col("n")))
    lone = F.col("n") - F.size("held")
    prefix = F.floor(F.col("n") * (100 - percent) / 100).cast("int") + 1
    return (ordered.filter(prefix > lone).select(
        *keys, (F.col("uses") / F.col("n")).alias("wealth"), lone.alias("lone"),
        F.posexplode(F.slice("held", F.lit(1), prefix - lone)).alias("place", "held"))
        .select(*keys, "wealth", F.col("held.token").alias("token"), (F.col("lone") + F.col("place")).alias("at")))


def groups(sets: DataFrame, percent: int) -> DataFrame:
    """Link distinct stored sets (node, n, tokens) of similarity percent / 100: (node, root) of linked ones."""
    index = stored(prefix_index(sets, percent), "index")
    hubs = (index.groupBy("token").agg(F.max(F.struct("wealth", "node", "n", "at")).alias("hub"), F.count("*").alias("uses"))
            .filter("uses > 1").select("token", "hub"))
    near = (index.join(hubs, "token").filter(F.col("node") != F.col("hub.node"))
            .filter(reach(percent, F.col("n"), F.col("at"), F.col("hub.n"), F.col("hub.at")))
            .select(*_pair("node", "hub.node")).distinct())
    first = stored(components(verified(near, sets, percent)), "groups")

    named = index.join(first, "node", "left").select("node", "n", "token", "at", F.coalesce("root", "node").alias("root"))
    split = named.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    named = stored(named.join(split.select("token"), "token"), "split")
    # The smaller set of a pair must still have enough tokens behind the shared one; blocks further back are skipped.
    front = named.filter((100 + percent) * (F.col("n") - F.col("at")) >= 2 * percent * F.col("n"))
    other = named.select("token", *(F.col(c).alias(f"o_{c}") for c in ("node", "n", "at", "root")))
    rest = (front.join(other, "token").filter("root != o_root and (n < o_n or n = o_n and node < o_node)")
            .filter(reach(percent, F.col("n"), F.col("at"), F.col("o_n"), F.col("o_at")))
            .select(*_pair("node", "o_node")).distinct())
    late = verified(rest, sets, percent)
    for side in ("a", "b"):
        late = late.join(first.select(F.col("node").alias(side), "root"), side, "left").withColumn(
            side, F.coalesce("root", side)).drop("root")
    second = components(late)
    top = second.select(F.col("node").alias("root"), F.col("root").alias("top"))
    return (first.join(top, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
            .unionByName(second)).distinct()


def linked_parts(docs: DataFrame, split: Splitter, percent: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every set of `docs` with `root`, shared by all sets that links connect; null where it has no partner."""
    units = stored_from_texts(census(docs, split, id_col, text_col), "census")
    open_units = units.filter((F.col("n") > 0) & (100 * F.col("shared") >= percent * F.col("n")))
    classes = stored(open_units.groupBy(F.col("digest").alias("node")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "part")).alias("of"))
        .select("node", "of.doc_id", "of.part"), "classes")
    sets = stored_from_texts(_sets(docs, split, classes, id_col, text_col), "sets")
    roots = stored(groups(sets, percent), "roots")
    named = classes.select("node").join(roots, "node", "left").select(
        F.col("node").alias("digest"), F.coalesce("root", "node").alias("root"))
    return units.join(named, "digest", "left")
