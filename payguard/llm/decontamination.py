"""Benchmark decontamination: documents that hold passages of benchmark items."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm.columns import ascii_lower
from payguard.llm.storage import stored
from payguard.sources.tables import read_table

WINDOW_WORDS = 10
#: Index entries (a word and up to 19 words around it, about 400 bytes) that one pass may broadcast.
ENTRIES_PER_PASS = 100_000
#: ASCII characters that aren't letters or digits part words; all others belong to them.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAPS, -1), "")


def _anchors(items: DataFrame, text: DataFrame, window: int) -> DataFrame:
    """Index of the items: for every window its rarest word, with the item's words around it.

    A document that holds a window holds its rarest word, so one word of each window is a sufficient
    prefix.  Neighbouring windows mostly share it, which leaves a few entries per item.
    """
    items = stored(items.withColumn("words", _words(ascii_lower(F.col("text")))).filter(F.size("words") > 0)
                   .select(F.monotonically_increasing_id().alias("row"), "item_id", "words"), "items")
    places = items.select("row", F.posexplode("words").alias("at", "word")).withColumn("word", F.lower("word"))
    vocabulary = places.select("word").distinct()
    if (size := vocabulary.count()) <= 10 * ENTRIES_PER_PASS:
        vocabulary = F.broadcast(vocabulary)
    uses = (text.select(F.explode(_words(F.col("text"))).alias("word")).select(F.lower("word").alias("word"))
            .join(vocabulary, "word").groupBy("word").agg(F.count("*").alias("uses"))) if size else vocabulary.withColumn("uses", F.lit(0))
    rarity = (places.join(uses, "word", "left").groupBy("row")
              .agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("uses", F.lit(0)).alias("uses"))))["uses"].alias("uses")))
    length = F.least(F.lit(window), F.size("words"))
    rarest = F.array_distinct(F.transform(F.sequence(F.lit(0), F.size("words") - length), lambda i: (
        i + F.array_position(F.slice("uses", i + 1, length), F.array_min(F.slice("uses", i + 1, length)))).cast("int")))
    return (items.join(rarity, "row").select("item_id", "words", length.alias("length"), F.explode(rarest).alias("at"))
            .select("item_id", "length", F.lower(F.get("words", F.col("at") - 1)).alias("word"),
                    F.reverse(F.slice("words", F.greatest(F.lit(1), F.col("at") - window + 1),
                                      F.least(F.lit(window), F.col("at")))).alias("before"),
                    F.slice("words", F.col("at").cast("int"), window).alias("after")))


def _equal(these: Column, those: Column) -> Column:
    """How many words two lists have in common from their start on."""
    same = F.zip_with(F.transform(these, ascii_lower), those, lambda a, b: a.eqNullSafe(b))
    return F.when(F.array_contains(same, False), F.array_position(same, False) - 1).otherwise(F.size(same)).cast("int")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Words of each document that lie in an occurrence of an item's window.

    Both texts are cut into words of letters, digits and non-ASCII characters, A-Z lower-cased.  A
    window is `window` consecutive words of an item, or all of a shorter one.  Returns one row per
    input row: doc_id, n_words, n_hit (words inside any occurrence), item_ids (sorted as text).  Null
    and blank texts have no words; items without words, and null item ids in the list, are left out.

    Documents are read once per block of index entries, so that the broadcast index stays small.
    """
    text = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text"))
    index = stored(_anchors(items, text, window), "anchors")
    blocks = -(-index.count() // ENTRIES_PER_PASS) or 1
    text = text.withColumn("row", F.monotonically_increasing_id())
    if blocks > 1:
        text = stored(text, "numbered")
    # Every document starts with an empty word, which the index holds too: its row counts the words.
    start = index.limit(0).unionByName(docs.sparkSession.range(1).select(F.lit("").alias("word")), allowMissingColumns=True)
    words = text.select("row", "doc_id", F.concat(F.array(F.lit("")), _words(F.col("text"))).alias("words"))
    found = []
    for block in range(blocks):
        part = index if blocks == 1 else index.filter(F.pmod(F.xxhash64("word"), F.lit(blocks)) == block)
        hits = (words.select("row", "doc_id", "words", F.posexplode("words").alias("at", "key"))
                .withColumn("word", F.lower("key")).join(F.broadcast(part.unionByName(start)), "word")
                .filter("length is null or length < size(words)"))
        back = F.reverse(F.slice("words", F.greatest(F.lit(2), F.col("at") - window + 2), F.least(F.lit(window), F.col("at"))))
        left, right = _equal(back, F.col("before")), _equal(F.slice("words", F.col("at") + 1, window), F.col("after"))
        # Misses become nulls, which the sets below skip: a filter here would move into the join and slow it.
        hits = hits.select("row", "doc_id", "item_id", "length", "at", (F.size("words") - 1).alias("n_words"),
                           F.when(F.col("length").isNotNull(), F.struct(left.alias("left"), right.alias("right"))).alias("run"))
        found.append(hits.select("row", "doc_id", "n_words", F.when(F.expr("run.left + run.right - 1 >= length"), F.struct(
            "item_id", F.expr("at - run.left + 1").alias("from"), F.expr("at + run.right - 1").alias("to"))).alias("hit")))
    places = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["from"], h["to"]))))
    return (reduce(DataFrame.unionByName, found).groupBy("row")
            .agg(F.first("doc_id").alias("doc_id"), F.max("n_words").cast("long").alias("n_words"), F.collect_set("hit").alias("hits"))
            .select("doc_id", "n_words", F.size(places).cast("long").alias("n_hit"),
                    F.sort_array(F.array_distinct(F.filter(F.transform("hits", lambda h: h["item_id"]), F.isnotnull))).alias("item_ids")))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in the whole `documents` table, with a digest of the items found."""
    found = contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
