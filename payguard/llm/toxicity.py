"""Toxicity scores: boosted trees over dense text features, calibrated by isotonic regression."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm.labelled import calibration, fold, labelled_sample, probability
from payguard.sources.tables import read_table

#: Words by which a text addresses its reader, in English, German, French and Spanish.
SECOND_PERSON = {"you", "your", "yours", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "toi", "ton", "ta",
                 "vous", "votre", "tú", "te", "ti", "usted", "ustedes", "vosotros"}
#: Digits and signs that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$", "oieastas")
#: The strongest entries kept in the lexicon, and documents of class 1 an entry needs.
LEXICON_SIZE = 5_000
LEAST_SUPPORT = 3
NEAR_WORDS = 5
CACHED_WORDS = 300_000


def stems(word: str) -> set[str]:
    """A word and its first letters, under which the lexicon knows inflected forms."""
    return {f"{word[:n]}*" for n in (3, 4, 5, 6) if len(word) > n} | {word}


def plain_words(text: str) -> list[str]:
    """Lower-case words of at least two letters, disguises undone."""
    return re.findall(r"[^\W\d_]{2,}", text.lower().translate(DISGUISE))


def learn_lexicon(sample: DataFrame, size: int = LEXICON_SIZE) -> dict[str, float]:
    """Words and stems that toxic texts hold far more often than others, with the log of that ratio."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = {0: Counter(), 1: Counter()}
            for text, target in zip(frame.text, frame.target):
                found[int(target)].update({s for w in set(plain_words(text or "")) for s in stems(w)})
            yield pd.DataFrame([(e, n, found[0][e]) for e, n in found[1].items()] + [
                (e, 0, n) for e, n in found[0].items() if e not in found[1]], columns=["entry", "toxic", "clean"])

    totals = {int(r.target): r.n for r in sample.groupBy("target").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    ratio = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    rows = (sample.select("text", "target").mapInPandas(count, "entry string, toxic long, clean long")
            .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .filter(F.col("toxic") >= LEAST_SUPPORT).withColumn("weight", F.log(ratio)).filter("weight > 2.5")
            .orderBy(F.desc("weight"), "entry").limit(size).collect())
    return {r.entry: r.weight for r in rows}


def dense_features(lexicon: dict[str, float]) -> Callable[[str | None], list[float]]:
    """A function from a whole text to its features; each distinct word is looked up once."""

    class Weights(dict):
        def __missing__(self, word: str) -> float:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = weight = max((lexicon[s] for s in stems(word) if s in lexicon), default=0.0)
            return weight

    weights = Weights()
    inside = re.compile(r"[^\W\d_][0-9@$*#!|.]{1,2}[^\W\d_]")

    def features(text: str | None) -> list[float]:
        text = text or ""
        words, size = plain_words(text), max(1, len(text))
        count = max(1, len(words))
        found = list(map(weights.__getitem__, words))
        hits = [i for i, w in enumerate(found) if w]
        near = sum(1 for i in hits if not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]))
        marks = text.count("!") + text.count("?")
        return [sum(found) / count, len(hits) / count, math.log1p(len(hits)), max(found, default=0.0), near / count,
                math.log1p(near), sum(map(str.isupper, text)) / size, marks / size,
                sum(text.count(c) for c in ".,;:*#$%&|") / size, len(inside.findall(text)) / count, math.log1p(len(words))]

    return features


def with_features(docs: DataFrame, lexicon: dict[str, float], keep: str) -> DataFrame:
    """Columns `keep` (a schema) of `docs` and the feature vector of their texts."""
    names = [c.split()[0] for c in keep.split(", ")]

    def compute(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = dense_features(lexicon)
        for frame in frames:
            yield frame[names].assign(values=[features(t) for t in frame.text])

    return (docs.select(*names, "text").mapInPandas(compute, f"{keep}, values array<double>")
            .select(*names, array_to_vector("values").alias("features")))


def toxicity(docs: DataFrame, labels: DataFrame, key: str | None = None) -> DataFrame:
    """Toxicity of every whole text: doc_id, held_out, score (0 to 1), predicted (1 from score 0.5 on).

    Learns from at most about 20,000 rows of `labels` (doc_id, toxic) outside the held-out fold: the
    lexicon from three folds, the trees from two, the calibration from the last.  Null and empty texts
    are scored like any other.  Without examples of both classes every score is the share of class 1.
    `key` names a further column of whole numbers to return, for rows that their ids don't tell apart.
    """
    keys = [key] if key else []
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *keys)
    sample = labelled_sample(docs, labels, "toxic")
    lexicon = learn_lexicon(sample.filter("fold < 4"))
    known = with_features(sample, lexicon, "target double, fold long").cache()
    train, rest = known.filter("fold in (3, 4)"), known.filter("fold = 4")
    share = known.agg(F.avg("target")).first()[0] or 0.0
    both = all(df.select("target").distinct().count() == 2 for df in (train, rest))
    columns = [*keys, "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out")]
    if both:
        model = GBTClassifier(labelCol="target", maxIter=10, maxDepth=3, seed=1).fit(train)
        curve = calibration(probability(model, rest, "raw"), "raw")
        scored = curve.transform(probability(model, with_features(docs, lexicon, ", ".join(f"{c} long" for c in ["doc_id", *keys])), "raw"))
        # Equal calibrated scores keep the order of the trees' own.
        score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.98 * F.col("raw_calibrated") + 0.02 * F.col("raw")))
    else:
        scored, score = docs, F.lit(share)
    known.unpersist()
    return scored.select(*columns, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of the whole `documents` table, learnt from `labels`."""
    return toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
