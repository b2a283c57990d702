"""Document quality by co-training: a content view and a metadata view teach each other."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm.labelled import calibration, fold, labelled_sample, probability
from payguard.llm.storage import stored
from payguard.sources.tables import read_table

ROUNDS = 2
#: Predictions this close to 0 or 1 become pseudo-labels for the other view.
CONFIDENT = 0.05
VIEWS = ("content", "metadata")


def content_features(text: str | None) -> list[float]:
    """How varied, repetitive, loud and cluttered a whole text is."""
    text = text or ""
    words, size = text.split(), max(1, len(text))
    count = max(1, len(words))
    uses = Counter(words)
    ends = Counter(w[-1] for w in words)
    same = sum(a == b for a, b in zip(words, words[1:]))
    letters = sum(map(str.isalpha, text))
    return [len(uses) / count, max(uses.values(), default=0) / count, same / count, letters / size,
            sum(map(str.isupper, text)) / size, sum(map(str.isdigit, text)) / size, letters / count,
            sum(n for c, n in ends.items() if not c.isalnum()) / count, sum(ends[c] for c in ".?!") / count,
            uses["|"] / count]


def metadata_features(text: str | None, lang: str | None, source: str | None) -> list[float]:
    """What is known without reading the words: size, line layout, language, and site."""
    lines = (text or "").split("\n")
    size = len(text or "")
    site = sum(map(ord, source or "")) % 16
    return [math.log1p(size), math.log1p(len(lines)), size / len(lines), sum(len(x) < 30 for x in lines) / len(lines),
            len(set(lines)) / len(lines), *(float(lang == x) for x in ("en", "de", "fr", "es")),
            *(float(site == n) for n in range(16))]


def _views(docs: DataFrame, keep: str) -> DataFrame:
    """Columns `keep` (a schema) and the feature vectors of both views."""
    names = [c.split()[0] for c in keep.split(", ")]

    def compute(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[names].assign(
                content=[content_features(t) for t in frame.text],
                metadata=[metadata_features(*row) for row in zip(frame.text, frame.lang, frame.source)])

    return (docs.select(*names, "text", "lang", "source")
            .mapInPandas(compute, f"{keep}, content array<double>, metadata array<double>")
            .select(*names, *(array_to_vector(v).alias(v) for v in VIEWS)))


def _logit(p: Column | float) -> Column:
    p = F.least(F.lit(0.999), F.greatest(F.lit(0.001), p if isinstance(p, Column) else F.lit(p)))
    return F.log(p / (1 - p))


def quality(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS, confident: float = CONFIDENT) -> DataFrame:
    """Quality of every whole text: doc_id, held_out, score (0 to 1), predicted (1 from score 0.5 on).

    Fits on at most about 20,000 rows of `labels` (doc_id, quality) outside the held-out fold.  In each
    round every view judges all documents outside the held-out and calibration folds, and those it is
    sure of become lessons for the other.  The views are calibrated on a fold that neither learnt from and combined as independent
    evidence, so a view that knows little changes little.  Null texts, languages and sources are
    valid input.  Without examples of both classes every score is the share of class 1.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *(F.col(c).cast("string").alias(c) for c in ("text", "lang", "source")))
    known = stored(_views(labelled_sample(docs, labels, "quality"), "target double, fold long"), "known")
    train, rest = known.filter("fold < 4").select("target", *VIEWS), known.filter("fold = 4")
    share = known.agg(F.avg("target")).first()[0] or 0.0
    held_out = (fold(F.col("doc_id")) == 0).alias("held_out")
    if not all(df.select("target").distinct().count() == 2 for df in (train, rest)):
        score = F.lit(share)
        return docs.select("doc_id", held_out, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))

    everything = stored(_views(docs, "doc_id long"), "views")
    pool = everything.filter(fold(F.col("doc_id")).between(1, 3))
    lessons = {view: train for view in VIEWS}
    for turn in range(rounds + 1):
        models = {view: RandomForestClassifier(labelCol="target", featuresCol=view, numTrees=20, maxDepth=6, seed=1,
                                               probabilityCol=f"{view}_p", rawPredictionCol=f"{view}_r", predictionCol=f"{view}_c")
                  .fit(lessons[view]) for view in VIEWS}
        if turn < rounds:
            for view, other in (VIEWS, VIEWS[::-1]):
                sure = probability(models[view], pool, "p").filter((F.col("p") < confident) | (F.col("p") > 1 - confident))
                lessons[other] = train.unionByName(sure.select(F.round("p").alias("target"), *VIEWS))

    scored, logits = everything, []
    for view in VIEWS:
        curve = calibration(probability(models[view], rest, f"{view}_raw"), f"{view}_raw")
        scored = curve.transform(probability(models[view], scored, f"{view}_raw"))
        logits.append(_logit(0.98 * F.col(f"{view}_raw_calibrated") + 0.02 * F.col(f"{view}_raw")))
    score = 1 / (1 + F.exp(_logit(share) - logits[0] - logits[1]))
    return scored.select("doc_id", held_out, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of the whole `documents` table, learnt from `labels`."""
    return quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
