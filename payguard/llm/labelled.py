"""Labelled samples, their folds, and calibrated tree models."""

from __future__ import annotations

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.llm.storage import narrow_side, stored

FOLDS = 5
#: At most about this many labelled rows, drawn by a hash of their ids, are used to fit a model.
SAMPLE_ROWS = 20_000


def fold(doc_id: Column) -> Column:
    """Fold 0 to 4 of a document; fold 0 is held out and never learnt from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Stored rows of `docs` with a 0/1 `target` and their fold, without fold 0.

    An id with several labels counts once, as 1 if any of them is 1.
    """
    known = (labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("double").alias("target"))
             .filter("target in (0, 1) and _id is not null").groupBy("_id").agg(F.max("target").alias("target"))
             .withColumn("fold", fold(F.col("_id"))).filter("fold > 0"))
    share = min(1.0, rows / max(1, known.count()))
    drawn = stored(known.filter(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000)), "labels")
    old = [c for c in docs.columns if c not in ("target", "fold")]
    return stored(docs.select(*old).join(narrow_side(drawn), F.col("doc_id") == F.col("_id")).drop("_id"), "sample")


def probability(model: ProbabilisticClassificationModel, df: DataFrame, name: str) -> DataFrame:
    """`df` with the model's raw probability of class 1 in column `name`."""
    out = model.transform(df)
    return out.select(*df.columns, vector_to_array(model.getProbabilityCol())[1].alias(name))


def calibration(scored: DataFrame, name: str) -> IsotonicRegressionModel:
    """Isotonic map from the raw probability in `name` to the share of class 1."""
    return IsotonicRegression(featuresCol=name, labelCol="target", predictionCol=f"{name}_calibrated").fit(scored)
