"""Whitening of whole-number vectors, fitted with exact integer statistics.

Covariances far from the origin lose their digits in floating point.  Here nothing is rounded before
the covariance is complete: tasks cut every dimension into bit planes, pack each plane across rows into
64-bit words, and count the bits that two planes share.  The counts, weighted by their powers of two, are
the exact cross products; they are centred as integers and only then divided.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.llm.storage import stored

COMPONENTS = 16


def _shared_bits(values: np.ndarray, bits: int) -> np.ndarray:
    """[power, i, j]: how often columns i <= j hold two set bits whose places add up to `power`."""
    size = values.shape[1]
    packed = np.stack([np.packbits(((values.T >> np.uint64(k)) & np.uint64(1)).astype(bool), axis=1) for k in range(bits)])
    planes = np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[2] % 8))).view(np.uint64)
    shared = np.zeros((2 * bits - 1, size, size), dtype=np.int64)
    for k in range(bits):
        for i in np.flatnonzero(planes[k].any(axis=1)):
            shared[k:k + bits, i, i:] += np.bitwise_count(planes[k, i] & planes[:, i:]).sum(axis=2, dtype=np.int64)
    return shared


def _scatter(vectors: DataFrame, low: int, bits: int, size: int) -> np.ndarray:
    """Exact sums of products of all columns, as Python integers.

    Values count from `low`; a last column of ones adds the sums and the number of rows.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = np.zeros((2 * bits - 1, size + 1, size + 1), dtype=np.int64)
        for frame in frames:
            if len(frame):
                values = np.stack(frame.x.to_numpy()).astype(np.uint64) - np.uint64(low % (1 << 64))
                shared += _shared_bits(np.c_[values, np.ones(len(frame), np.uint64)], bits)
        power, i, j = np.nonzero(shared)
        yield pd.DataFrame({"power": power, "i": i, "j": j, "n": shared[power, i, j]})

    total = np.zeros((size + 1, size + 1), dtype=object)
    found = vectors.select("x").mapInPandas(count, "power int, i int, j int, n long").groupBy("power", "i", "j").agg(F.sum("n").alias("n"))
    for power, i, j, n in found.toPandas().itertuples(index=False):
        total[i, j] += int(n) << int(power)
    return total + np.triu(total, 1).T


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Rows of `vectors` projected on the principal components of their distinct vectors, each at unit variance.

    One row per input row and component, numbered from 1 by falling variance: (id, component, n, deviation,
    whitened, explained, identity_error).  `n` counts the distinct vectors, which alone are fitted, so
    copies have no weight.  `deviation` is the exact squared distance to the mean, times n squared; null
    from 38 digits on.  `explained` is the component's share of the variance.  `identity_error` measures how
    far the covariance of the whitened distinct vectors is from the identity.

    Vectors hold whole numbers.  Those that are null or hold a null take no part; rows with repeated or
    null ids each count; shorter vectors end in zeros.  A component without variance has null `whitened`.
    Without usable vectors the result is empty.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("x")) \
        .filter(F.col("x").isNotNull() & F.forall("x", lambda v: v.isNotNull()))
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = stored(rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("x")))), "vectors")
    fit = stored(rows.select("x").distinct(), "distinct")
    id_type = rows.schema["id"].dataType.simpleString()
    low, high = fit.agg(F.min(F.array_min("x")), F.max(F.array_max("x"))).first()
    if low is None:
        return vectors.sparkSession.createDataFrame([], f"{id_col} {id_type}, component int, n long, deviation decimal(38,0), "
                                                        "whitened double, explained double, identity_error double")
    scatter = _scatter(fit, low, max(1, (high - low).bit_length()), size)
    n, sums = scatter[-1, -1], scatter[-1, :-1]
    covariance = ((n * scatter[:-1, :-1] - np.outer(sums, sums)) / (n * n)).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    flat = variances <= size * np.finfo(float).eps * max(variances[0], 0)
    basis = axes / np.sqrt(np.where(flat, np.nan, variances))
    sound = basis[:, ~flat]
    # Whole numbers beyond 64 bits are computed as Python integers.
    whole = np.int64 if size * (n * (high - low + 1)) ** 2 < 1 << 63 else object

    def centred(frame: pd.DataFrame) -> np.ndarray:
        values = np.stack(frame.x.to_numpy()).astype(whole) - low
        return n * values - sums.astype(whole)

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                off = centred(frame)
                far = [int(d) for d in (off * off).sum(axis=1)]
                yield pd.DataFrame({"id": frame.id, "deviation": [Decimal(d) if d < 10 ** 38 else None for d in far],
                                    "whitened": list((off / n).astype(float) @ basis)})

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((sound.shape[1] + 1,) * 2)
        for frame in frames:
            if len(frame):
                held = np.c_[(centred(frame) / n).astype(float) @ sound, np.ones(len(frame))]
                total += held.T @ held
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})

    held = np.zeros((sound.shape[1] + 1,) * 2)
    for i, j, value in fit.mapInPandas(products, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        held[i, j] = value / n
    error = np.abs(held[:-1, :-1] - np.outer(held[-1, :-1], held[-1, :-1]) - np.eye(sound.shape[1]))
    share = [float(v) for v in variances / np.trace(covariance)] if not flat.all() else [None] * len(variances)
    return (rows.mapInPandas(project, f"id {id_type}, deviation decimal(38,0), whitened array<double>").select("*", F.posexplode("whitened").alias("at", "value"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).cast("int").alias("component"), F.lit(int(n)).cast("long").alias("n"),
                    "deviation", F.when(~F.isnan("value"), F.col("value")).alias("whitened"),
                    F.get(F.array(*[F.lit(s).cast("double") for s in share]), F.col("at")).alias("explained"),
                    F.lit(float(error.max(initial=0.0))).alias("identity_error")))
