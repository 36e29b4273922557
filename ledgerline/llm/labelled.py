"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """At most ``rows`` labelled documents: ``id, text, label``, with label 0 or 1.

    The sample is drawn by a hash of the id, so reruns agree. Labels that are
    null or neither 0 nor 1, and documents without a text, take no part. Only
    the sample's ids are broadcast, so their number bounds what is sent.
    """
    chosen = (labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    return texts.join(F.broadcast(chosen), "id").select("id", "text", "label")


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether the id lies in the fold kept for testing: crc32 of its text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def logistic_fit(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[np.ndarray, float]:
    """Slopes of the columns of ``x`` and intercept that turn them into a probability; a little ridge keeps them finite."""
    center, scale = x.mean(0), x.std(0)
    scale = np.where(scale > 1e-9, scale, 1.0)
    z = np.column_stack([(x - center) / scale, np.ones(len(x))])
    w, ridge = np.zeros(z.shape[1]), np.diag([0.1] * x.shape[1] + [0.01])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (y - p) - ridge @ w)
        w = w + np.clip(step, -2, 2)
    slopes = w[:-1] / scale
    return slopes, float(w[-1] - slopes @ center)
