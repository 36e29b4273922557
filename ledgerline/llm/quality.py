"""Quality scores by a vote of the most similar labelled documents.

A text becomes a short latent-semantic vector of its writing: which kinds of
characters follow each other and how often words repeat. Every document is
compared with all labelled vectors, in blocks of exact cosine products, and its
nearest neighbours vote with the weight of their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.labelled import labelled_sample
from ledgerline.llm.words import SPACED, WordHasher

#: Labelled documents that vote, at most; with DIMENSIONS this bounds the broadcast at about 1 MB.
VOTERS = 4096
DIMENSIONS = 48
NEIGHBOURS = 15

# Letters of a case, digits, white space and bytes beyond ASCII form one class each;
# every other character is a class of its own.
_CLASSES = np.zeros(256, np.int64)
_CLASSES[np.r_[9:14, 32]] = 1
_CLASSES[10] = 2
_CLASSES[48:58], _CLASSES[65:91], _CLASSES[97:123], _CLASSES[128:] = 3, 4, 5, 6
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASSES[_MARKS] = np.arange(7, 7 + len(_MARKS))
_KINDS = 7 + len(_MARKS)
#: Terms for how many words repeat the one before, and how many are new to the text.
_STEPS = 8
TERMS = _KINDS * _KINDS + 2 * _STEPS


def term_weights(texts: pa.Array, hasher: WordHasher) -> np.ndarray:
    """One row of term weights per text; null and empty texts have none."""
    out = np.zeros((len(texts), TERMS), np.float32)
    words = hasher(texts)
    for i, text in enumerate(texts):
        raw = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else ()
        if len(raw) < 2:
            continue
        kinds = _CLASSES[raw]
        counts = np.bincount(kinds[:-1] * _KINDS + kinds[1:], minlength=_KINDS * _KINDS)
        out[i, :_KINDS * _KINDS] = np.sqrt(counts / (len(raw) - 1))
        own = words[i]
        if len(own) > 1:
            repeats = (own[1:] == own[:-1]).mean()
            fresh = len(np.unique(own)) / len(own)
            for k, share in enumerate((repeats, 1 - fresh)):
                start = _KINDS * _KINDS + k * _STEPS
                out[i, start:start + int(np.ceil(share * _STEPS))] = 0.25
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class QualityModel:
    """The latent space, and the labelled vectors in it that vote."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = NEIGHBOURS

    def scores(self, weights: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(weights), 0.5)
        out = np.zeros(len(weights))
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(weights), 512):
            cosine = _unit((weights[start:start + 512] - self.mean) @ self.axes) @ self.vectors.T
            nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosine, nearest, 1), 0) + 1e-6
            out[start:start + 512] = (weight * self.labels[nearest]).sum(1) / weight.sum(1)
        return np.clip(out, 0.0, 1.0)


def train_quality(docs: DataFrame, labels: DataFrame, voters: int = VOTERS, dimensions: int = DIMENSIONS,
                  id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Build the latent space and the voters from ``labels`` (``id_col, quality``).

    At most ``voters`` labelled documents are used, drawn by a hash of the id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SPACED)
        for batch in batches:
            rows = term_weights(batch.column("text"), hasher)
            packed = pa.array([r.astype(np.float16).tobytes() for r in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([packed, batch.column("label")], ["weights", "label"])

    sample = labelled_sample(docs, labels, "quality", voters, id_col, text_col)
    seen = sample.mapInArrow(run, "weights binary, label int").toArrow()
    x = np.array([np.frombuffer(w, np.float16) for w in seen["weights"].to_pylist()], np.float32).reshape(-1, TERMS)
    mean = x.mean(0) if len(x) else np.zeros(TERMS, np.float32)
    x = x - mean
    _, axes = np.linalg.eigh(x.T @ x)
    axes = axes[:, ::-1][:, :dimensions].astype(np.float32)
    return QualityModel(mean, axes, _unit(x @ axes), seen["label"].to_numpy().astype(np.float64))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col, score``, from 0 to 1, higher when good text is likelier.

    Whole texts are scored, null and empty ones like a text without any terms.
    Without labelled documents every score is 0.5. Every row gives one row;
    other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SPACED)
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                scores = shared.value.scores(term_weights(part.column(1), hasher))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, score double")
