"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary text.

A word's likelihood in a class rests on its continuation count there: the
number of different words it follows. What a class gives up by discounting goes
to all words by the number of texts that hold them, labelled or not, which keeps
rare words from deciding. A text copied a thousand times counts once.

A text is as toxic as its most toxic word: a mean over the whole text would hide
one insult in a long text. The more words a text has, the more of them look toxic
by chance. So a word's evidence is weighed by the number of toxic texts behind
it, and the probability allows for the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerline.llm.labelled import labelled_sample, logistic_fit
from ledgerline.llm.staging import staged
from ledgerline.llm.words import LETTERS, WordHasher, Words, in_slices

#: Words are told apart by this many bits of their hash, and the words before them by the other bits of 64.
WORD_BITS = 40
DISCOUNT = 0.75
#: A word of this many toxic texts has half of its evidence; a word of one text has none.
HALF_SUPPORT = 2
#: Labelled documents that decide how evidence becomes a probability, at most. All are counted.
SAMPLE_ROWS = 50_000
#: Parts of the labelled texts that judge each other, to turn likelihoods into probabilities.
FOLDS = 5
#: Up to this many labelled or repeated texts, their keys are sent to the documents instead of the reverse.
BROADCAST_TEXTS = 2_000_000
#: Up to this many words that speak for toxicity are sent to the texts (32 bytes each); more are joined with the texts' words.
BROADCAST_WORDS = 4_000_000


def _keys(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def _evidence(fold: int, totals: Row) -> Column:
    """How much a word of ``_word_counts`` speaks for toxicity by what all folds but this one say, or 0."""
    def likelihood(name: str) -> Column:
        """Discounted continuation counts; the rest of the mass goes by the texts that hold the word."""
        column = f"{name}_{fold}"
        total, different = totals[column], totals[f"{column}_words"]
        left_over = DISCOUNT * different / total if total else 1.0
        return F.greatest(F.col(column) - DISCOUNT, F.lit(0.0)) / max(total, 1) + F.col("shared") * (left_over / max(totals["shared"], 1))

    support = F.col(f"support_{fold}")
    ratio = F.ln(likelihood("toxic") / likelihood("ordinary")) * support / (support + HALF_SUPPORT)
    return F.when(support > 1, F.greatest(ratio, F.lit(0.0))).otherwise(0.0).cast("float")


@dataclass
class Evidence:
    """The words that speak for toxicity: ``word, by_fold``, and the same as arrays if they are few enough to be sent."""

    table: DataFrame
    keys: np.ndarray | None = None  # sorted
    by_fold: np.ndarray | None = None

    @classmethod
    def of(cls, table: DataFrame, most: int) -> Evidence:
        if table.count() > most:
            return cls(table)
        rows = table.toArrow().combine_chunks()
        keys, values = rows["word"].to_numpy(), rows["by_fold"].combine_chunks().flatten().to_numpy()
        order = np.argsort(keys)
        return cls(table, keys[order], values.reshape(-1, FOLDS + 1)[order])


@dataclass
class ToxicityModel:
    """The words that speak for toxicity, and how a text's strongest word becomes a probability."""

    evidence: Evidence
    slopes: tuple[float, float] = (0.0, 0.0)  # for the evidence and the logarithm of the length
    intercept: float = 0.0

    def probability(self, evidence: Column, size: Column) -> Column:
        x = evidence * self.slopes[0] + F.log1p(size) * self.slopes[1] + self.intercept
        return 1 / (1 + F.exp(-F.greatest(F.least(x, F.lit(30.0)), F.lit(-30.0))))


def _judged(texts: DataFrame, evidence: Evidence) -> DataFrame:
    """Per row of ``texts`` (``key, fold, text``): ``key, evidence`` of the most toxic word, ``size`` in words.

    The evidence is what all folds but the row's own say.
    """
    kind = texts.schema["key"].dataType.simpleString()
    if evidence.keys is None:
        return _judged_by_join(texts, evidence.table, kind)
    shared = texts.sparkSession.sparkContext.broadcast((evidence.keys, evidence.by_fold))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, (known, by_fold) = WordHasher(LETTERS), shared.value
        for batch in in_slices(batches):
            words = hasher(batch.column("text"))
            sizes, keys = np.diff(words.offsets), _keys(words.hashes)
            values, strongest, filled = np.zeros(len(keys)), np.zeros(len(words)), sizes > 0
            if len(known):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                hit = known[at] == keys
                values[hit] = by_fold[at[hit], np.repeat(batch.column("fold").to_numpy(), sizes)[hit]]
            if filled.any():
                strongest[filled] = np.maximum.reduceat(values, words.offsets[:-1][filled])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(strongest), pa.array(sizes)], ["key", "evidence", "size"])

    return texts.select("key", "fold", "text").mapInArrow(run, f"key {kind}, evidence double, size bigint")


def _judged_by_join(texts: DataFrame, table: DataFrame, kind: str) -> DataFrame:
    """The same for any number of words: only those of the texts that speak for toxicity outlive the join."""
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(LETTERS)
        for batch in in_slices(batches):
            size = np.diff(hasher(batch.column("text")).offsets)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(size)], ["key", "fold", "text_key", "size"])

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(LETTERS)
        for batch in in_slices(batches):
            words = hasher(batch.column("text"))
            own = [np.unique(_keys(words[i])) for i in range(len(words))]
            lengths = [len(w) for w in own]
            columns = [np.repeat(batch.column(c).to_numpy(), lengths) for c in ("fold", "text_key")]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, np.concatenate(own))], ["fold", "text_key", "word"])

    keyed = texts.select("key", "fold", F.xxhash64("text").alias("text_key"), "text")
    rows = keyed.mapInArrow(sizes, f"key {kind}, fold int, text_key bigint, size bigint")
    words = keyed.select("fold", "text_key", "text").mapInArrow(distinct_words, "fold int, text_key bigint, word bigint")
    strongest = (words.join(table, "word").groupBy("fold", "text_key")
                 .agg(F.max(F.get("by_fold", F.col("fold"))).cast("double").alias("evidence")))
    return rows.join(strongest, ["fold", "text_key"], "left").select("key", F.coalesce("evidence", F.lit(0.0)).alias("evidence"), "size")


def _continuations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of a word and the one before it, per class and fold."""
    hasher = WordHasher(LETTERS)
    for batch in in_slices(batches):
        words = hasher(batch.column("text"))
        part = batch.column("part").to_numpy()
        before = np.roll(words.hashes, 1)
        before[words.offsets[:-1][np.diff(words.offsets) > 0]] = 0
        pair = (words.hashes >> np.uint64(64 - WORD_BITS) << np.uint64(64 - WORD_BITS)) | (before >> np.uint64(WORD_BITS))
        of = np.repeat(part, np.diff(words.offsets))
        for k in np.unique(part):
            pairs = np.unique(pair[of == k]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(np.full(len(pairs), 1 << k, np.int32))],
                                             ["pair", "parts"])


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and part, the texts that hold it; each of n copies counts as 1 / n."""
    hasher = WordHasher(LETTERS)
    for batch in in_slices(batches):
        words = hasher(batch.column("text"))
        part, share = batch.column("part").to_numpy(), 1 / batch.column("copies").to_numpy()
        keys, text = _keys(words.hashes), np.repeat(np.arange(len(words)), np.diff(words.offsets))
        order = np.lexsort((keys, text))
        keys, text = keys[order], text[order]
        first = np.ones(len(keys), bool)
        first[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
        keys, text = keys[first], text[first]
        for k in np.unique(part):
            own = part[text] == k
            found, at = np.unique(keys[own], return_inverse=True)
            texts = np.bincount(at, share[text[own]], len(found))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), k, np.int32)), pa.array(texts)],
                                             ["word", "part", "texts"])


def _word_counts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per word of the documents: ``word, shared``, and for each fold ``f`` what the other folds hold.

    ``shared`` is the number of texts with the word. ``ordinary_f`` and ``toxic_f`` are
    continuation counts and ``support_f`` the number of toxic texts, all without fold
    ``f``. Fold ``FOLDS`` is empty, so its columns count everything.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    marks = (labels.filter(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").cast("int").alias("label")))
    known = (texts.select("id", "text_key").join(marks, "id", "left").groupBy("text_key")
             .agg(F.max("label").alias("label"), F.count("*").alias("copies")).filter("label is not null or copies > 1"))
    known = staged(known, "known-texts")
    if known.count() <= BROADCAST_TEXTS:
        known = F.broadcast(known)
    part = F.col("label") * FOLDS + F.pmod("text_key", F.lit(FOLDS)).cast("int")
    parted = texts.join(known, "text_key", "left").select(
        "text", F.coalesce(part, F.lit(-1)).alias("part"), F.coalesce("copies", F.lit(1)).alias("copies"))

    everything = (1 << FOLDS) - 1
    others = [everything & ~(1 << f) for f in range(FOLDS + 1)]
    pairs = parted.filter("part >= 0").select("text", "part").mapInArrow(_continuations, "pair bigint, parts int")
    pairs = pairs.groupBy("pair").agg(F.bit_or("parts").alias("parts"))
    continued = pairs.groupBy(F.shiftrightunsigned("pair", 64 - WORD_BITS).alias("word")).agg(*[
        F.count_if(F.col("parts").bitwiseAND(mask << FOLDS * toxic) != 0).alias(f"{name}_{f}")
        for toxic, name in enumerate(("ordinary", "toxic")) for f, mask in enumerate(others)])
    held = parted.mapInArrow(_holders, "word bigint, part int, texts double").groupBy("word").agg(
        F.round(F.sum("texts")).alias("shared"),
        *[F.round(F.sum(F.when((F.col("part") >= FOLDS) & (F.col("part") != FOLDS + f), F.col("texts")).otherwise(0.0)))
          .alias(f"support_{f}") for f in range(FOLDS + 1)])
    return held.join(continued, "word", "left")


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                   id_col: str = "doc_id", text_col: str = "text", broadcast_words: int = BROADCAST_WORDS) -> ToxicityModel:
    """Fit the two models to ``labels`` (``id_col, toxic``) and their documents.

    All documents are counted. At most ``sample_rows`` labelled ones, drawn by a
    hash of the id, are scored with the counts of the other folds, and these
    scores decide how evidence becomes a probability. Without documents of both
    classes every score is the share of toxic ones. ``broadcast_words`` changes
    how texts meet the words, not the scores.
    """
    counts = staged(_word_counts(docs, labels, id_col, text_col), "word-counts")
    classes = [f"{name}_{f}" for name in ("ordinary", "toxic") for f in range(FOLDS + 1)]
    totals = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["shared", *classes]],
                        *[F.count_if(F.col(c) > 0).alias(f"{c}_words") for c in classes]).first()
    # Only words of several toxic texts can speak for toxicity.
    speaking = counts.filter(f"support_{FOLDS} > 1").select("word", F.array(*[_evidence(f, totals) for f in range(FOLDS + 1)]).alias("by_fold"))
    evidence = Evidence.of(staged(speaking.filter(F.exists("by_fold", lambda e: e > 0)), "toxic-words"), broadcast_words)

    sample = labelled_sample(docs, labels, "toxic", sample_rows, id_col, text_col)
    sample = sample.select(F.col("label").alias("key"), F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold"), "text")
    seen = _judged(sample, evidence).toArrow()
    x, y = np.stack([seen["evidence"].to_numpy(), np.log1p(seen["size"].to_numpy())], 1), seen["key"].to_numpy()
    if len(np.unique(y)) < 2:
        share = np.clip(y.mean() if len(y) else 0.0, 1e-6, 1 - 1e-6)
        return ToxicityModel(evidence, intercept=float(np.log(share / (1 - share))))
    slopes, intercept = logistic_fit(x, y)
    return ToxicityModel(evidence, tuple(map(float, slopes)), intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col, score``, from 0 to 1, higher when toxic text is likelier.

    Whole texts are scored. Null and empty texts get the score of a text
    without evidence. Every row gives one row; other columns are left out.
    """
    texts = docs.select(F.col(id_col).alias("key"), F.lit(FOLDS).alias("fold"), F.col(text_col).alias("text"))
    judged = _judged(texts, model.evidence)
    return judged.select(F.col("key").alias(id_col), model.probability(F.col("evidence"), F.col("size")).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns."""
    text_key = F.xxhash64(F.col(text_col))
    scores = score_toxicity(docs.select(text_key.alias("key"), F.col(text_col).alias("text")), model, "key")
    toxic = staged(scores.filter(F.col("score") >= threshold).select(F.col("key").alias("toxic_key")).distinct(), "toxic-texts")
    return docs.join(toxic, text_key == toxic["toxic_key"], "left_anti")
