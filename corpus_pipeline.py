"""From raw documents to a training corpus, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps. ``run`` applies them in order to the ``documents`` table of a folder,
writing and rereading each stage's result, so that a stopped stage never costs
more than itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontaminate import drop_contaminated
from ledgerline.llm.jaccard_join import keep_one_of_each
from ledgerline.llm.jobs import pseudonym_key
from ledgerline.llm.mixing import cycled_weights, take_mix
from ledgerline.llm.pii import pseudonymize
from ledgerline.llm.shipping import ship_library
from ledgerline.llm.staging import staged
from ledgerline.llm.toxicity import drop_toxic, train_toxicity
from ledgerline.sources.tables import TableSet

#: Documents whose probability of being toxic reaches this are rejected.
TOXIC_FROM = 0.3
#: Near copies share this percentage of their five-word shingles, or more.
NEAR_COPY_WORDS, NEAR_COPY_PERCENT = 5, 80
#: Weights of the sources in the mix, dealt in turn by name.
SOURCE_WEIGHTS = [1, 2, 3]


def _recounted(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars``, if they have it, in line with their texts."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast(kind)))


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject toxic documents, as ``labels.toxic`` marks them."""
    ship_library(spark)
    tables = TableSet(tables_dir)
    model = train_toxicity(tables.read(spark, "documents"), tables.read(spark, "labels"))
    return drop_toxic(docs, model, TOXIC_FROM)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    ship_library(spark)
    return keep_one_of_each(docs, width=NEAR_COPY_WORDS, percent=NEAR_COPY_PERCENT)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that hold a passage of the ``benchmark`` table."""
    ship_library(spark)
    return drop_contaminated(docs, TableSet(tables_dir).read(spark, "benchmark"))


def with_pseudonyms(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms, and bring ``n_chars`` in line."""
    ship_library(spark)
    return _recounted(pseudonymize(docs, pseudonym_key()))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of the sources: each piece of a document as often as the mix takes it, with its place."""
    return _recounted(take_mix(docs, cycled_weights(docs, SOURCE_WEIGHTS)))


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("personal data", with_pseudonyms),
    ("source mix", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training corpus from the folder's documents."""
    docs = TableSet(tables_dir).read(spark, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
