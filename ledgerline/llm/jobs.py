"""Named jobs: each applies one operator to the tables of a folder, whole.

Like all jobs of the library they take ``(spark, tables_dir)`` and return a
DataFrame.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontaminate, jaccard_join, mixing, neighbours, quality, secrets, token_count, toxicity, url_filter, warc
from ledgerline.llm.labelled import held_out
from ledgerline.llm.pii import pseudonymize
from ledgerline.llm.shipping import ship_library
from ledgerline.sources.tables import TableSet

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: A score from here on counts as label 1.
THRESHOLD = 0.3


def _tables(spark: SparkSession, tables_dir: str) -> TableSet:
    ship_library(spark)
    return TableSet(tables_dir)


def pseudonym_key() -> bytes:
    """The key of the pseudonyms: ``PSEUDONYM_KEY``, or with a warning one that only suits trials."""
    key = os.environ.get("PSEUDONYM_KEY")
    if not key:
        warnings.warn("PSEUDONYM_KEY is not set. The key used instead is public, so anyone can undo these pseudonyms: for trials only.", stacklevel=2)
        key = "for trials only"
    return key.encode()[:64]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the host and path rules above."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_tables(spark, tables_dir).read(spark, "pages"), rules)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a quarter of the labels is held out for testing."""
    tables = _tables(spark, tables_dir)
    docs, test = tables.read(spark, "documents"), held_out("doc_id", 4, 2)
    model = toxicity.train_toxicity(docs, tables.read(spark, "labels").filter(~test))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", test.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and where that was."""
    docs = _tables(spark, tables_dir).read(spark, "documents")
    return pseudonymize(docs, pseudonym_key(), found_col="replaced")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size in bytes and in tokens of the byte-level vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_count.count_tokens(_tables(spark, tables_dir).read(spark, "documents"), path)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality; a fifth of the labels is held out for testing."""
    tables = _tables(spark, tables_dir)
    docs, test = tables.read(spark, "documents"), held_out("doc_id", 5, 0)
    model = quality.train_quality(docs, tables.read(spark, "labels").filter(~test))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", test.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats windows of the benchmark, and of which items."""
    tables = _tables(spark, tables_dir)
    found = decontaminate.find_benchmark(tables.read(spark, "documents"), tables.read(spark, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s.end - s.start)
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 1, 2, 3 in turn."""
    docs = _tables(spark, tables_dir).read(spark, "documents")
    taken = mixing.words_taken(mixing.mix_sources(docs, mixing.cycled_weights(docs, [1, 2, 3])))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one."""
    vectors = _tables(spark, tables_dir).read(spark, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies, over sets of four-word shingles."""
    return jaccard_join.link_texts(_tables(spark, tables_dir).read(spark, "documents")).drop("keeper", "text_key")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives, then found by its URL and read back."""
    pages = _tables(spark, tables_dir).read(spark, "pages")
    archive = warc.write_archive(pages)
    found = warc.read_captures(archive, warc.find_captures(archive, pages), with_payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: how many of each known form, a digest of where those are, and all places."""
    found = secrets.find_secrets(_tables(spark, tables_dir).read(spark, "documents"), found_col="found")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.size(F.filter("found", lambda s: s["kind"] == kind.name)).cast("bigint").alias(f"n_{kind.name}") for kind in secrets.KINDS]
    known = F.filter("found", lambda s: s["kind"].isin(*[kind.name for kind in secrets.KINDS]))
    return found.select("doc_id", *counts, F.sha2(places(known), 256).alias("base_sha256"), places(F.col("found")).alias("spans"))
