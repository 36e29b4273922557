"""URL filtering by host and path rules, with DataFrame functions only.

Each URL is expanded into host suffixes joined with path prefixes. These
expressions meet the rules in an equi-join on a short hash prefix; the full
digest then confirms each meeting, and the longest confirmed rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hexadecimal digits of a digest that the join compares first.
HASH_PREFIX = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The URL's host, A-Z lower-cased, and its path.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the
    end; the path from there to ``?``, ``#`` or the end. Both are empty for a
    null URL and for one without ``://``.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """The verdict on every URL: ``id_col, host, path, rule, verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains when the URL's path starts with the rule's path. The longest
    fitting rule wins, then the one with the longer host; of equal rules,
    ``block`` wins. Without a fitting rule, ``rule`` is null and the verdict is
    ``default``.

    Every row of ``pages`` gives one row, repeated and null ids included. Rules
    with a null part never fit. Other columns of ``pages`` are left out, so
    they can't clash with the new ones.
    """
    rules = rules.filter("host is not null and path is not null and verdict is not null and host <> ''")
    # How many labels and path characters rules have: at most 127 labels by the
    # host-name standard, so this stays small however many rules there are.
    shapes = (rules.select(F.size(F.split("host", "\\.")).alias("labels"), F.length("path").alias("chars"))
              .distinct().collect())
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        host.alias("host"), path.alias("path"))
    labels = F.size(F.split("host", "\\."))
    expressions = [
        F.when((labels >= s.labels) & (F.length("path") >= s.chars),
               F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.chars)))
        for s in shapes
    ]
    found = F.array_compact(F.array(*expressions)) if expressions else F.array().cast("array<string>")
    expanded = urls.select("*", F.explode_outer(found).alias("expression"))
    expanded = expanded.withColumn("digest", F.sha2("expression", 256))
    known = rules.select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_chars"), "verdict",
        F.sha2(F.concat("host", "path"), 256).alias("rule_digest"),
    )
    prefix = F.substring("digest", 1, HASH_PREFIX) == F.substring("rule_digest", 1, HASH_PREFIX)
    met = expanded.join(known, prefix & (F.col("digest") == F.col("rule_digest")), "left")
    rank = F.when(F.col("rule").isNotNull(),
                  F.struct(F.length("rule").alias("chars"), "host_chars", (F.col("verdict") == "block").alias("block"),
                           "rule", "verdict"))
    # All rows of a URL lie in one task, so each reaches the shuffle as one row.
    best = met.groupBy("row").agg(F.first("id").alias("id"), F.first("host").alias("host"),
                                  F.first("path").alias("path"), F.max(rank).alias("best"))
    return best.select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
