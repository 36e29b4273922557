"""Grouping the spelling variants of words.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Seen as binary vectors with a place for each letter and occurrence, the
letters of near words differ in two places at most. So if the places are dealt to
four parts, two parts at least are equal. Each pair of parts is a signature, and
an equi-join on signatures finds every near pair. As one edit leaves half of a
word untouched, a signature also holds one half of its word; without it, words of
the same common letters would meet far too often.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged

#: Parts that the places are dealt to. Near words differ in two of them at most.
PARTS = 4
LETTERS = "A-Za-zÀ-ÿ"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame, min_length: int = 1, id_col: str = "doc_id", text_col: str = "text", letters: str = LETTERS) -> DataFrame:
    """``id_col, word``: every run of at least ``min_length`` letters in the texts, with A-Z lower-cased."""
    runs = docs.select(id_col, F.explode(F.regexp_extract_all(text_col, F.lit(f"[{letters}]{{{min_length},}}"), F.lit(0))).alias("word"))
    other = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", _UPPER, _LOWER)).otherwise(F.col("word"))
    return runs.withColumn("word", F.when(F.length("word") == F.octet_length("word"), F.lower("word")).otherwise(other))


def _signed(words: DataFrame) -> DataFrame:
    """``word, longer, key``: the signatures of each word, of which near words share at least one.

    A word has its signatures twice: as the shorter word of a pair or one of equal
    length, and as the longer one.
    """
    word, letters = F.col("word"), F.col("letters")

    def part(number: int) -> Column:
        # A place is a letter and its occurrence, counted from 0.
        place = lambda c, i: F.ascii(c) + i + 1 - F.array_position(letters, c)
        own = F.filter(letters, lambda c, i: F.pmod(place(c, i), F.lit(PARTS)) == number)
        return F.xxhash64(F.array_join(own, "")).alias(f"part{number}")

    halves = []
    for longer in (False, True):
        length = F.length("word") - int(longer)  # of the shorter word
        first = F.shiftright(length, 1)
        for side, half in enumerate([F.substring(word, F.lit(1), first), F.substring(word, first - length, length - first)]):
            halves.append(F.struct(F.xxhash64(F.lit(side), length, half).alias("half"), F.lit(longer).alias("longer")))
    keys = [F.xxhash64("half", F.lit(a), f"part{a}", F.lit(b), f"part{b}") for a, b in combinations(range(PARTS), PARTS - 2)]
    lettered = words.select("word", F.sort_array(F.split("word", "")).alias("letters"))
    halved = lettered.select("word", *map(part, range(PARTS))).select("*", F.inline(F.array(*halves)))
    return halved.select("word", "longer", F.explode(F.array(*keys)).alias("key"))


def near_pairs(words: DataFrame) -> DataFrame:
    """``a, b``: every pair of the distinct ``word`` values that are one edit apart, once."""
    signed = staged(_signed(words), "signatures")
    shorter = signed.filter("not longer").select(F.col("word").alias("a"), "key")
    near = (F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)
    return shorter.join(signed.withColumnRenamed("word", "b"), "key").filter(near).select("a", "b").distinct()


def group_variants(words: DataFrame, word_col: str = "word", min_length: int = 5, min_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """Each word with the usual form that it is probably a variant of: ``word, n, form, form_n, root, n_near``.

    ``words`` has a row for each occurrence. Only words of at least ``min_length``
    letters that occur ``min_count`` times or more take part. ``n`` counts a word's
    occurrences and ``n_near`` its near words. ``form`` is the near word that occurs
    most, by code point among equals, if it occurs ``ratio`` times as often as the
    word or more; else null, as ``form_n``. ``root`` is where the forms lead in the
    end, the word itself if it has none. Nulls are left out.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or two words could be forms of each other")
    words = words.select(F.col(word_col).alias("word")).filter(F.length("word") >= min_length)
    counts = staged(words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count), "words")
    pairs = staged(near_pairs(counts), "pairs")
    both = pairs.unionAll(pairs.select("b", "a")).toDF("word", "near")
    both = both.join(counts.withColumnRenamed("word", "near"), "near")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("n"), "near")).alias("best"))
    found = counts.join(best, "word", "left").withColumn("form_n", -F.col("best.col1"))
    usual = F.col("form_n") >= F.col("n") * ratio
    found = staged(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                                F.when(usual, F.col("best.near")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")), "forms")
    return found.join(_roots(found), "word", "left").select("word", "n", "form", "form_n", F.coalesce("root", "word").alias("root"), "n_near")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for all words with a form. Each round doubles the way that a word has gone."""
    ways = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        next_ = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        gone = staged(ways.join(next_, "root", "left"), "roots")
        ways = gone.select("word", F.coalesce("next", "root").alias("root"))
        if gone.filter("next is not null").isEmpty():
            return ways
