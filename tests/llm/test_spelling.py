"""Spelling variants against a comparison of all pairs of words; all words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgerline.llm.spelling import group_variants, near_pairs, words_of


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[at:] == b[at + 1:])


def words(seed: int, count: int) -> list[str]:
    """Words of few letters, so that many are near each other."""
    rng = random.Random(seed)
    return ["".join(rng.choices("aaeéßz", k=rng.randint(5, 8))) for _ in range(count)]


def test_every_near_pair_is_found_once(spark):
    some = sorted({*words(1, 900), "a", "aa", "ab", "b", "", "ñandú", "nandú"})
    got = near_pairs(spark.createDataFrame([(w,) for w in some], "word string")).collect()
    assert sorted(tuple(sorted(r)) for r in got) == [(a, b) for a in some for b in some if a < b and one_edit(a, b)]


def test_variants_lead_to_the_most_frequent_near_word(spark):
    rng = random.Random(2)
    texts = [w for w in words(3, 250) for _ in range(rng.choice([1, 3, 4, 9, 30, 100]))] + ["zzzz"] * 9
    texts += ["kette"] * 3 + ["ketten"] * 8 + ["kettens"] * 20  # a variant of a variant
    rows = spark.createDataFrame([(w, 1, "x") for w in [*texts, None]], "word string, n int, near string")
    counts = {w: n for w, n in Counter(texts).items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    got = group_variants(rows, min_length=5, min_count=3, ratio=2)
    expected = {w: (w, n, form[w], counts.get(form[w]), root(w), len(near[w])) for w, n in counts.items()}
    assert {r.word: tuple(r) for r in got.collect()} == expected and root("kette") == "kettens"


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Don't ÉCOLE42 Straße—NAÏVE"), (1, "xy"), (2, None), (3, ""), (None, "seven")], "doc_id int, text string")
    assert sorted(r.word for r in words_of(docs, 4).collect()) == ["naÏve", "seven", "straße", "École"]


def test_odd_input(spark):
    nothing = spark.createDataFrame([], "word string")
    assert group_variants(nothing).count() == 0
    with pytest.raises(ValueError):
        group_variants(nothing, ratio=1)
