"""Secrets against plain regular expressions and a plain entropy; all secrets here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerline.llm.secrets import WINDOW, find_secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def known(text: str) -> list[tuple]:
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def found(spark, texts: list[str | None]) -> list[list[tuple]]:
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, start string")
    return [[tuple(s) for s in r.secrets] for r in sorted(find_secrets(docs).collect())]


def test_known_forms_are_found_where_their_patterns_match(spark):
    rng = random.Random(1)
    bits = ["token: key", "token=secret=abcdef", "PASSWORD = 'hunter22'", "é😀ß", "api_key:", "apikey\"=\"x.y/z=12", "ſecret=abcdefgh", "\n",
            "AKIA" + "Q7" * 8, "AKIA" + "Q7" * 7, "0" * 24, "ab12" * 5 + "abc", "secret:token:abcdefgh", " ", " and ", "a"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 9))) for _ in range(400)]
    texts.append("".join(rng.choices(bits, k=3000)))  # more matches than one block of places
    got = found(spark, [*texts, None, ""])
    assert [[s for s in spans if s[2] != "random"] for spans in got] == [*map(known, texts), [], []]


@pytest.mark.parametrize("text, secret", [
    ("x" * 40, False), ("4734663219866878473466", False), ("Donaudampfschifffahrtsgesellschaft", False),
    ("123e4567-e89b-12d3-a456-426614174000", False), ("sha512-" + "q8Zr2LmX0vNw7BtY5KcJ" * 2, False), ("en/articles/2024/05/12-news", False),
    ("q8Zr2LmX0vNw7BtY5KcJ", True), ("path/to/the/file/named/q8Zr2LmX0vNw7BtY5KcJ", True), ("9F3B04C7D2A6E815B94C", True),
    ("x" * 5000 + "q8Zr2LmX0vNw7BtY5KcJ" + "x" * 5000, True),
])
def test_random_strings_are_told_from_words_and_numbers(spark, text, secret):
    assert found(spark, [f"é {text}!"]) == [[(2, 2 + len(text), "random")] if secret else []]


def test_entropy_equals_the_plain_one(spark):
    rng = random.Random(4)
    texts = ["z1" + "".join(rng.choices(BASE64[:rng.randint(20, 64)], k=rng.randint(WINDOW, 30))) for _ in range(300)]

    def entropy(window: str) -> float:
        return -sum(n / WINDOW * math.log2(n / WINDOW) for n in Counter(window).values())

    def is_random(text: str) -> bool:
        windows = [text[i:i + WINDOW] for i in range(len(text) - WINDOW + 1)]
        return any(entropy(w) >= (3.9 if re.search("[0-9+]", w) else 4.15) for w in windows)

    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: bool(r.s) for r in find_secrets(docs, found_col="s", kinds=[], allowed=[]).collect()}
    assert got == {t: is_random(t) for t in texts} and 0 < sum(got.values()) < 300
