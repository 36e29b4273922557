"""Finding secrets in texts: known forms by pattern, unknown ones by their randomness.

A password, key or token is nearly random, so its characters spread more evenly
than those of words, names or numbers. A window slides over every long unbroken
string. From step to step only the counts of the character that leaves and of the
one that enters change, and with them the window's Shannon entropy. How much
entropy makes a secret depends on the class of characters that the window holds.

All of it is SQL functions over the text in its row: no shuffle, no Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of the sliding window. Shorter strings are not scanned.
WINDOW = 20
#: Strings that can hold a secret.
CANDIDATE = f"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Classes of characters, the narrowest first, and the bits per character from which a window is a secret.
#: A window of 20 has 4.32 bits at most. Numbers are never secrets; letters alone rarely are.
CLASSES = [("[0-9]+", math.inf), ("[0-9a-f]+|[0-9A-F]+", 3.0), ("[A-Za-z_=/-]+", 4.15), (".+", 3.9)]
#: What looks random but is none: ids and digests with a known prefix, and the alphabet or digits in order.
ALLOWED = [
    r"^[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$",
    r"^sha(?:1|256|384|512)[-_=]",
    r"(?i:abcdefghij|0123456789|1234567890|example)",
]
#: Matches are placed in blocks of 2 ** BLOCK_BITS.
BLOCK_BITS = 8
#: Characters of a candidate that are split at once.
PIECE = 4096


@dataclass(frozen=True)
class SecretKind:
    """A known form of secret: its name, pattern, the group that holds the secret, and how long that is at least."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


KINDS = [
    SecretKind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretKind("access", "AKIA[A-Z0-9]+", 0, 20),
    SecretKind("hex", "[0-9a-f]{24,}"),
]


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Where the pattern matches, leftmost first and without overlaps: an array of ``start, end, value``."""
    place = "struct<start:int,end:int,value:string>"
    wholes = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = F.zip_with(wholes, F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                       lambda whole, value: F.struct(F.length(whole).alias("length"), value.alias("value")))
    # Each match with the length of the text between it and the one before.
    found = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(wholes)), found,
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), match["length"].alias("length"), match["value"].alias("value")))

    def add(done: Column, match: Column) -> Column:
        start = done["at"] + match["gap"]
        one = F.struct(start.alias("start"), (start + match["length"]).alias("end"), match["value"].alias("value"))
        return F.struct((start + match["length"]).alias("at"), F.concat(done["all"], F.array(one)).alias("all"))

    def add_block(done: Column, block: Column) -> Column:
        start = F.struct(done["at"].alias("at"), F.array().cast(f"array<{place}>").alias("all"))
        return F.aggregate(block, start, add, lambda own: F.struct(own["at"].alias("at"), F.concat(done["all"], F.array(own["all"])).alias("all")))

    # An array is copied when it grows. In blocks, that stays cheap for thousands of matches too.
    blocks = F.transform(F.array(found), lambda all_: F.transform(
        F.sequence(F.lit(0), F.shiftright(F.size(all_) - 1, BLOCK_BITS)), lambda b: F.slice(all_, F.shiftleft(b, BLOCK_BITS) + 1, F.lit(1 << BLOCK_BITS))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{place}>>").alias("all"))
    places = F.flatten(F.aggregate(F.flatten(blocks), start, add_block)["all"])
    return F.when(text.rlike(pattern), places).otherwise(F.array().cast(f"array<{place}>"))


def _is_random(value: Column) -> Column:
    """Whether a window of the string has the entropy of a secret."""
    # count * log2(count) for each count that a window can hold; their sum s gives the entropy log2(WINDOW) - s / WINDOW.
    terms = F.array(*[F.lit(k * math.log2(k) if k else 0.0) for k in range(WINDOW + 1)])

    def slide(state: Column, entering: Column) -> Column:
        window, full = state["window"], F.length(state["window"]) == WINDOW
        leaving = F.length(window) - F.length(F.replace(window, F.left(window, F.lit(1)), F.lit("")))
        rest = F.when(full, F.substring(window, 2, WINDOW)).otherwise(window)
        held = F.length(rest) - F.length(F.replace(rest, entering, F.lit("")))
        less = F.when(full, F.get(terms, leaving) - F.get(terms, leaving - 1)).otherwise(0.0)
        return F.struct(F.concat(rest, entering).alias("window"),
                        (state["sum"] - less + F.get(terms, held + 1) - F.get(terms, held)).alias("sum"), state["random"].alias("random"))

    def judge(state: Column) -> Column:
        entropy = math.log2(WINDOW) - state["sum"] / WINDOW
        bits = F.lit(math.inf)
        for members, least in reversed(CLASSES):
            bits = F.when(state["window"].rlike(f"^(?:{members})$"), F.lit(least)).otherwise(bits)
        random = (F.length(state["window"]) == WINDOW) & (entropy >= min(least for _, least in CLASSES)) & (entropy >= bits)
        return F.struct(state["window"].alias("window"), state["sum"].alias("sum"), (state["random"] | random).alias("random"))

    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("sum"), F.lit(False).alias("random"))
    # A string may be very long, so only a piece of it at a time is split into characters.
    pieces = F.regexp_extract_all(value, F.lit(f".{{1,{PIECE}}}"), F.lit(0))
    return F.aggregate(pieces, start, lambda state, piece: F.aggregate(
        F.split(piece, ""), state, lambda state, c: F.get(F.transform(F.array(slide(state, c)), judge), F.lit(0))))["random"]


def find_secrets(docs: DataFrame, text_col: str = "text", found_col: str = "secrets", kinds: list[SecretKind] = KINDS,
                 allowed: list[str] = ALLOWED) -> DataFrame:
    """The documents with ``found_col``: every secret of a text as ``start, end, kind``, in code points, ``end`` exclusive.

    Each of ``kinds`` is found by its pattern, leftmost first and without overlaps
    within the kind. The kind ``random`` is any unbroken string with a window whose
    entropy tells a secret, unless it holds a match of ``allowed``. So a secret may
    be found by several kinds. They are ordered by start, then as listed,
    ``random`` last. A null text has none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def span(rank: int, kind: str, start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))

    spans = []
    for rank, kind in enumerate(kinds):
        long_enough = F.filter(_matches(text, kind.pattern, kind.group), lambda m: F.length(m["value"]) >= kind.least)
        spans.append(F.transform(long_enough, lambda m: span(rank, kind.name, m["start"], m["end"])))
    strings = _matches(text, CANDIDATE)
    if allowed:
        strings = F.filter(strings, lambda m: ~m["value"].rlike("|".join(f"(?:{a})" for a in allowed)))
    random = F.filter(strings, lambda m: _is_random(m["value"]))
    spans.append(F.transform(random, lambda m: span(len(kinds), "random", m["start"], m["end"])))
    ordered = F.sort_array(F.concat(*spans))
    return docs.withColumn(found_col, F.transform(ordered, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
