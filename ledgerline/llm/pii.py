"""Format-preserving pseudonyms for personal data in texts.

Each validated number, date, address or secret is replaced by another of the
same format, through a keyed permutation of all values of that format. Equal
values get equal pseudonyms in every document, different values different
ones, and whoever holds the key can turn them back. Only dates written month
first have pseudonyms of their own, and IPv6 addresses come out in their short form.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ROUNDS = 8
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Secrets may hold any symbols. Quotes and the marks that end a clause stay, as they may not belong to the secret.
SECRET_SYMBOLS = (DIGITS, LOWER, UPPER, "!#$%&*+-/=?@^_~", *(
    "".join(c for c in map(chr, range(a, b)) if c.isalpha())
    for a, b in ((0xC0, 0xDF), (0xDF, 0x100), (0x391, 0x3AA), (0x3B1, 0x3CA), (0x410, 0x430), (0x430, 0x450), (0x4E00, 0xA000))))
#: Letters and digits of addresses.
EMAIL_SYMBOLS = (DIGITS, LOWER, UPPER, *SECRET_SYMBOLS[4:6])
#: Characters of a secret that are permuted together.
SECRET_BLOCK = 64
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # 1900-01-01 to 2099-12-31
#: The days after the 12th of their month, which month-first dates can't be mistaken for other ones.
LATE_DAYS = [n for n in range(DAYS) if dt.date.fromordinal(FIRST_DAY + n).day > 12]


class Permutation:
    """A keyed Feistel network over the whole numbers below any size."""

    def __init__(self, key: bytes):
        self.key = key

    def _round(self, kind: str, size: int, i: int, half: int) -> int:
        data = f"{kind}|{size}|{i}|{half}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=64).digest(), "big")

    def __call__(self, value: int, size: int, kind: str, back: bool = False) -> int:
        """The value's image among ``size`` values, different for each ``kind``; ``back`` undoes it."""
        if size < 2:
            return value
        a = isqrt(size - 1) + 1
        b = -(-size // a)
        while True:
            left, right = divmod(value, b)
            for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
                sign = -1 if back else 1
                if i % 2:
                    right = (right + sign * self._round(kind, size, i, left)) % b
                else:
                    left = (left + sign * self._round(kind, size, i, right)) % a
            value = left * b + right
            if value < size:  # else walk on until back inside
                return value


def luhn_digit(digits: str) -> str:
    """The check digit that completes a payment card number."""
    doubled = [int(c) * 2 if i % 2 == 0 else int(c) for i, c in enumerate(reversed(digits))]
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def _symbols(p: Permutation, text: str, kind: str, back: bool, known: tuple[str, ...] = (DIGITS, LOWER, UPPER)) -> str:
    """Digits go to digits, letters to letters of their case, others within their ``known`` alphabet; all else stays."""
    alphabets = [next((a for a in known if c in a), c) for c in text]
    value, size = 0, 1
    for c, a in zip(text, alphabets):
        value, size = value * len(a) + a.index(c), size * len(a)
    shape = "".join(a[0] for a in alphabets)
    value, out = p(value, size, f"{kind}|{shape}", back), []
    for a in reversed(alphabets):
        value, i = divmod(value, len(a))
        out.append(a[i])
    return "".join(reversed(out))


def _put(text: str, digits: str) -> str:
    """The text with its digits replaced in order, so its separators stay."""
    new = iter(digits)
    return "".join(next(new) if c in DIGITS else c for c in text)


def _card(p: Permutation, m: re.Match, back: bool) -> str | None:
    digits = re.sub(r"\D", "", m[0])
    # The first digit names the kind of card and stays; with 2, the first four do.
    kind = digits[:4 if digits[0] == "2" else 1]
    body = kind + _symbols(p, digits[len(kind):-1], f"card{kind}", back)
    return _put(m[0], body + luhn_digit(body))


class _Cards:
    """Finds card numbers in runs of digits, also next to a date, a security code or another card."""

    run, group, whole = re.compile(r"(?<![\d-])\d(?:[ -]?\d){12,}+", re.A), re.compile(r"\d+", re.A), re.compile(r"[\d -]+", re.A)
    #: Digits of a card among other digits, likeliest first.
    sizes = (16, 15, 14, 13, 19, 18, 17)

    @staticmethod
    def valid(digits: str) -> bool:
        return 13 <= len(digits) <= 19 and luhn_digit(digits[:-1]) == digits[-1] and bool(digits.strip("0"))

    def finditer(self, text: str) -> Iterator[re.Match]:
        for run in self.run.finditer(text):
            groups = list(self.group.finditer(text, run.start(), run.end()))
            digits = "".join(g[0] for g in groups)
            ends = list(accumulate(len(g[0]) for g in groups))
            at, taken = {n: i for i, n in enumerate(ends)}, [False] * len(groups)
            for size in self.sizes:
                for i, end in enumerate(ends):
                    start = end - len(groups[i][0])
                    last = at.get(start + size)
                    # Columns of small numbers and of years are no cards, though a tenth of them pass the check.
                    if (last is None or any(taken[i:last + 1]) or any(len(g[0]) < 4 for g in groups[i:last + 1])
                            or not ("3" <= digits[start] <= "6" or "2221" <= digits[start:start + 4] <= "2720")):
                        continue
                    if self.valid(digits[start:start + size]):
                        taken[i:last + 1] = [True] * (last + 1 - i)
                        yield self.whole.match(text, groups[i].start(), groups[last].end())
            if not any(taken) and self.valid(digits):
                yield self.whole.match(text, run.start(), run.end())


def _phone(p: Permutation, m: re.Match, back: bool) -> str | None:
    country, rest = m["country"] or "", m[0][len(m["country"] or ""):]
    digits = re.sub(r"\D", "", rest)
    if not 7 <= len(digits) <= 14:
        return None

    def american(number: str) -> bool:
        return len(number) == 10 and number[0] > "1" and number[3] > "1"

    # Numbers that are found without a country code or marks stay so, whatever the format they are in.
    new = _symbols(p, digits, "phone", back)
    while american(new) != american(digits):
        new = _symbols(p, new, "phone", back)
    return country + _put(rest, new)


def _ip(p: Permutation, m: re.Match, back: bool) -> str | None:
    parts = [int(x) for x in m[0].split(".")]
    if max(parts) > 255 or any(len(x) > 1 and x[0] == "0" for x in m[0].split(".")):
        return None
    value = p(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip", back)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _ip6(p: Permutation, m: re.Match, back: bool) -> str | None:
    try:
        address = ipaddress.IPv6Address(m[0])
    except ValueError:
        return None
    if max(map(len, m[0].split(":"))) < 3:  # as in a::b
        return None
    return str(ipaddress.IPv6Address(p(int(address), 1 << 128, "ip6", back)))


def _ssn(p: Permutation, m: re.Match, back: bool) -> str | None:
    area, group, serial = map(int, m[0].split("-"))
    valid = [a for a in range(1, 900) if a != 666]
    if area not in valid or not group or not serial:
        return None
    value = p((valid.index(area) * 99 + group - 1) * 9999 + serial - 1, len(valid) * 99 * 9999, "ssn", back)
    value, serial = divmod(value, 9999)
    area, group = divmod(value, 99)
    return f"{valid[area]:03}-{group + 1:02}-{serial + 1:04}"


def _iban_check(country: str, body: str) -> int:
    """The check digits of a bank account number."""
    return 98 - int("".join(str(int(c, 36)) for c in body + country + "00")) % 97


class _Ibans:
    """Finds bank account numbers, also in groups of four with other words behind."""

    run, whole = re.compile(r"\b[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?\b", re.A), re.compile("[0-9A-Z ]+")

    def finditer(self, text: str) -> Iterator[re.Match]:
        at = 0
        while m := self.run.search(text, at):
            at = m.end() if " " not in m[0] else m.start() + 4
            for end in [m.end(), *(m.start() + i for i in reversed(range(len(m[0]))) if m[0][i] == " ")]:
                digits = text[m.start():end].replace(" ", "")
                if len(digits) >= 15 and _iban_check(digits[:2], digits[4:]) == int(digits[2:4]):
                    yield self.whole.match(text, m.start(), end)
                    at = end
                    break


def _iban(p: Permutation, m: re.Match, back: bool) -> str:
    digits = m[0].replace(" ", "")
    country, body = digits[:2], _symbols(p, digits[4:], "iban" + digits[:2], back)
    new = iter(f"{country}{_iban_check(country, body):02}{body}")
    return "".join(c if c == " " else next(new) for c in m[0])


def _date(p: Permutation, m: re.Match, back: bool) -> str | None:
    day_first = m["day"] is not None
    year, month, day = (m["year2"], m["month2"], m["day"]) if day_first else (m["year"], m["month"], m["day1"])
    month_first = day_first and m["sep2"] == "/" and month > "12"
    if month_first:
        month, day = day, month
    try:
        n = dt.date(int(year), int(month), int(day)).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= n < DAYS:
        return None
    if month_first:
        late = LATE_DAYS[p(bisect_left(LATE_DAYS, n), len(LATE_DAYS), "late", back)]
        return dt.date.fromordinal(late + FIRST_DAY).strftime("%m/%d/%Y")
    new = dt.date.fromordinal(p(n, DAYS, "date", back) + FIRST_DAY)
    sep = m["sep2"] if day_first else "-"
    return new.strftime(f"%d{sep}%m{sep}%Y") if day_first else new.isoformat()


def _email(p: Permutation, m: re.Match, back: bool) -> str:
    return _symbols(p, m["local"], "email" + m["host"].lower(), back, EMAIL_SYMBOLS) + "@" + m["host"]


def _secret(p: Permutation, m: re.Match, back: bool) -> str:
    value = next(m[k] for k in ("value", "quoted", "bare") if m[k] is not None)
    blocks = [_symbols(p, value[i:i + SECRET_BLOCK], f"secret{i or ''}", back, SECRET_SYMBOLS)
              for i in range(0, len(value), SECRET_BLOCK)]
    return m[0][:len(m[0]) - len(value)] + "".join(blocks)


#: What is looked for, in order. A find that doesn't validate is left for the later ones.
KINDS: dict[str, tuple[re.Pattern | _Cards | _Ibans, Callable]] = {
    # A value runs to its closing quote, or else to white space.
    "secret": (re.compile(
        r"\bAKIA(?P<value>[0-9A-Z]{16})\b"
        r"|\b(?:password|passwd|secret|token|api_?key)\s{0,3}[=:]\s{0,3}"
        r"(?:(?P<quote>[\"'])(?P<quoted>(?:(?!(?P=quote))[^\n])+)(?=(?P=quote))|[\"']?(?P<bare>\S*[^\s.,;:)\]}>\"']))",
        re.A | re.I), _secret),
    "email": (re.compile(r"(?<![\wÀ-ÖØ-öø-ÿ.+%-])(?P<local>[\wÀ-ÖØ-öø-ÿ.+%-]{1,64})@(?P<host>[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)", re.A), _email),
    "iban": (_Ibans(), _iban),
    "ip": (re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", re.A), _ip),
    "ip6": (re.compile(r"(?<![\w:.])[0-9a-f]{1,4}:[0-9a-f:]{2,34}[0-9a-f](?![\w:])", re.A | re.I), _ip6),
    "date": (re.compile(
        r"(?<![\d-])(?P<year>\d{4})-(?P<month>\d\d)-(?P<day1>\d\d)(?![\d-])"
        r"|(?<![\d/.])(?P<day>\d\d)(?P<sep2>[/.])(?P<month2>\d\d)(?P=sep2)(?P<year2>\d{4})(?![\d/])", re.A), _date),
    "ssn": (re.compile(r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])", re.A), _ssn),
    "card": (_Cards(), _card),
    "phone": (re.compile(
        r"(?<![\d+])(?P<country>\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})[ .-]?)(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
        r"|(?<![\d+])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)"
        r"|(?<![\d+])(?<!\d )[2-9]\d\d [2-9]\d\d \d{4}(?! ?\d)", re.A), _phone),
}


_SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                      T.StructField("end", T.IntegerType())])
_ANY = re.compile(r"[0-9@=:]")


class Pseudonymizer:
    """Replaces the personal data of texts under one key."""

    def __init__(self, key: bytes):
        self.permute = Permutation(key)

    def __call__(self, text: str, back: bool = False) -> tuple[str, list[tuple[str, int, int]]]:
        """The new text, and the kind and place in the old text of each value replaced."""
        if not _ANY.search(text):
            return text, []
        found: list[tuple[int, int, str, str]] = []
        for kind, (pattern, replace) in KINDS.items():
            if kind == "email" and "@" not in text:
                continue
            own = []
            for m in pattern.finditer(text):
                # Finds don't overlap, so the last one that starts before this one's end tells.
                before = bisect_left(found, (m.end(),)) - 1
                if before >= 0 and found[before][1] > m.start():
                    continue
                new = replace(self.permute, m, back)
                if new is not None:
                    own.append((m.start(), m.end(), kind, new))
            found = sorted(found + own) if own else found
        out, kept = [], 0
        for start, end, _, new in found:
            out += [text[kept:start], new]
            kept = end
        return "".join(out) + text[kept:], [(kind, s, e) for s, e, kind, _ in found]


def pseudonymize(docs: DataFrame, key: bytes, text_col: str = "text", found_col: str | None = None) -> DataFrame:
    """The rows with personal data in ``text_col`` replaced by pseudonyms.

    All rows and columns stay; null and empty texts stay as they are. With
    ``found_col``, an array column of that name is added at the end, or takes
    the place of an existing one: the kind of each replaced value and its
    character range in the old text.
    """
    if found_col:
        docs = docs.drop(found_col)
    at = docs.columns.index(text_col)
    schema = docs.schema
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    if found_col:
        schema = T.StructType([*schema.fields, T.StructField(found_col, T.ArrayType(_SPAN))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replace = Pseudonymizer(key)
        for batch in batches:
            results = [replace(t) if t is not None else (None, []) for t in batch.column(at).to_pylist()]
            columns = list(batch.columns)
            columns[at] = pa.array([t for t, _ in results], batch.schema.field(at).type)
            if found_col:
                columns.append(pa.array([[dict(zip(("kind", "start", "end"), f)) for f in fs] for _, fs in results], spans))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(run, schema)
