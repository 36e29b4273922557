"""Finding benchmark passages in training texts, and removing them.

The benchmark's windows of consecutive words are broadcast as a hash set. Every
text's windows are looked up in it, and each find is verified word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import LETTERS, WordHasher, windows

WINDOW_WORDS = 10
#: Bytes of benchmark text broadcast at once. A larger benchmark takes several scans.
BROADCAST_BYTES = 8 << 20
_FLAG_BITS = 20

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TO_SPACE = bytes(b if LETTERS.is_word[b] else 0x20 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The text's words: A-Z lower-cased, runs of ASCII letters, digits and characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_TO_SPACE).split()


@dataclass
class _Windows:
    """Windows of one width, sorted by hash, with where in the benchmark each lies."""

    hashes: np.ndarray
    item: np.ndarray
    position: np.ndarray
    flags: np.ndarray


class BenchmarkIndex:
    """All windows of some benchmark items. An item shorter than a window is one window."""

    def __init__(self, items: list[tuple], width: int = WINDOW_WORDS):
        self.ids = [i for i, _ in items]
        self.words = [words_of(t) for _, t in items]
        hashed = WordHasher(LETTERS)(pa.array([t for _, t in items], pa.string()))
        found: dict[int, list] = {}
        for k in range(len(items)):
            w = min(width, len(hashed[k]))
            if w:
                found.setdefault(w, []).append((k, windows(hashed[k], w)))
        self.tables = {}
        for w, parts in found.items():
            hashes = np.concatenate([h for _, h in parts])
            item = np.concatenate([np.full(len(h), k) for k, h in parts])
            position = np.concatenate([np.arange(len(h)) for _, h in parts])
            order = np.argsort(hashes, kind="stable")
            flags = np.zeros(1 << _FLAG_BITS, bool)
            flags[hashes >> np.uint64(64 - _FLAG_BITS)] = True
            self.tables[w] = _Windows(hashes[order], item[order], position[order], flags)

    def scan(self, texts: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, dict[int, tuple[list, set]]]:
        """Word counts per text, and for each text with finds its word ranges and items."""
        hashed = hasher(texts)
        finds: dict[int, list] = {}
        for width, table in self.tables.items():
            here = windows(hashed.hashes, width)
            at = np.flatnonzero(table.flags[here >> np.uint64(64 - _FLAG_BITS)])
            low = np.searchsorted(table.hashes, here[at], "left")
            high = np.searchsorted(table.hashes, here[at], "right")
            text = np.searchsorted(hashed.offsets, at, "right") - 1
            real = (high > low) & (at + width <= hashed.offsets[text + 1])
            for a, lo, hi, t in zip(at[real], low[real], high[real], text[real]):
                finds.setdefault(int(t), []).append((int(a - hashed.offsets[t]), width, lo, hi))
        out = {}
        for t, places in finds.items():
            words, ranges, items = words_of(texts[t].as_py()), [], set()
            for start, width, lo, hi in places:
                table = self.tables[width]
                same = [k for k, p in zip(table.item[lo:hi], table.position[lo:hi])
                        if self.words[k][p:p + width] == words[start:start + width]]
                if same:
                    ranges.append((start, start + width))
                    items.update(self.ids[k] for k in same)
            if ranges:
                out[t] = (_merged(ranges), items - {None})
        return np.diff(hashed.offsets), out


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(r) for r in out]


def _indexes(benchmark: DataFrame, width: int, broadcast_bytes: int) -> Iterator:
    """The benchmark as broadcast indexes, each over at most about ``broadcast_bytes`` of text."""
    items = benchmark.select("item_id", "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // broadcast_bytes) or 1
    for k in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in rows], width))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   width: int = WINDOW_WORDS, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Where each text repeats the benchmark: ``id_col, n_words, spans, items``.

    ``spans`` are the merged ranges of words, ``[start, end)``, that lie inside
    any occurrence of a benchmark window; ``items`` are the ids of the items
    with such windows, in order. ``benchmark`` has ``item_id`` and ``text``.

    Every row of ``docs`` gives one row, repeated and null ids included; other
    columns are left out. A null text has no words. Items without words have no
    windows, and an item with a null id counts for spans only.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    schema = (f"row bigint, id {kind}, n_words bigint, spans array<struct<start: bigint, end: bigint>>, "
              f"items array<{item_kind}>")
    arrow_spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def scanned(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher(LETTERS)
            for batch in batches:
                n_words, finds = index.value.scan(batch.column(2), hasher)
                spans = [[{"start": s, "end": e} for s, e in finds[t][0]] if t in finds else []
                         for t in range(len(batch))]
                items = pa.array([sorted(finds[t][1]) if t in finds else [] for t in range(len(batch))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(n_words), pa.array(spans, arrow_spans), items],
                    ["row", "id", "n_words", "spans", "items"])
        return run

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text_col)
    scans = [rows.mapInArrow(scanned(index), schema) for index in _indexes(benchmark, width, broadcast_bytes)]
    if len(scans) == 1:
        return scans[0].select(F.col("id").alias(id_col), "n_words", "spans", "items")
    found = scans[0]
    for other in scans[1:]:
        found = found.unionAll(other)
    joined = found.groupBy("row").agg(
        F.first("id").alias(id_col), F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    merged = F.expr("""aggregate(spans, cast(array() as array<struct<start: bigint, end: bigint>>), (done, s) ->
        CASE WHEN size(done) > 0 AND s.start <= element_at(done, -1).end
             THEN concat(slice(done, 1, size(done) - 1),
                         array(named_struct('start', element_at(done, -1).start,
                                            'end', greatest(element_at(done, -1).end, s.end))))
             ELSE concat(done, array(s)) END)""")
    return joined.select(id_col, "n_words", merged.alias("spans"), "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", width: int = WINDOW_WORDS,
                      broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The rows whose text holds no benchmark window, with all their columns."""
    at = docs.columns.index(text_col)

    def clean(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher(LETTERS)
            for batch in batches:
                _, finds = index.value.scan(batch.column(at), hasher)
                keep = np.ones(len(batch), bool)
                keep[list(finds)] = False
                yield batch.filter(pa.array(keep))
        return run

    for index in _indexes(benchmark, width, broadcast_bytes):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given ranges of words, for those who keep contaminated texts."""
    words = [m.span() for m in _WORD.finditer(text)]
    out, kept = [], 0
    for first, last in spans:
        out.append(text[kept:words[first][0]])
        kept = words[last - 1][1]
    return "".join(out) + text[kept:]
