"""Named jobs over small tables against plain Python; all texts and secrets are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ledgerline.llm import jobs
from ledgerline.sources.tables import TableSet

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int, found string, spans string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture
def tables(spark, work_dir):
    rng = random.Random(7)
    prose = lambda n: " ".join(rng.choices(["Ab", "cd", "é", "x1", "Yes", "no"], k=n))
    items = [("q1", prose(14)), ("q10", prose(10)), ("q2", "Only four words here"), ("q3", None), ("q4", ""), ("q5", "?!")]
    texts = [prose(30) for _ in range(30)] + [f"{prose(8)} -- {items[k % 3][1].upper()}! {prose(8)}" for k in range(12)]
    texts += [None, "", "...", items[0][1], "token = 'abcdef12' only FOUR words here " + "0a" * 15 + " AKIA" + "B7" * 8]
    t = TableSet(work_dir)
    spark.createDataFrame([(i, x, None, "a", 1, "x", "y") for i, x in enumerate(texts)], DOCUMENTS).write.parquet(t.path("documents"))
    spark.createDataFrame(items, "item_id string, text string").write.parquet(t.path("benchmark"))
    return work_dir, dict(enumerate(texts)), items


def test_benchmark_hits_equal_the_plain_ones(spark, tables):
    folder, texts, items = tables
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)

    def expected(text: str | None) -> tuple:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(w[i:i + size])]
        return len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)

    got = {r.doc_id: tuple(r)[1:] for r in jobs.benchmark_hits(spark, folder).collect()}
    assert got == {i: expected(x) for i, x in texts.items()} and sum(r[-1] for r in got.values()) > 4


def test_leaked_secrets_are_counted_and_placed(spark, tables):
    folder, texts, _ = tables
    got = {r.doc_id: r for r in jobs.leaked_secrets(spark, folder).collect()}
    last = got.pop(max(texts))
    hex_at, key_at = texts[last.doc_id].index("0a0a"), texts[last.doc_id].index("AKIA")
    known = f"assign:0:17,hex:{hex_at}:{hex_at + 30},access:{key_at}:{key_at + 20}"
    assert (last.n_assign, last.n_access, last.n_hex, last.base_sha256) == (1, 1, 1, sha(known))
    assert [s for s in last.spans.split(",") if not s.startswith("random")] == known.split(",")
    assert len(got) == len(texts) - 1 and all(tuple(r)[1:] == (0, 0, 0, sha(""), "") for r in got.values())


def test_empty_tables_give_empty_results(spark, work_dir):
    t = TableSet(work_dir)
    spark.createDataFrame([], DOCUMENTS).write.parquet(t.path("documents"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(t.path("benchmark"))
    for job in (jobs.benchmark_hits, jobs.leaked_secrets, jobs.linked_documents, jobs.mixed_sources, jobs.pseudonymized_documents):
        assert job(spark, work_dir).count() == 0
