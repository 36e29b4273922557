"""The Merkle manifest against one built in plain Python; all rows are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from ledgerline.llm.manifest import build_manifest, folded_root, proof_digest, row_digest

SCHEMA = "doc_id bigint, text string, source string, digest string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_hash(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and per leaf the siblings on its way there, joined."""
    proofs, members = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for m in members[i]:
                    proofs[m] += "".join(nodes[j] for j in run if j != i)
        members = [[m for i in run for m in members[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, row_hash(r[0], r[1])))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[name])]) for name in names]
    root, above = tree([subroot for subroot, _ in trees])
    return sorted((i if known else -1, leaf, subroot, root, sha(proof + rest))
                  for name, (subroot, proofs), rest in zip(names, trees, above)
                  for (known, i, leaf), proof in zip(sorted(groups[name]), proofs))


def manifest(spark, rows: list[tuple]) -> list[tuple]:
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = build_manifest(docs, ["doc_id", "text"], "source", "doc_id", keep=["digest", "text"])
    got = got.select(F.coalesce("doc_id", F.lit(-1)), "leaf", "subroot", "root", proof_digest(F.col("proof")), "digest", "text",
                     folded_root(F.col("leaf"), F.col("proof")), folded_root(F.lit("0" * 64), F.col("proof"))).collect()
    assert all(r[7] == r[3] != r[8] for r in got)
    assert all(r.digest == f"kept {r.text}" for r in got)
    return sorted(tuple(r)[:5] for r in got)


def test_manifest_equals_the_plain_one(spark):
    # One source holds more than a block of leaves; others hold one, 16, 17 and 257.
    sizes = {"big": 4500, "é": 1, "z": 16, None: 17, "": 257}
    rows = [(k * 10 + n, f"text {k}" if k % 7 else None, s) for n, (s, count) in enumerate(sizes.items()) for k in range(count)]
    rows += [(None, "", "z"), (20, "text 2", "big"), (20, "text 2", "big"), (20, "other", "big")]
    assert manifest(spark, [(*r, f"kept {r[1]}") for r in rows]) == expected(rows)


def test_manifest_of_many_groups_and_of_one_row(spark):
    many = [(i, "x" * (i % 40), f"s{i}") for i in range(300)]
    assert manifest(spark, [(*r, f"kept {r[1]}") for r in many]) == expected(many)
    assert manifest(spark, [(7, "x", "a", "kept x")]) == [(7, row_hash(7, "x"), row_hash(7, "x"), row_hash(7, "x"), sha(""))]


def test_an_empty_table_has_an_empty_manifest(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert build_manifest(docs, ["doc_id", "text"], "source", "doc_id").count() == 0


def test_a_digest_tells_null_empty_and_shifted_values_apart(spark):
    rows = spark.createDataFrame([(None, "ab"), ("", "ab"), ("a", "b"), ("-", "ab"), ("é", None)], "a string, b string")
    got = [r[0] for r in rows.select(row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [row_hash(*r) for r in [(None, "ab"), ("", "ab"), ("a", "b"), ("-", "ab"), ("é", None)]]
