"""Linking texts whose sets of word n-grams are alike, by Jaccard similarity.

Two sets that are alike must share part of their prefixes, the first tokens in
one order for all sets: rare tokens first. Rare tokens are indexed singly. A
frequent one says little, so prefixes that reach the frequent tokens are
extended, and pairs of frequent tokens are indexed instead. Texts that meet in
the index are then compared: first by small profiles that rule most out, the
rest exactly.

Why no link is lost: a set of ``n`` tokens lacks at most ``m = n - ceil(t * n)``
tokens of any set it links with. Of two linked sets, take the one whose prefix
ends first in the order; the other's prefix holds all tokens they share there.
With ``m + 1`` tokens, all rare, they share one, which is indexed singly. With
``m + c + 1`` tokens they share ``c + 1``: one is rare, or two frequent ones
fall into the same of ``c`` classes, and pairs within a class are indexed.
``c`` depends on the smaller set's size, so a set is indexed for every size
that a smaller partner may have.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.staging import staged
from ledgerline.llm.words import hasher, in_slices, mix, windows

NGRAM_WORDS, PERCENT = 4, 85
#: Tokens in at least this share of the texts are frequent, which bounds how many there can be.
FREQUENT_SHARE, LEAST_FREQUENT = 0.001, 8
#: A set's profile counts its tokens in parts of the token space: at least so many, and one for each 8 tokens.
PROFILE_PARTS, PART_TOKENS = 64, 8
#: Rows whose keys are broadcast, at most, to read only their texts; with more, the texts are shuffled.
BROADCAST_ROWS = 1_000_000
#: Texts, and their tokens, that one task compares with each other, about.
GROUP_TEXTS, GROUP_TOKENS = 1000, 2_000_000


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Per text, the sorted hashes of its distinct word n-grams.

    A text with fewer words has its whole word sequence as the only one.
    """
    words = hasher("spaced")(texts)
    grams, out = windows(words.hashes, width), []
    for start, end in zip(words.offsets, words.offsets[1:]):
        if end - start >= width:
            out.append(np.unique(grams[start:end - width + 1]))
        else:
            short = windows(words.hashes[start:end], end - start) if end > start else words.hashes[:0]
            out.append(mix(short + np.uint64(end - start)))
    return out


def _pairs(tokens: np.ndarray, classes: int) -> np.ndarray:
    """Hashes of all pairs of tokens of the same class."""
    group = tokens % np.uint64(classes)
    order = np.lexsort((tokens, group))
    tokens, group, out = tokens[order], group[order], []
    for step in range(1, len(tokens)):
        same = group[step:] == group[:-step]
        if not same.any():
            break
        out.append(mix(tokens[:-step][same] * np.uint64(0xC2B2AE3D27D4EB4F) + tokens[step:][same]) + np.uint64(classes))
    return np.concatenate(out) if out else tokens[:0]


def signatures(tokens: np.ndarray, is_frequent: np.ndarray, percent: int) -> np.ndarray:
    """What a set is indexed by; any two sets that link have one in common."""
    n = len(tokens)
    if not n:
        return tokens
    lacking = n - -(-percent * n // 100)
    rare, frequent = tokens[~is_frequent], tokens[is_frequent]
    if len(rare) > lacking:
        return rare[:lacking + 1]
    out = [rare]
    for bits in range((-(-percent * n // 100)).bit_length(), n.bit_length() + 1):
        classes = (1 << bits - 1) // 8
        if classes:
            out.append(_pairs(frequent[:lacking + classes + 1 - len(rare)], classes))
        else:
            out.append(frequent[:lacking + 1 - len(rare)])
    return np.unique(np.concatenate(out))


def profile(tokens: np.ndarray) -> np.ndarray:
    """How many tokens fall into each part of the token space; the parts are a power of two."""
    parts = max(PROFILE_PARTS, 1 << (len(tokens) // PART_TOKENS).bit_length())
    return np.minimum(np.bincount((tokens & np.uint64(parts - 1)).astype(np.int64), minlength=parts), 16383).astype(np.int16)


def _joined(near: Iterable[tuple[int, np.ndarray]], count: int) -> list[tuple[int, int]]:
    """Pairs that connect the same numbers as ``near``, which has numbers with their partners."""
    root, out = np.arange(count), []
    for i, partners in near:
        for r in np.unique(root[partners]):
            if r != root[i]:
                out.append((i, r))
                root[root == r] = root[i]
    return out


def may_link(profiles: list[np.ndarray], sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs that connect all sets which could link, as far as profiles tell.

    Two sets differ in at least as many tokens as their profiles do in sum, and
    linked ones differ in at most (100 - percent) / (100 + percent) of theirs.
    Their sizes are so close that one has at most twice the other's parts.
    """
    def near() -> Iterator[tuple[int, np.ndarray]]:
        parts = np.array([len(p) for p in profiles])
        for k in np.unique(parts):
            own, double = np.flatnonzero(parts == k), np.flatnonzero(parts == 2 * k)
            table = np.stack([profiles[i] for i in own] + [profiles[i][:k] + profiles[i][k:] for i in double])
            which = np.concatenate([own, double])
            for place, i in enumerate(own):
                others = which[place + 1:]
                close = (100 - percent) * (sizes[others] + sizes[i])
                differ = np.concatenate([np.abs(table[a:a + 256] - table[place]).sum(1, dtype=np.int64)
                                         for a in range(place + 1, len(table), 256)] or [others])
                yield i, others[(100 + percent) * differ <= close]

    return _joined(near(), len(sizes))


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links between them do."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))], [0, 0]])
    else:
        tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(tokens, kind="stable")
        tokens, owner = tokens[order], owner[order]
        first = np.r_[True, tokens[1:] != tokens[:-1]]
        column = np.cumsum(first) - 1
        common = np.bincount(column) > 1  # tokens of one set only add nothing
        keep = common[column]
        column, owner = (np.cumsum(common) - 1)[column[keep]], owner[keep]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(common.sum()), 4096):
            a, b = np.searchsorted(column, (start, start + 4096))
            present = np.zeros((len(sets), 4096), np.float32)
            present[owner[a:b], column[a:b] - start] = 1
            shared += present @ present.T
    union = sizes[:, None] + sizes[None, :] - shared
    near = np.triu(100 * shared >= percent * union, 1)
    return _joined(enumerate(map(np.flatnonzero, near)), len(sets))


def _in_blocks(groups: DataFrame) -> DataFrame:
    """``group, node, n`` dealt to blocks of bounded size: ``group, a, b, node, n``.

    Every two nodes of a group meet in some pair of blocks ``a, b``.
    """
    sizes = groups.groupBy("group").agg(F.count("*").alias("texts"), F.sum("n").alias("tokens"))
    blocks = F.ceil(F.greatest(F.col("texts") / GROUP_TEXTS, F.col("tokens") / GROUP_TOKENS))
    placed = groups.join(sizes.select("group", blocks.alias("blocks")), "group")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda b: b != own)
    placed = placed.withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(own)).otherwise(others)))
    return placed.select("group", F.least(own, "other").alias("a"), F.greatest(own, "other").alias("b"), "node", "n")


def _frequent_tokens(docs: DataFrame, width: int, share: float) -> np.ndarray:
    """The tokens in at least ``share`` of the texts, of those that stand out in some part of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(0), width)
            tokens, count = np.unique(np.concatenate(sets), return_counts=True)
            often = count >= max(LEAST_FREQUENT, share * len(batch))
            yield pa.RecordBatch.from_arrays([pa.array(tokens[often].view(np.int64)), pa.array(count[often])], ["token", "n"])

    least = max(LEAST_FREQUENT, share * docs.count())
    counted = docs.select("text").mapInArrow(run, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    found = counted.filter(F.col("n") >= least).select("token").toArrow()["token"].to_numpy()
    return np.sort(found.view(np.uint64))


def link_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = NGRAM_WORDS,
               percent: int = PERCENT, share: float = FREQUENT_SHARE) -> DataFrame:
    """Per text the group it belongs to: ``id_col, n_shingles, component_id, keeper, text_key``.

    Texts are A-Z lower-cased and cut into words at ASCII white space. Two link
    when at least ``percent`` % of their distinct word n-grams, taken together,
    are common. ``component_id`` is the smallest id that links lead to, the
    text's own included, and ``keeper`` marks the row with that id. ``text_key`` is
    a hash of id and text.
    Texts without words are null or blank; they have 0 n-grams, link with
    nothing and are all keepers.

    Every row gives one row. Rows with a null id take part, but only name their
    group when no other row does. Other columns are left out. N-grams are
    compared by 64-bit hashes.
    """
    docs = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_tokens(docs, width, share))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        flags = np.zeros(1 << 20, bool)
        flags[known >> np.uint64(44)] = True
        for batch in in_slices(batches):
            sets = shingle_sets(batch.column("text"), width)
            digests, indexed, profiles = np.zeros((2, len(sets)), np.int64), [], []
            for i, tokens in enumerate(sets):
                digests[:, i] = np.array([tokens.sum(), mix(tokens).sum()], np.uint64).view(np.int64)
                profiles.append(profile(tokens).tobytes())
                is_frequent = flags[tokens >> np.uint64(44)]
                is_frequent[is_frequent] = np.isin(tokens[is_frequent], known)
                indexed.append(signatures(tokens, is_frequent, percent).view(np.int64))
            ends = np.cumsum([0, *map(len, indexed)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("id"), pa.array(np.array([len(s) for s in sets], np.int64)),
                 pa.array(digests[0]), pa.array(digests[1]), pa.array(profiles, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(indexed)))],
                ["key", "id", "n", "digest", "digest2", "profile", "signatures"])

    kind = docs.schema["id"].dataType.simpleString()
    sets = staged(docs.mapInArrow(index, f"key bigint, id {kind}, n bigint, digest bigint, digest2 bigint, "
                                         "profile binary, signatures array<bigint>"), "sets")
    # Texts with equal sets act as one node from here on.
    same = ["n", "digest", "digest2"]
    nodes = staged(sets.filter("n > 0").groupBy(*same).agg(
        F.min("key").alias("node"), F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")).alias("first"),
        F.first("profile").alias("profile"), F.first("signatures").alias("signatures")), "nodes")

    # Of the nodes with a signature in common one is the pivot, the same for most signatures of a group.
    # Any two nodes that meet under a signature meet again under its pivot.
    meet = nodes.select(F.explode("signatures").alias("signature"), "node", "n")
    order = Window.partitionBy("signature").orderBy("node")
    met = meet.select("node", "n", F.first("node").over(order).alias("pivot"), F.lead("node").over(order).alias("next"))
    groups = staged(met.filter("node <> pivot or next is not null").select(F.col("pivot").alias("group"), "node", "n").distinct(), "groups")

    def pairs(node: np.ndarray, joined: list[tuple[int, int]]) -> pa.Table:
        return pa.table({"a": pa.array([node[a] for a, _ in joined], pa.int64()),
                         "b": pa.array([node[b] for _, b in joined], pa.int64())})

    def sift(rows: pa.Table) -> pa.Table:
        profiles = [np.frombuffer(p, np.int16) for p in rows["profile"].to_pylist()]
        return pairs(rows["node"].to_numpy(), may_link(profiles, rows["n"].to_numpy(), percent))

    def compare(rows: pa.Table) -> pa.Table:
        node, first = np.unique(rows["node"].to_numpy(), return_index=True)
        text = rows["text"].combine_chunks().take(pa.array(first))
        return pairs(node, linked(shingle_sets(text, width), percent) if len(node) > 1 else [])

    block = ["group", "a", "b"]
    near = _in_blocks(groups).join(nodes.select("node", "profile"), "node").select(*block, "node", "n", "profile")
    near = connected_components(near.groupBy(*block).applyInArrow(sift, "a bigint, b bigint"))

    # All links lie inside these families, so each text is sent to one place and compared there.
    family = staged(_in_blocks(near.select(F.col("component").alias("group"), "node").join(nodes.select("node", "n"), "node")), "families")
    texts = docs.select(F.col("key").alias("node"), "text")
    if family.count() <= BROADCAST_ROWS:
        texts = texts.join(F.broadcast(family.select("node").distinct()), "node", "left_semi")
    links = family.join(texts, "node").select(*block, "node", "text").groupBy(*block).applyInArrow(compare, "a bigint, b bigint")
    found = connected_components(links)

    named = nodes.drop("profile", "signatures").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = named.groupBy("component").agg(F.min("first").alias("first"))
    named = named.drop("first").join(first, "component").select(
        *same, F.col("first.id").alias("component_id"), F.col("first.key").alias("keeper_key"))
    return sets.drop("profile", "signatures").join(named, same, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("key") == F.col("keeper_key"), F.lit(True)).alias("keeper"),
        F.col("key").alias("text_key"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = NGRAM_WORDS,
                     percent: int = PERCENT) -> DataFrame:
    """One row of each group of linked texts, that with the smallest id, with all its columns.

    Texts without words stay. Of rows that repeat both id and text, one stays.
    """
    links = link_texts(docs, id_col, text_col, width, percent)
    kept = links.filter("keeper").select("text_key").distinct()
    rows = docs.select(F.xxhash64(id_col, text_col).alias("text_key"), F.struct("*").alias("row"))
    return rows.join(kept, "text_key", "left_semi").dropDuplicates(["text_key"]).select("row.*")
