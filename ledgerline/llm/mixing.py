"""Mixing sources to target weights.

Each source is shuffled into one stream of words and cut into equal blocks. A
low-discrepancy sequence deals the places of the mix to the sources: however
long a stretch of the mix is, each source has its share of it. A source's n-th
place takes its n-th block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged

GOLDEN_RATIO = 0.6180339887498949
#: Words of a block, about; a source's blocks are sized to meet its target exactly.
BLOCK_WORDS = 1024
#: Documents or places ordered in one task, about.
ORDERED_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")


def cycled_weights(docs: DataFrame, weights: list[float], source_col: str = "source") -> DataFrame:
    """``source, weight``: the weights dealt in turn to the sources by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    place = (F.row_number().over(order) - 1) % len(weights) + 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), place).cast("double").alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, repeats: int = 3) -> DataFrame:
    """Per source its size, weight and target: ``source, source_size, weight, target``.

    The targets share the size of all sources by weight. None exceeds
    ``repeats`` times its source's size; what is cut off goes to the others by
    weight, until none is above. One row per source makes this a small table.
    """
    known = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = (known.join(weights.select(F.col("source").alias("named"), "weight"), F.col("source").eqNullSafe(F.col("named")), "left")
             .select("source", "source_size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")))
    most = F.col("source_size") * float(repeats)
    # Sources fill up in the order of most / weight. `level` is the target per weight if all before are full.
    order = Window.orderBy(F.when(F.col("weight") > 0, most / F.col("weight")).asc_nulls_last(), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    filled = known.withColumn("level", F.when(F.col("weight") > 0, left / weight_left))
    level = F.min(F.when(F.col("level") * F.col("weight") <= most, F.struct(most / F.col("weight"), "level"))).over(everything)
    full = F.when(F.col("weight") > 0, most).otherwise(0.0)
    target = F.least(full, F.coalesce(level["level"] * F.col("weight"), full))
    return filled.select("source", "source_size", "weight", target.alias("target"))


def _running(rows: DataFrame, group: list[str], order: list[str], amount: Column, parts: int, part: Column,
             out: str) -> DataFrame:
    """The sum of ``amount`` over the rows before each, per group, in the order of ``part`` and ``order``.

    A group may hold most rows, so each is ordered in ``parts`` tasks; the sums
    of earlier parts are added afterwards.
    """
    rows = rows.withColumn("part", part).withColumn("amount", amount)
    inside = Window.partitionBy(*group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*group, "part").agg(F.sum("amount").alias("all"))
    sums = sums.select(*[F.col(c).alias(f"{c}_") for c in [*group, "part"]],
                       F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("earlier"))
    same = F.col("part") == F.col("part_")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"{c}_"))
    summed = rows.withColumn("inside", F.coalesce(F.sum("amount").over(inside), F.lit(0)))
    return (summed.join(sums, same).withColumn(out, F.col("earlier") + F.col("inside"))
            .drop("part", "amount", "inside", "earlier", "part_", *[f"{c}_" for c in group]))


def mix_sources(docs: DataFrame, weights: DataFrame, repeats: int = 3, block_words: int = BLOCK_WORDS, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Which words of which document stand where in the mix.

    One row per document and block: ``row, id, text_key, source, size,
    source_size, target, place, first_word, words``. Ordered by ``place`` and
    ``first_word``, the rows are the mix. ``row`` tells repeated ids apart and
    ``text_key`` is a hash of id and text. A document of which nothing is taken
    has one row, with null ``place`` and 0 ``words``.

    ``weights`` has ``source`` and ``weight``; a source without a weight is left
    out of the mix. Null is a source like any other, and a null text has no
    words. No document is taken more than ``repeats`` times, and reruns agree.
    """
    spark = docs.sparkSession
    sizes = staged(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.xxhash64(id_col, text_col).alias("text_key"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size")), "sizes")
    targets = staged(source_targets(sizes, weights, repeats).withColumn("target_words", F.round("target").cast("bigint")), "targets")
    facts = targets.agg(F.coalesce(F.sum("target_words"), F.lit(0)).alias("words"), F.count("*").alias("sources")).first()
    places = -(-facts.words // block_words)

    # The places of the mix: golden-ratio points fall into the sources' shares of [0, 1). The
    # shares are looked up by grid cell. Each source also gets one place at its share's start.
    used = targets.filter("target_words > 0")
    cells = 4 * max(facts.sources, 256)
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    share = F.col("target_words") / F.lit(max(facts.words, 1))
    high = F.sum(share).over(by_source)
    shares = used.select("source", (high - share).alias("low"), high.alias("high"))
    last_cell = F.least(F.floor(F.col("high") * cells), F.lit(cells - 1))
    grid = shares.withColumn("cell", F.explode(F.sequence(F.least(F.floor(F.col("low") * cells), last_cell), last_cell)))
    point = F.col("id") * GOLDEN_RATIO - F.floor(F.col("id") * GOLDEN_RATIO)
    points = spark.range(places).select(F.col("id").cast("double").alias("place"), point.alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * cells))
    dealt = points.join(grid, "cell").filter("point >= low and point < high").select("source", "place")
    dealt = dealt.unionAll(shares.select("source", (F.col("low") * places - 0.5).alias("place")))
    one = F.lit(1).cast("bigint")
    ranked = _running(dealt, ["source"], ["place"], one, 1, F.floor(F.col("place") / ORDERED_ROWS), "block")
    ranked = staged(ranked, "places")
    blocks = ranked.groupBy("source").agg(F.count("*").alias("blocks"))

    # Each source's stream: its documents in the order of a hash, repeated up to the target.
    parts = max(1, sizes.count() // ORDERED_ROWS)
    shuffled = sizes.withColumn("hash", F.xxhash64(F.lit(seed), "id", "text_key"))
    stream = _running(shuffled, ["source"], ["hash", "row"], F.col("size"), parts,
                      F.pmod(F.shiftright("hash", 20), F.lit(parts)), "start")
    info = targets.join(blocks.withColumnRenamed("source", "dealt"), F.col("source").eqNullSafe(F.col("dealt")), "left")
    info = info.select(F.col("source").alias("of"), "source_size", "target", "target_words", "blocks")
    stream = stream.join(info, F.col("source").eqNullSafe(F.col("of")))
    passes = F.when((F.col("size") > 0) & (F.col("start") < F.col("target_words")),
                    F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("target_words") - 1 - F.col("start")) / F.col("source_size"))))
    stream = stream.withColumn("pass", F.explode_outer(passes))
    begin = F.col("start") + F.col("pass") * F.col("source_size")
    stream = stream.withColumn("begin", begin).withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("target_words")))

    def block_start(block: Column) -> Column:
        return F.floor(block * (F.col("target_words") / F.col("blocks")))

    def block_at(word: Column) -> Column:
        return F.floor(word / (F.col("target_words") / F.col("blocks")))

    # One block more on either side, in case of rounding; those without words go.
    near = F.when(F.col("pass").isNotNull(), F.sequence(
        F.greatest(block_at(F.col("begin")) - 1, F.lit(0)), F.least(block_at(F.col("end")) + 1, F.col("blocks") - 1)))
    pieces = F.transform(near, lambda b: F.struct(
        b.alias("block"), F.greatest(F.col("begin"), block_start(b)).alias("from"),
        F.least(F.col("end"), F.when(b == F.col("blocks") - 1, F.col("target_words")).otherwise(block_start(b + 1))).alias("to")))
    stream = stream.withColumn("piece", F.explode_outer(F.filter(pieces, lambda p: p["from"] < p["to"])))
    slots = ranked.select(F.col("source").alias("of_"), F.col("block").alias("block_"), "place")
    mixed = stream.join(slots, F.col("source").eqNullSafe(F.col("of_")) & (F.col("piece.block") == F.col("block_")), "left")
    return mixed.select("row", "id", "text_key", "source", "size", "source_size", "target", "place",
                        (F.col("piece.from") - F.col("begin")).alias("first_word"),
                        F.coalesce(F.col("piece.to") - F.col("piece.from"), F.lit(0)).alias("words"))


def words_taken(mix: DataFrame) -> DataFrame:
    """Per document of a mix: ``id, text_key, source, size, source_size, target, taken``."""
    same = ["id", "text_key", "source", "size", "source_size", "target"]
    return mix.groupBy("row").agg(*[F.first(c).alias(c) for c in same], F.sum("words").alias("taken")).drop("row")


def _quoted(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def take_mix(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: a row for each piece of a document that it takes, as often as it takes it.

    A row has the document's columns, with the piece as its text, and ``size,
    source_size, target, taken, place, first_word, words``. Ordered by ``place`` and
    ``first_word``, the rows are the mix. ``taken`` counts the words taken of the whole
    document. Columns of these names in ``docs`` are replaced. Rows that repeat
    both id and text count as one document.
    """
    facts, piece = ["size", "source_size", "target"], ["place", "first_word", "words"]
    docs = docs.drop(*facts, "taken", *piece).dropDuplicates([id_col, text_col])
    mix = mix_sources(docs, weights, block_words=block_words, id_col=id_col, text_col=text_col, source_col=source_col)
    taken = mix.filter("words > 0").groupBy("text_key").agg(
        *[F.first(c).alias(c) for c in facts], F.sum("words").alias("taken"), F.collect_list(F.struct(*piece)).alias("pieces"))
    # The documents travel as one column, so that no name of theirs can meet one of the mix.
    rows = docs.select(F.xxhash64(id_col, text_col).alias("text_key"), F.struct(*map(_quoted, docs.columns)).alias("doc")).join(taken, "text_key")
    text = F.col("doc")[text_col]
    # The white space after a word goes with it, so that the pieces of a pass add up to the text.
    words = F.regexp_extract_all(text, F.lit(r"(?:^[ \t-\r]+)?[^ \t-\r]+[ \t-\r]*"), F.lit(0))

    def cut(words: Column) -> Column:
        part = lambda p: F.array_join(F.slice(words, (p["first_word"] + 1).cast("int"), p["words"].cast("int")), "")
        return F.transform("pieces", lambda p: F.struct(*[p[c].alias(c) for c in piece], part(p).alias("text")))

    # The text is split once, as the only element of an array, and not again for each piece.
    pieces = F.flatten(F.transform(F.array(words), cut))
    rows = rows.select("doc", *facts, "taken", F.explode(pieces).alias("piece"))
    kept = [(F.col("piece.text") if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns]
    return rows.select(*kept, *facts, "taken", *[F.col("piece")[c].alias(c) for c in piece])
