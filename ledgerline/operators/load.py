"""Loading a cleaned batch into the fact table: insert only keys it lacks.

Parquet has no primary key or transaction, so the load is staged: the rows to
insert are computed with a ``left_anti`` join on ``sale_id``, written to a
staging table (which also cuts the lineage back to the fact table being
appended to), checked, and only then appended. Bad data never reaches the
target, and rerunning a load inserts nothing twice because stored keys are
skipped.

A delivery is small beside the fact table. So the join has two steps: the
delivered keys go to every executor, where the fact table's key column is
sifted as it is read; only the few keys found meet the delivery. Nothing of
the fact table is shuffled, however large it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import uuid

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import region_too_long
from ledgerline.operators.clean import batch_winners
from ledgerline.schemas import BATCH_COLUMNS, SALE_COLUMNS
from ledgerline.sources.tables import ParquetTable


#: Delivered rows whose keys are sent to every executor at most: about 100 MB of keys.
KEYS_TO_BROADCAST = 4_000_000


def held_keys(delivered: DataFrame, fact: DataFrame, rows: int | None = None, limit: int = KEYS_TO_BROADCAST) -> DataFrame:
    """The fact table's keys that can meet the delivered ones: ``sale_id``.

    These are the delivered keys that it holds. If the delivery has more than
    ``limit`` rows, they are all its keys, and the join with them shuffles.
    ``rows`` is the number of delivered rows, if known.
    """
    keys = fact.select("sale_id")
    if (delivered.count() if rows is None else rows) > limit:
        return keys
    return keys.join(F.broadcast(delivered.select("sale_id")), "sale_id", "left_semi")


def new_rows(cleaned: DataFrame, fact: DataFrame, delivered: DataFrame | None = None, rows: int | None = None,
             limit: int = KEYS_TO_BROADCAST) -> DataFrame:
    """Cleaned rows whose sale_id the fact table lacks; a null key never matches.

    ``delivered`` may name the raw rows that the cleaned ones come from, which
    are cheaper to read twice, and ``rows`` their number.
    """
    held = held_keys(cleaned if delivered is None else delivered, fact, rows, limit)
    return cleaned.join(held, "sale_id", "left_anti")


def _stored_flag(rows: DataFrame, held: DataFrame) -> DataFrame:
    """Add ``stored``: whether the row's sale_id is among the fact table's ``held`` keys.

    Fact keys are unique, so the left join never multiplies rows.
    """
    keys = held.select("sale_id").withColumn("stored", F.lit(True))
    return rows.join(keys, "sale_id", "left").withColumn("stored", F.coalesce("stored", F.lit(False)))


@dataclass
class LoadResult:
    """Counts reported by an all-or-nothing load, and the staged new rows."""

    region_too_long: int
    null_key: int
    repeated_key: int
    inserted_rows: int
    inserted: DataFrame | None = None

    @property
    def violations(self) -> int:
        return self.region_too_long + self.null_key + self.repeated_key


def insert_if_absent(conformed: DataFrame, fact: ParquetTable, staging: ParquetTable) -> LoadResult:
    """Append the conformed rows whose key is new, or nothing if a rule breaks.

    Rules: no row of the batch may have a region over 20 characters (stored key
    or not); no new row may have a null key; no new key may occur twice.
    """
    batch = conformed.agg(F.count("*").alias("rows"), F.count_if(region_too_long("region")).alias("too_long")).first()
    staging.overwrite(new_rows(conformed, fact.read(), rows=batch["rows"]).select(*SALE_COLUMNS))
    staged = staging.read()
    counts = staged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sale_id").isNull()).alias("null_key"),
        F.count_distinct("sale_id").alias("keys"),
        F.count("sale_id").alias("keyed"),
    ).first()
    result = LoadResult(
        region_too_long=batch["too_long"],
        null_key=counts["null_key"],
        repeated_key=counts["keyed"] - counts["keys"],
        inserted_rows=0,
    )
    if result.violations == 0:
        result.inserted = staged
        if counts["rows"] > 0:
            result.inserted_rows = fact.append(staged)
    return result


@dataclass
class QuarantineResult:
    """Counts reported by a quarantine load, and the rows it appended."""

    raw_rows: int
    quarantined_rows: int
    stored_keys: int
    inserted_rows: int
    inserted: DataFrame | None = None
    staged_new: int = 0


def classify_batch(rows: DataFrame, held: DataFrame) -> DataFrame:
    """Every row a quarantine load acts on, with its ``status``.

    Null-key rows are all ``null_key``. Of each non-null key's rows only the
    winner is kept: ``region_too_long`` if it breaks the length rule, else
    ``stored`` if the key is among ``held``, else ``new``.
    """
    null_keys = rows.filter(F.col("sale_id").isNull()).select(
        *BATCH_COLUMNS, F.lit("null_key").alias("status")
    )
    winners = _stored_flag(batch_winners(rows.filter(F.col("sale_id").isNotNull())), held)
    status = (
        F.when(region_too_long("region"), F.lit("region_too_long"))
        .when(F.col("stored"), F.lit("stored"))
        .otherwise(F.lit("new"))
    )
    return null_keys.unionByName(winners.select(*BATCH_COLUMNS, status.alias("status")))


QUARANTINE_REASONS = ["null_key", "region_too_long"]


def quarantine_rejected(classified: DataFrame, quarantine: ParquetTable) -> None:
    """Append the rejected rows that the quarantine table lacks, exact repeats counted.

    A week that runs again after it finished, or stopped partway, adds no row twice.
    """
    rejected = classified.filter(F.col("status").isin(*QUARANTINE_REASONS)).select(
        *BATCH_COLUMNS, F.col("status").alias("reason")
    )
    quarantine.ensure()
    weeks = [r["batch_id"] for r in rejected.select("batch_id").distinct().collect()]
    held = quarantine.read().filter(F.col("batch_id").isin(weeks) | F.col("batch_id").isNull())
    held = held.select(*BATCH_COLUMNS, "reason")
    quarantine.append(rejected.exceptAll(held), read_back=False)


def classify_weeks(rows: DataFrame, held: DataFrame) -> DataFrame:
    """``classify_batch`` for several weeks loaded one after another, in one pass.

    Running the weeks in order inserts each key once, in the first week whose
    winner for it is valid, unless the fact table already held it (``held``). So a
    winner is ``new`` only in that week; in later weeks it is ``stored``. The
    per-key window sees at most one winner per week, so a hot key costs no
    more than any other.
    """
    null_keys = rows.filter(F.col("sale_id").isNull()).select(
        *BATCH_COLUMNS, F.lit("null_key").alias("status")
    )
    winners = batch_winners(rows.filter(F.col("sale_id").isNotNull()))
    too_long = F.coalesce(region_too_long("region"), F.lit(False))
    first_valid = F.min(F.when(~too_long, F.col("batch_id"))).over(Window.partitionBy("sale_id"))
    ranked = _stored_flag(winners.withColumn("__first_valid", first_valid), held)
    status = (
        F.when(too_long, F.lit("region_too_long"))
        .when(F.col("stored") | (F.col("batch_id") != F.col("__first_valid")), F.lit("stored"))
        .otherwise(F.lit("new"))
    )
    return null_keys.unionByName(ranked.select(*BATCH_COLUMNS, status.alias("status")))


def quarantine_load(rows: DataFrame, fact: ParquetTable, quarantine: ParquetTable,
                    staging: ParquetTable) -> QuarantineResult:
    """Insert valid unseen winners; write rejected rows to the quarantine table.

    The classification is written once to ``staging`` so the quarantine
    append, the fact append and the counts all read the same rows.
    """
    # The classes are observed while they are written, so the staged rows are not
    # scanned again just to count them.
    raw_rows = rows.count()
    classes = Observation(f"classes-{uuid.uuid4().hex}")
    classified = classify_batch(rows, held_keys(rows, fact.read(), raw_rows)).observe(
        classes,
        F.count_if(F.col("status").isin(*QUARANTINE_REASONS)).alias("quarantined"),
        F.count_if(F.col("status") == "stored").alias("stored"),
        F.count_if(F.col("status") == "new").alias("new"),
    )
    staging.overwrite(classified)
    staged = staging.read()
    counts = classes.get
    if counts["quarantined"]:
        quarantine_rejected(staged, quarantine)
    inserted = 0
    new = staged.filter(F.col("status") == "new").select(*SALE_COLUMNS)
    if counts["new"] > 0:
        inserted = fact.append(new)
    return QuarantineResult(raw_rows, counts["quarantined"], counts["stored"], inserted, new, counts["new"])
