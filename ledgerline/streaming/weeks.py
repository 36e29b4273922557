"""Whole weeks from a stream of delivered files.

Which of a key's rows counts is decided within its week, so a week must be judged
as a whole. All files that have arrived are one micro-batch; if more files of the
newest week may follow, its rows wait in a table until they have.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import BATCH_COLUMNS, BATCH_SCHEMA
from ledgerline.streaming.epochs import EpochLog


class WholeWeeks:
    """Hands deliveries on to ``handle(rows, number)`` in whole weeks, each once.

    The numbers ascend and survive restarts: a micro-batch that runs again after a
    failure gets the same number and the same rows.
    """

    def __init__(self, spark: SparkSession, root: str, handle: Callable[[DataFrame, int], None]):
        self.waiting = EpochLog(spark, root, BATCH_SCHEMA)
        self.handle = handle

    def _held(self, before: int | None = None) -> tuple[int, DataFrame] | None:
        """The last number at which rows were kept waiting, and those rows."""
        numbers = [n for n in self.waiting.epochs() if before is None or n < before]
        return (numbers[-1], self.waiting.read_one(numbers[-1])) if numbers else None

    def arrive(self, batch: DataFrame, epoch: int, week_open: bool) -> None:
        """Take in a micro-batch. With ``week_open``, its newest week waits for more."""
        number, rows = 2 * epoch, batch.select(*BATCH_COLUMNS)
        held = self._held(before=number)
        if held:
            rows = rows.unionByName(held[1])
        if held or week_open:
            newest = rows.agg(F.max("batch_id")).first()[0] if week_open else None
            kept = self.waiting.write(number, rows.filter(F.col("batch_id") == newest) if newest is not None else rows.limit(0))
            newest = kept.agg(F.max("batch_id")).first()[0]
            if newest is not None:
                rows = rows.filter(F.col("batch_id").isNull() | (F.col("batch_id") < newest))
        self.handle(rows, number)

    def close(self) -> None:
        """No more files of the newest week will come: hand its rows on."""
        held = self._held()
        if held and not held[1].isEmpty():
            self.handle(held[1], held[0] + 1)
            self.waiting.write(held[0] + 1, held[1].limit(0))
