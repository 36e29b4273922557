"""Appends that appear whole or not at all, merged appends, and changed layouts."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest

from ledgerline.operators.warehouse import cluster_by_region
from ledgerline.schemas import SUMMARY_SCHEMA
from ledgerline.sources.tables import BucketedTable, CommittedTable, ParquetTable

SCHEMA = "sale_id bigint, region string"


@pytest.fixture
def sales(spark):
    return lambda *ids: spark.createDataFrame([(i, "North") for i in ids], SCHEMA)


def ids(table) -> list[int]:
    return sorted(r.sale_id for r in table.read().collect())


def test_a_stopped_append_is_invisible(spark, work_dir, sales, monkeypatch):
    path = os.path.join(work_dir, "sales")
    table = CommittedTable(spark, path, sales().schema)
    assert table.ensure() is False and table.count() == 0 and ids(table) == []
    assert table.append(sales(1, 2)) == 2

    def stop(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "_commit", stop)
        table.append(sales(3))
    open(os.path.join(path, "_commits", "0000000099"), "w").close()  # a writer that stopped while it committed
    assert ids(table) == [1, 2] and table.count() == 2
    assert table.append(sales(4)) == 1 and table.append(sales()) == 0
    again = CommittedTable(spark, path, sales().schema)
    assert ids(again) == [1, 2, 4] and again.count() == 3
    with pytest.raises(ValueError):
        table.overwrite(sales(1))


def test_two_writers_keep_each_others_rows(spark, work_dir, sales):
    path = os.path.join(work_dir, "sales")
    one, other = (CommittedTable(spark, path, sales().schema) for _ in range(2))
    one.ensure()
    for k in range(3):
        one.append(sales(k))
        other.append(sales(10 + k))
    assert ids(one) == ids(other) == [0, 1, 2, 10, 11, 12]


def test_a_plain_table_takes_committed_appends(spark, work_dir, sales):
    path = os.path.join(work_dir, "sales")
    ParquetTable(spark, path, sales().schema).append(sales(1, 2, 3))
    table = CommittedTable(spark, path, sales().schema)
    assert table.count() == 3
    table.append(sales(4))
    assert ids(table) == [1, 2, 3, 4] and table.count() == 4


def test_counting_reads_no_data_of_earlier_appends(spark, work_dir, sales):
    table = CommittedTable(spark, os.path.join(work_dir, "sales"), sales().schema)
    table.ensure()
    table.append(sales(1))
    for f in glob.glob(f"{table.path}/run-*/*.parquet"):
        with open(f, "w") as broken:
            broken.write("unreadable, for the test")
    assert table.append(sales(2)) == 1 and table.count() == 2


def test_a_region_filter_skips_most_files_after_many_publishes(spark, work_dir):
    table = CommittedTable(spark, os.path.join(work_dir, "warehouse"), SUMMARY_SCHEMA)
    table.ensure()
    for week in range(20):
        stamp = dt.datetime(2026, 1, 6) + dt.timedelta(weeks=week)
        rows = [(f"region {r:02d}", p, week, 1.0, 1.0, stamp) for r in range(40) for p in range(20)]
        table.append(cluster_by_region(spark.createDataFrame(rows, SUMMARY_SCHEMA), 4))
        table.merge_runs(lambda df: cluster_by_region(df, 8))
    assert table.count() == table.read().count() == 20 * 800
    assert table.read().distinct().count() == 20 * 800
    files = [f for run in table.runs() for f in glob.glob(f"{table.path}/{run.folder}/*.parquet")]
    stats = [pq.ParquetFile(f).metadata.row_group(0).column(0).statistics for f in files if pq.ParquetFile(f).metadata.num_rows]
    read = sum(s.min <= "region 17" <= s.max for s in stats)
    assert len(table.runs()) <= 6 and read <= len(stats) / 3


def test_a_plain_table_is_rewritten_into_buckets_once(spark, work_dir, sales):
    path = os.path.join(work_dir, "sales")
    plain = ParquetTable(spark, path, sales().schema)
    plain.append(sales(*range(50)))
    files = plain.data_files()
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table = BucketedTable(spark, path, sales().schema, "sale_id", 4)
        assert table.ensure() is True and table.append(sales(50, 51)) == 2
        assert BucketedTable(spark, path, sales().schema, "sale_id", 4).read().count() == 52
        joined = sales(49, 51, 99).join(table.read(), "sale_id", "left_anti")
        assert [r.sale_id for r in joined.collect()] == [99]
        assert "Bucketed: true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert plain.data_files() == files
