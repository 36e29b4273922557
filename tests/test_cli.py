"""The command line lists the jobs and runs one."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from ledgerline.__main__ import jobs, main


def test_running_a_job_writes_its_rows(spark, small_dir, work_dir):
    out = os.path.join(work_dir, "regions")
    assert main(["region_totals", small_dir, "--output", out]) == 0
    table = pq.read_table(out)
    assert table.column_names == ["region", "sale_rows", "total_quantity", "total_amount", "average_sale_amount"]
    assert table.num_rows > 0
