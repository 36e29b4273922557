"""Sending this library to the executors."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import ledgerline

_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make ``ledgerline`` importable in the session's Python tasks, once per application."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        parent = os.path.dirname(os.path.dirname(os.path.abspath(ledgerline.__file__)))
        name = os.path.join(tempfile.mkdtemp(prefix="ledgerline-"), "ledgerline")
        context.addPyFile(shutil.make_archive(name, "zip", parent, "ledgerline"))
        _shipped.add(context.applicationId)
