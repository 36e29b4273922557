"""Replaying pending weeks in one pass equals running them one at a time, and resumes."""

from __future__ import annotations

import os

from ledgerline.plans.weekly import Targets, replay_weeks, run_week_quarantine
from ledgerline.sources.tables import TableSet
from tests.helpers import multiset


def _weeks(spark, folder):
    batches = TableSet(folder).read(spark, "sale_batches")
    return batches, sorted(r.batch_id for r in batches.select("batch_id").distinct().collect())


def _state(targets):
    return (
        multiset(targets.fact.read().collect()),
        multiset(targets.history.read().collect()),
        multiset(targets.warehouse.read().collect()),
        multiset(targets.quarantine.read().collect()),
    )


def test_one_pass_replay_equals_week_by_week_runs(spark, small_dir, work_dir):
    batches, weeks = _weeks(spark, small_dir)
    base = TableSet(small_dir)
    one_by_one = Targets(spark, TableSet(os.path.join(work_dir, "a")), base=base)
    expected = [run_week_quarantine(batches, one_by_one, b) for b in weeks]
    replayed = Targets(spark, TableSet(os.path.join(work_dir, "b")), base=base)
    got = replay_weeks(batches, replayed)
    assert [r.as_dict() for r in got] == [r.as_dict() for r in expected]
    assert _state(replayed) == _state(one_by_one)


def test_replay_resumes_after_a_stop(spark, small_dir, work_dir):
    batches, weeks = _weeks(spark, small_dir)
    base = TableSet(small_dir)
    whole = Targets(spark, TableSet(os.path.join(work_dir, "whole")), base=base)
    replay_weeks(batches, whole)
    stopped = Targets(spark, TableSet(os.path.join(work_dir, "stopped")), base=base)
    first = replay_weeks(batches, stopped, weeks[:3])
    rest = replay_weeks(batches, stopped)
    assert [r.batch_id for r in first] == weeks[:3]
    assert [r.batch_id for r in rest] == weeks[3:]
    assert replay_weeks(batches, stopped) == []
    assert _state(stopped) == _state(whole)
