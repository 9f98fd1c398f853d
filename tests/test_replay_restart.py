"""Restarting the per-set chain after a failure between the history and report writes."""

import time

import pytest

from strata.plans.replay import replay_chain
from strata.session import work_dir
from strata.sources.store import RunLog
from tests.compare import data_root


class Interrupted(Exception):
    pass


def test_restart_completes_report_step_only(spark):
    root = data_root("sf0.001")
    fresh = replay_chain(spark, root, work_dir(spark, "chain-fresh"))
    out = work_dir(spark, "chain-restart")
    state = {"failed": False}

    def fail_once(seq):
        if seq == 3 and not state["failed"]:
            state["failed"] = True
            raise Interrupted()

    with pytest.raises(Interrupted):
        replay_chain(spark, root, out, after_history=fail_once)
    applied = []
    resumed = replay_chain(spark, root, out, after_history=applied.append)
    assert sorted(map(tuple, resumed.collect()), key=str) == sorted(map(tuple, fresh.collect()), key=str)
    assert applied and applied[0] == 3


def test_history_runs_ahead_of_reports_and_a_failed_report_ends_both(spark):
    out = work_dir(spark, "chain-ahead")
    history, begun = RunLog(spark, f"{out}/silver/history"), []

    def fail_after_third_run(seq):
        begun.append(seq)
        until = time.monotonic() + 60
        while not history.committed(3) and time.monotonic() < until:
            time.sleep(0.1)
        raise Interrupted()

    with pytest.raises(Interrupted):
        replay_chain(spark, data_root("sf0.001"), out, after_history=fail_after_third_run)
    assert begun == [1] and RunLog(spark, f"{out}/gold").runs() == [0]
    assert 3 <= history.last() < 10
