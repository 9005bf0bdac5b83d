"""Tests for concurrent execution of analysis stages."""

from threading import Barrier

from tillstats.plans.analysis import STAGES, Analysis
from tillstats.queries import inputs
from tillstats.queries.analysis import analysis_restart
from tillstats.schema import AMOUNT, TIME


def test_analysis_restart_runs_stages_concurrently_before_failing_stage(
    spark, small, tmp_path, monkeypatch
):
    barrier = Barrier(3, timeout=30)

    def wait_at_barrier(analysis, results):
        barrier.wait()

    for name in STAGES:
        monkeypatch.setitem(
            STAGES,
            name,
            (
                wait_at_barrier
                if name in ("explore", "hypotheses", "model")
                else lambda *_: None
            ),
        )
    monkeypatch.setattr(Analysis, "_write_report", lambda *_: None)
    monkeypatch.setattr(
        Analysis,
        "prepared_sales",
        lambda _: inputs.cleaned(spark, small.folder, TIME, AMOUNT),
    )
    history_df = analysis_restart(spark, small.folder, str(tmp_path)).orderBy(
        "attempt", "stage_no"
    )
    first_attempt = ["computed"] * 4 + ["failed", "not_run"]
    second_attempt = ["reused"] * 4 + ["computed"] * 2
    assert [
        row.status for row in history_df.collect()
    ] == first_attempt + second_attempt
