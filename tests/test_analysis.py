"""Tests for the staged analysis pipeline: failure handling, restarts, reporting and the CLI."""

import json
import os

import pytest

from tests import made_up
from tests.brute_force import expected
from tests.comparing import assert_same_rows
from tillstats import cli
from tillstats.errors import InsufficientDataError
from tillstats.plans.analysis import REPORT_FILE, STAGES, Analysis
from tillstats.plans.text_report import NO_RESULTS, SECTIONS
from tillstats.queries import analysis, series, stores
from tillstats.sources.tables import SALES


@pytest.fixture(scope="module")
def drilled(spark, odd, tmp_path_factory):
    """The output folder of a recovery drill, and the drill's result."""
    output_dir = tmp_path_factory.mktemp("drill")
    return (
        output_dir,
        analysis.analysis_restart(spark, odd.folder, str(output_dir)).collect(),
    )


def test_completed_stages_are_reused_after_failure(odd, drilled):
    statuses = [
        ["computed"] * 4 + ["failed", "not_run"],
        ["reused"] * 4 + ["computed"] * 2,
    ]
    assert drilled[1] == [
        (
            attempt,
            position,
            stage,
            status,
            done := status in ("computed", "reused"),
            len(odd.prepared) if done else None,
        )
        for attempt, attempt_statuses in enumerate(statuses, 1)
        for position, (stage, status) in enumerate(zip(SECTIONS, attempt_statuses), 1)
    ]


def test_restarted_run_matches_uninterrupted_run(spark, odd, drilled):
    attempt_dir = f"{drilled[0]}/attempt-0002"
    assert_same_rows(
        spark.read.parquet(f"{attempt_dir}/series/summary"),
        series.daily_series_analysis(spark, odd.folder),
    )
    assert_same_rows(
        spark.read.parquet(f"{attempt_dir}/slices/reports"),
        stores.slice_reports(spark, odd.folder),
    )


def test_complete_report_replaces_partial_report(drilled):
    json_lines = (
        (drilled[0] / "attempt-0001/report.jsonl").read_text("utf-8").splitlines()
    )
    partial = [json.loads(line)["line_text"] for line in json_lines]
    complete = (drilled[0] / REPORT_FILE).read_text("utf-8").splitlines()
    assert ("Informe parcial" in partial, partial.count(NO_RESULTS)) == (True, 2)
    assert ("Informe completo" in complete, complete.count(NO_RESULTS)) == (True, 0)
    for number, (title, _) in enumerate(SECTIONS.values(), 1):
        assert f"{number}. {title}" in partial and f"{number}. {title}" in complete


def test_report_shows_stored_metrics_in_chilean_number_format(spark, odd, drilled):
    lines = [
        row.line_text
        for row in analysis.results_text_report(
            spark, odd.folder, str(drilled[0])
        ).collect()
    ]
    mean = f"{odd.prepared.monto_aplicado.mean():,.2f}".translate(
        str.maketrans(",.", ".,")
    )
    assert (
        "Semilla: 42" in lines
        and f"  Ventas preparadas: {len(odd.prepared):,}".replace(",", ".") in lines
    )
    assert any(line.startswith(f"    monto_aplicado: media {mean} |") for line in lines)
    assert not [line for line in lines if "null" in line]
    assert lines == (drilled[0] / REPORT_FILE).read_text("utf-8").splitlines()


def test_cli_report_uses_stored_results_without_running_stages(odd, drilled, capsys):
    paths_before = sorted(drilled[0].iterdir())
    for seed, missing_sections in (("42", 0), ("43", 6)):
        cli.main(["report", SALES.path(odd.folder), str(drilled[0]), "--seed", seed])
        assert capsys.readouterr().out.count(NO_RESULTS) == missing_sections
    assert sorted(drilled[0].iterdir()) == paths_before


def test_insufficient_data_does_not_block_other_stages(spark, tmp_path):
    report = analysis.results_text_report(
        spark, made_up.write_sales(tmp_path, [made_up.make_sale()])
    ).collect()
    # A single sale is too little for hypothesis tests, and the 70% training split rounds down to zero rows.
    assert [row.section for row in report if row.line_text == NO_RESULTS] == [
        "hypotheses",
        "model",
    ]
    assert not [row for row in report if "null" in row.line_text]


def test_insufficient_data_does_not_mask_unexpected_error(spark, tmp_path, monkeypatch):
    def make_failing_stage(error):
        def stage(*_):
            raise error

        return stage

    for name in list(SECTIONS)[1:]:
        monkeypatch.setitem(
            STAGES,
            name,
            make_failing_stage(
                OSError("disk") if name == "series" else InsufficientDataError(name)
            ),
        )
    sales = [
        made_up.make_sale(canal=f"C{i:02d}", boleta=receipt_id)
        for i in range(30)
        for receipt_id in range(i + 1)
    ]
    with pytest.raises(OSError, match="disk"):
        analysis.results_text_report(
            spark, made_up.write_sales(tmp_path, sales), f"{tmp_path}/out"
        )

    lines = (tmp_path / "out" / REPORT_FILE).read_text("utf-8").splitlines()
    start = lines.index("  Canales") + 1
    assert lines[start : start + 30] == [
        f"    C{i:02d}: {i + 1} ventas" for i in reversed(range(30))
    ]


def test_stages_and_attempts_record_durations(drilled):
    durations = {
        name: json.loads((drilled[0] / f"attempt-0001/{name}.json").read_text("utf-8"))[
            "seconds"
        ]
        for name in ("preprocess", "explore", "series", "report")
    }
    assert 0 < min(durations.values()) and durations.pop("report") > sum(
        durations.values()
    )


def test_counts_persist_after_failure_and_are_completed_on_restart(spark, odd, drilled):
    preprocess_meta, series_meta = (
        json.loads((drilled[0] / f"attempt-0001/{name}.json").read_text("utf-8"))
        for name in ("preprocess", "series")
    )
    assert preprocess_meta["counts"]["kept_rows"] == len(odd.prepared)
    assert sum(preprocess_meta["counts"].values()) - preprocess_meta["counts"][
        "discounts_filled"
    ] == len(odd.raw)
    assert "recovery drill" in series_meta["error"] and "counts" not in series_meta

    counts = Analysis(spark, SALES.path(odd.folder), str(drilled[0])).counts().collect()
    assert {
        item: n for stage, item, n in counts if stage == "preprocess"
    } == preprocess_meta["counts"]
    assert (
        "series",
        "days_filled",
        sum(day["is_filled"] for day in expected.daily_sales_filled(odd)),
    ) in counts


def test_table_is_written_for_every_chart(spark, drilled):
    charts = {
        "attempt-0001/explore": ["histograms", "densities", "boxes", "correlation"],
        "attempt-0001/hypotheses": ["h1_boxes", "h2_scatter", "h2_line", "h3_boxes"],
        "attempt-0001/model": [
            "residual_vs_fitted",
            "residual_qq",
            "residual_histogram",
            "fitted_vs_actual",
        ],
        "attempt-0002/series": ["daily", "components", "autocorrelation"],
    }
    for stage, names in charts.items():
        assert all(
            spark.read.parquet(f"{drilled[0]}/{stage}/{name}").count() > 1
            for name in names
        )


def test_stages_are_reused_only_for_same_input_and_seed(spark, tmp_path):
    path = SALES.path(made_up.write_sales(tmp_path, [made_up.make_sale()]))
    executed_seeds = []

    def run_attempt(seed):
        Analysis(spark, path, f"{tmp_path}/out", seed).run(
            {"custom": lambda run, _: executed_seeds.append(run.seed)}
        )

    for seed in (1, 1, 2, 1):
        run_attempt(seed)
    os.utime(f"{path}/part-0.parquet", (0, 0))
    run_attempt(1)
    assert executed_seeds == [1, 2, 1]


def test_invalid_seed_or_path_fails_fast(spark, odd, tmp_path):
    with pytest.raises(ValueError, match="seed"):
        Analysis(spark, SALES.path(odd.folder), str(tmp_path), "42")
    with pytest.raises(FileNotFoundError):
        Analysis(spark, f"{tmp_path}/absent.csv", str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_cli_analyses_csv_files(spark, odd, tmp_path, capsys, monkeypatch):
    monkeypatch.setenv(cli.SEED_ENV_VAR, "7")
    cli.main(
        [
            "analyse",
            made_up.write_export_files(tmp_path / "exports", odd.rows("ventas_csv")),
            f"{tmp_path}/out",
        ]
    )
    report = capsys.readouterr().out
    assert "Informe completo" in report and "Semilla: 7" in report
    assert report == (tmp_path / "out" / REPORT_FILE).read_text("utf-8")


def test_cli_lists_and_runs_queries(spark, odd, tmp_path, capsys, monkeypatch):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.get_query_registry())
    cli.main(["query", "cleaning_funnel", odd.folder, "--save", f"{tmp_path}/funnel"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/funnel"), expected.cleaning_funnel(odd)
    )
    monkeypatch.setenv(cli.SEED_ENV_VAR, "seven")
    with pytest.raises(SystemExit):
        cli.main(["query", "seeded_sample", odd.folder])
