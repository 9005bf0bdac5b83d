"""The end-to-end analysis as a resumable pipeline of stages.

Every run against an output folder is a numbered attempt::

    resultados.txt               the report of the latest attempt
    attempt-0001/plan.json       the stages planned for the attempt
    attempt-0001/<stage>/        a stage's result tables
    attempt-0001/<stage>.json    its status, counts or error, and duration, written only after all its tables
    attempt-0001/report.jsonl    the numbered lines of the attempt's report
    attempt-0001/report.json     the stages included in the report, and the attempt's duration

A later attempt reuses the stages that an earlier one completed for the same input and seed.
"""

import json
import logging
import time
from collections.abc import Callable, Collection, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstats.plans.amount_model import Encoding
from tillstats.plans.exploration import run_exploration
from tillstats.plans.group_reports import report_slices
from tillstats.plans.hypotheses import run_hypotheses
from tillstats.plans.loading import read_loaded_sales, run_load
from tillstats.plans.model_diagnostics import run_model_training
from tillstats.plans.preprocessing import run_preprocessing
from tillstats.plans.series import run_chain_series
from tillstats.plans.text_report import SECTIONS, ReportLine, generate_report_lines
from tillstats.schema import AGE, BIRTH_DATE, DISCOUNT
from tillstats.session import run_concurrently, create_local_dataframe
from tillstats.settings import DEFAULT_SEED, validate_seed
from tillstats.sources.delimited import Exports
from tillstats.storage import files
from tillstats.storage.results import ResultFolder
from tillstats.storage.scratch import scratch_scope

log = logging.getLogger(__name__)

REPORT_FILE = "resultados.txt"

Counts = dict[str, int]
# A stage writes its tables, and may return counts of what it read, dropped and imputed for the run metadata.
Stage = Callable[["Analysis", ResultFolder], Counts | None]


def _run_load_stage(analysis: "Analysis", results: ResultFolder) -> Counts:
    run_load(analysis.exports(), results)
    count_exprs = (
        "rejected_lines",
        "rows_read",
        "rows_valid",
        "rows_read - rows_valid AS invalid_rows",
    )
    return results.read("summary").selectExpr(*count_exprs).first().asDict()


def _run_preprocess_stage(analysis: "Analysis", results: ResultFolder) -> Counts:
    run_preprocessing(analysis.raw_sales(), results)
    (cleaning_counts,), (fill_values,), missingness_rows = run_concurrently(
        analysis.spark,
        *(results.read(name).collect for name in ("counts", "fills", "missingness")),
    )
    missing_counts = {row.missing_column: row.n_missing for row in missingness_rows}
    return {
        "duplicate_rows": cleaning_counts.duplicate_rows,
        "invalid_rows": cleaning_counts.invalid_rows,
        "discounts_filled": (
            0 if fill_values.discount_fill is None else missing_counts[DISCOUNT]
        ),
        "no_birth_date": missing_counts[BIRTH_DATE],
        "kept_rows": cleaning_counts.kept_rows - missing_counts[BIRTH_DATE],
    }


def _run_explore_stage(analysis: "Analysis", results: ResultFolder) -> None:
    measure_counts = analysis.table("preprocess", "measure_counts")
    run_exploration(
        analysis.prepared_sales(), measure_counts, analysis.amount_counts(), results
    )


def _run_hypotheses_stage(analysis: "Analysis", results: ResultFolder) -> Counts:
    run_hypotheses(
        analysis.prepared_sales(), analysis.amount_counts(), results, analysis.seed
    )
    return {"stores_excluded": results.read("h4").first().stores_excluded}


def _run_model_stage(analysis: "Analysis", results: ResultFolder) -> Counts:
    discount_fill = analysis.table("preprocess", "fills").first().discount_fill
    age_fill = (
        analysis.table("preprocess", "scaling")
        .where(f"measure = '{AGE}'")
        .first()
        .fill_median
    )
    encoding = Encoding.of(analysis.amount_counts(), discount_fill, age_fill)
    run_model_training(analysis.prepared_sales(), encoding, results, analysis.seed)
    return {"features_dropped": results.read("collinearity").where("NOT kept").count()}


def _run_series_stage(analysis: "Analysis", results: ResultFolder) -> Counts:
    run_chain_series(analysis.prepared_sales(), results)
    return {"days_filled": results.read("summary").first().n_filled}


def _run_slices_stage(analysis: "Analysis", results: ResultFolder) -> None:
    results.write("reports", report_slices(analysis.prepared_sales(), analysis.seed))


STAGES: dict[str, Stage] = {
    "load": _run_load_stage,
    "preprocess": _run_preprocess_stage,
    "explore": _run_explore_stage,
    "hypotheses": _run_hypotheses_stage,
    "model": _run_model_stage,
    "series": _run_series_stage,
    "slices": _run_slices_stage,
}
_PREREQUISITES = ("load", "preprocess")


def _get_elapsed_time(start_time: float) -> dict[str, float]:
    return {"seconds": round(time.monotonic() - start_time, 3)}


class Analysis:
    """The analysis pipeline for one input and one output folder.

    ``input_path`` is a Latin-1 delimited file or a folder of them. A path that ends in ``.parquet``
    is read as a table: either of raw export lines, or of typed or consolidated sales, which skip the load stage.
    After an attempt, ``report`` holds the report lines: ``line_no``, ``section`` and ``line_text``.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_dir: str,
        seed: int = DEFAULT_SEED,
    ):
        self.spark = spark
        self.seed = validate_seed(seed)
        self.input_path = str(input_path).rstrip("/")
        self.output_dir = str(output_dir).rstrip("/")
        if not files.exists(spark, self.input_path):
            raise FileNotFoundError(f"There is no input at {self.input_path}")
        self._table = (
            spark.read.parquet(self.input_path)
            if self.input_path.endswith(".parquet")
            else None
        )
        self._needs_load = self._table is None or "line_text" in self._table.columns
        self.results: dict[str, ResultFolder] = {}
        self.report: DataFrame | None = None

    def exports(self) -> Exports:
        """Return the input as delimited export files."""
        return (
            Exports.of_files(self.spark, self.input_path)
            if self._table is None
            else Exports.of_table(self._table)
        )

    def raw_sales(self) -> DataFrame:
        """Return the typed sales before cleaning."""
        return (
            read_loaded_sales(self.results["load"]) if self._needs_load else self._table
        )

    def prepared_sales(self) -> DataFrame:
        """Read the sales table written by the preprocess stage."""
        return self.table("preprocess", "sales")

    def amount_counts(self) -> DataFrame:
        """Read the counts of prepared sales by channel, store, age group and amount."""
        return self.table("preprocess", "amount_counts")

    def table(self, stage: str, name: str) -> DataFrame:
        """Read a result table from a completed stage."""
        return self.results[stage].read(name)

    def run(
        self,
        stages: Mapping[str, Stage] = STAGES,
        concurrent: bool = True,
        last: Collection[str] = (),
    ) -> "Analysis":
        """Run a new attempt. If a stage fails, completed stages are kept and reported, and the error is re-raised.

        The stages after preprocessing are independent. With ``concurrent`` they run in parallel, and
        a failure does not cancel the others; otherwise they run sequentially until one fails.
        Stages named in ``last`` wait for all others to succeed, and then run sequentially until one fails.
        """
        planned_stages = [name for name in stages if name != "load" or self._needs_load]
        cache_key = self._identity()
        start_time = time.monotonic()
        attempt = f"attempt-{len(self._attempts()) + 1:04d}"
        self._record(attempt, "plan", {**cache_key, "stages": planned_stages})
        self.results = {}
        steps = {
            name: partial(self._complete, attempt, name, stages[name], cache_key)
            for name in planned_stages
        }
        try:
            for name in planned_stages:
                if name in _PREREQUISITES or not (concurrent or name in last):
                    steps.pop(name)()
            run_concurrently(
                self.spark, *(step for name, step in steps.items() if name not in last)
            )
            for name, step in steps.items():
                if name in last:
                    step()
        finally:
            self._write_report(attempt, start_time)
        return self

    def history(self) -> DataFrame:
        """Return the recorded status of every stage in every attempt: 'computed', 'reused', 'failed' or 'not_run'."""
        rows = []
        for attempt_no, attempt in enumerate(self._attempts(), 1):
            reported_stages = self._recorded(attempt, "report").get("stages", ())
            for stage_no, name in enumerate(
                self._recorded(attempt, "plan")["stages"], 1
            ):
                metadata = self._recorded(attempt, name)
                status = metadata.get("status", "not_run")
                rows.append(
                    (
                        attempt_no,
                        stage_no,
                        name,
                        status,
                        name in reported_stages,
                        metadata.get("prepared_rows"),
                    )
                )
        schema = "attempt int, stage_no int, stage string, status string, in_report boolean, prepared_rows bigint"
        return create_local_dataframe(self.spark, rows, schema)

    def counts(self) -> DataFrame:
        """Return the counts recorded by the latest attempt's completed stages: ``stage``, ``item`` and ``n``."""
        rows = [
            (name, metric, n)
            for attempt in self._attempts()[-1:]
            for name in self._recorded(attempt, "plan")["stages"]
            for metric, n in self._recorded(attempt, name).get("counts", {}).items()
        ]
        return create_local_dataframe(
            self.spark, rows, "stage string, item string, n bigint"
        )

    def stored_report(self) -> Iterator[ReportLine]:
        """Generate the report from the stages already completed for this input and seed, without running any."""
        cache_key = self._identity()
        attempts = {name: self._finished_in(name, cache_key) for name in SECTIONS}
        folders = {
            name: self._folder(attempt, name)
            for name, attempt in attempts.items()
            if attempt
        }
        return generate_report_lines(self.spark, folders, self.seed)

    def _folder(self, attempt: str, stage: str) -> ResultFolder:
        return ResultFolder(self.spark, f"{self.output_dir}/{attempt}/{stage}")

    def _finished_in(self, stage: str, cache_key: dict) -> str | None:
        expected = {**cache_key, "status": "computed"}.items()
        return next(
            (
                attempt
                for attempt in self._attempts()
                if expected <= self._recorded(attempt, stage).items()
            ),
            None,
        )

    def _complete(self, attempt: str, name: str, stage: Stage, cache_key: dict) -> None:
        if prior_attempt := self._finished_in(name, cache_key):
            log.info("Reusing stage %s of %s", name, prior_attempt)
            self.results[name] = self._folder(prior_attempt, name)
            self._record(
                attempt,
                name,
                {
                    **self._recorded(prior_attempt, name),
                    "status": "reused",
                    "results_in": prior_attempt,
                },
            )
            return

        log.info("Running stage %s", name)
        results = self._folder(attempt, name)
        start_time = time.monotonic()
        try:
            with scratch_scope(self.spark):
                counts = stage(self, results) or {}
        except Exception as error:
            log.exception("Stage %s failed; the finished stages are kept", name)
            self._record(
                attempt,
                name,
                {
                    **cache_key,
                    "status": "failed",
                    "error": repr(error),
                    **_get_elapsed_time(start_time),
                },
            )
            raise
        self.results[name] = results
        prepared_rows = self._recorded(attempt, "preprocess").get(
            "prepared_rows", counts.get("kept_rows")
        )
        metadata = {
            "status": "computed",
            "prepared_rows": prepared_rows,
            "counts": counts,
            **_get_elapsed_time(start_time),
        }
        self._record(attempt, name, {**cache_key, **metadata})
        formatted_counts = "".join(f"; {metric} {n}" for metric, n in counts.items())
        log.info("Stage %s took %.1f s%s", name, metadata["seconds"], formatted_counts)

    def _write_report(self, attempt: str, start_time: float) -> None:
        path = f"{self.output_dir}/{attempt}/report.jsonl"
        numbered_lines = enumerate(
            generate_report_lines(self.spark, self.results, self.seed), 1
        )
        records = (
            {"line_no": line_no, "section": line.section, "line_text": line.text}
            for line_no, line in numbered_lines
        )
        files.write_lines(self.spark, path, map(json.dumps, records))
        report_df = self.spark.read.schema(
            "line_no int, section string, line_text string"
        ).json(files.escape_glob(path))
        self.report = report_df.orderBy("line_no")
        text_lines = (row.line_text for row in self.report.toLocalIterator())
        files.write_lines(self.spark, f"{self.output_dir}/{REPORT_FILE}", text_lines)
        summary = {
            "stages": [name for name in SECTIONS if name in self.results],
            **_get_elapsed_time(start_time),
        }
        self._record(attempt, "report", summary)
        log.info("The attempt took %.1f s", summary["seconds"])

    def _identity(self) -> dict:
        """Return the cache key: the seed and a digest of input file paths, sizes and mtimes. Contents are not read."""
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.input_path)
        )
        digest = "concat_ws(':', count(*), sum(length), bit_xor(xxhash64(path, length, modificationTime)))"
        return {"input": listing.selectExpr(digest).first()[0], "seed": self.seed}

    def _attempts(self) -> list[str]:
        return [
            path.split("/")[-2]
            for path in files.glob_paths(
                self.spark, self.output_dir, "attempt-*/plan.json"
            )
        ]

    def _record(self, attempt: str, name: str, metadata: dict) -> None:
        files.publish_json(
            self.spark, f"{self.output_dir}/{attempt}/{name}.json", metadata
        )

    def _recorded(self, attempt: str, name: str) -> dict:
        path = f"{self.output_dir}/{attempt}/{name}.json"
        return (
            files.read_json(self.spark, path) if files.exists(self.spark, path) else {}
        )


def run_analysis(
    spark: SparkSession, input_path: str, output_dir: str, seed: int = DEFAULT_SEED
) -> Analysis:
    """Run or resume the full analysis of ``input_path``, writing results to ``output_dir``."""
    return Analysis(spark, input_path, output_dir, seed).run()
