"""Tests for reading delimited files and store folders from disk. All file contents are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from tests import made_up
from tests.brute_force import expected
from tests.comparing import assert_same_rows, collect_records
from tests.running import session_settings
from tillstats.errors import InsufficientDataError
from tillstats.queries import analysis, ingest, stores
from tillstats.sources.delimited import Exports
from tillstats.sources.uploads import read_upload_folders


def test_csv_files_and_raw_lines_table_load_identically(spark, odd, tmp_path, caplog):
    exports_path = made_up.write_export_files(
        tmp_path / "exports", odd.rows("ventas_csv")
    )
    loaded_df = ingest.load_sales_csv(spark, exports_path, f"{tmp_path}/out")
    assert_same_rows(loaded_df, expected.load_sales_csv(odd), unchecked=["file_id"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/summary"), expected.load_summary(odd)
    )

    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert_same_rows(
        quarantine_df,
        expected.csv_rejected_lines(odd),
        unchecked=["file_id", "file_path", "line_no"],
    )
    assert all(row.file_path.endswith(".csv") for row in quarantine_df.collect())
    assert "lack the columns ['PORCENTAJE DESCUENTO']; found ['FECHA'" in caplog.text


def test_preserves_line_order_across_input_splits(spark, tmp_path, either_way):
    for name, receipts in (("a.csv", range(3000)), ("b.csv", range(3000, 3010))):
        lines = [
            made_up.HEADER,
            *(
                made_up.line_of(made_up.make_sale(boleta=receipt))
                for receipt in receipts
            ),
        ]
        (tmp_path / name).write_bytes("\r\n".join(lines).encode("latin-1"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        exports = Exports.of_files(spark, str(tmp_path))
    # Parsing reads directly from the source files, with different session settings from those used to count the lines.
    assert sum(path.endswith(".csv") for path in exports.lines.inputFiles()) == 2
    parsed = exports.parse().orderBy("row_no").collect()
    assert [(row.row_no, row.boleta) for row in parsed] == [
        (i + 1, i) for i in range(3010)
    ]
    assert [(row.file_id, row.line_no) for row in parsed[2999:3001]] == [
        (1, 3001),
        (2, 2),
    ]
    assert {(row.apellidos, row.genero) for row in parsed} == {("Ñúñez", 1)}


def test_raises_on_missing_path_or_header_only_file(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest.load_sales_csv(spark, f"{tmp_path}/absent")
    (tmp_path / "header.csv").write_text(made_up.HEADER)
    with pytest.raises(InsufficientDataError):
        ingest.load_sales_csv(spark, f"{tmp_path}/header.csv")


def test_store_folders_yield_one_report_per_file_even_if_empty_or_corrupt(
    spark, tmp_path
):
    valid_csv = "\n".join(
        [
            made_up.HEADER,
            *(
                made_up.line_of(made_up.make_sale(monto_aplicado=i * i))
                for i in range(9)
            ),
        ]
    )
    contents = {
        "7/2025-02-10/first try.csv": valid_csv.encode("latin-1"),
        "7/2025-02-10/empty.csv": b"",
        "local_id=8/report_day=2025-02-11/noise.csv": bytes(range(256)) * 3,
        "notes.txt": b"not an upload",
    }
    for name, content in contents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)

    uploads = collect_records(read_upload_folders(spark, f"{tmp_path}/in")[0])
    assert sorted(upload["file_bytes"] for upload in uploads) == sorted(
        list(contents.values())[:3]
    )
    reports_df = stores.store_file_reports(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert sorted(
        (row.local_id, row.report_day.day, row.n) for row in reports_df.collect()
    ) == [
        (7, 10, 0),
        (7, 10, 8),
        (8, 11, 0),
    ]
    assert (tmp_path / "out/reports/report_day=2025-02-11").is_dir()

    made_up.write_table(
        tmp_path / "alone", "reportes_csv", [made_up.make_upload(1, valid_csv)]
    )
    single_report_df = stores.store_file_reports(spark, f"{tmp_path}/alone")
    assert_same_rows(
        reports_df.where("n > 0"),
        single_report_df,
        unchecked=["file_id", "local_id", "report_day"],
    )


def test_every_incomplete_header_is_stored_and_logged(spark, tmp_path, caplog):
    (tmp_path / "in").mkdir()
    for i in range(30):
        (tmp_path / f"in/{i}.csv").write_text(
            f"UNIDADES;MONTO APLICADO;EXTRA {i}\n1;100;x"
        )
    assert (
        ingest.load_sales_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 30
    )
    incomplete_files = spark.read.parquet(f"{tmp_path}/out/incomplete_files").collect()
    assert {
        (row.file_path.rpartition("/")[2], row.header_names[2])
        for row in incomplete_files
    } == {(f"{i}.csv", f"EXTRA {i}") for i in range(30)}
    assert all(f"'EXTRA {i}']" in caplog.text for i in range(30))
    assert "30 file(s) with 30 different header(s)" in caplog.text


def test_every_file_under_the_upload_root_is_read_or_quarantined(
    spark, tmp_path, caplog
):
    content = f"{made_up.HEADER}\n{made_up.line_of(made_up.make_sale())}".encode(
        "latin-1"
    )
    valid_paths = [
        "7/2025-02-10/a.csv",
        "9/2025-02-10/c.csv",
        "9/2025-02-10/resent/c.csv",
    ]
    invalid_paths = ["8/20250210/b.csv", "8/2025-02-30/d.csv", "empty.csv"]
    for name in valid_paths + invalid_paths:
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(b"" if name == "empty.csv" else content)

    reports = stores.store_file_reports(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    ).collect()
    assert sorted((row.local_id, row.n) for row in reports) == [(7, 1), (9, 1), (9, 1)]
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert {row.file_path.partition("/in/")[2] for row in quarantine} == set(
        invalid_paths
    )
    assert "3 file(s) lie in no store's day folder" in caplog.text


@pytest.mark.parametrize(
    "query",
    [
        *(ingest.load_sales_csv, ingest.load_summary, ingest.csv_rejected_lines),
        *(analysis.full_analysis_run, stores.store_file_reports),
    ],
)
def test_rejects_folder_without_required_input(spark, tmp_path, query):
    with pytest.raises(FileNotFoundError, match="holds Parquet tables, but not"):
        query(spark, made_up.write_sales(tmp_path / "tables", [made_up.make_sale()]))
    (tmp_path / "other").mkdir()
    (tmp_path / "other/notes.txt").write_text("not;an;export\n1;2;3")
    with pytest.raises(InsufficientDataError, match="No file"):
        query(spark, f"{tmp_path}/other")
